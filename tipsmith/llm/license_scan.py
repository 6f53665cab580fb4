"""License notice detection using MinHash LSH for candidates and containment for verification.

Texts and templates are split into shingles of lowercase words. A text matches a template if one of
its windows contains enough of the template's distinct shingles. Templates are grouped by length,
and each group has its own sliding windows, which overlap by half so that every notice fits in one.

A shingle that appears in no template cannot contribute to containment, so it is filtered out. This
leaves most windows empty and can only increase the similarity of the rest. The number of bands is
derived from the minimum Jaccard similarity that a matching window can have.

Related licenses share most of their words, so overlapping matches are resolved by strength: the
number of shingles found minus the number missing. Everything runs in the JVM.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tipsmith.errors import TooManyValuesError
from tipsmith.llm.tables import (
    join_with_auto_broadcast,
    scratch_tables,
    select_once,
    store,
)
from tipsmith.llm.text import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    indexes,
    ngram_to_string,
    tokenize_words,
    text_or_empty,
    word_ngrams,
)
from tipsmith.operators.lookups import join_lookup
from tipsmith.sources.inputs import create_local_df

# Templates are broadcast. All commonly used licenses together total about half of this limit.
MAX_TEMPLATE_CHARS = 8_000_000
# A notice is detected if its shingles lie within a span of this many times the template's length.
MAX_LENGTH_RATIO = 1.25


@dataclass(frozen=True)
class ScanSettings:
    """Scan parameters. ``miss_chance`` bounds the probability that LSH misses a true match."""

    shingle_words: int = 5
    min_containment: float = 0.8
    rows_per_band: int = 2
    miss_chance: float = 1e-6

    def n_bands(self, n_shingles: int, window_size: int) -> int:
        """Return the number of LSH bands needed for a template and window size, in shingles."""
        min_shared = math.ceil(self.min_containment * n_shingles - 1e-9)
        collision_prob = (
            min_shared / (window_size + n_shingles - min_shared)
        ) ** self.rows_per_band
        return math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, list[str]],
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, the sorted names of its ``licenses``, and their ``matches``.

    ``templates`` maps a license name to the variants of its notice. A template shorter than a
    shingle is treated as a single shingle, and one with no words matches nothing. Each match holds
    the ``containment`` of the license's best window and the word offsets ``start`` and ``end``
    (exclusive). Ties go to the earliest match.

    A null or empty text has no licenses. Null ids and duplicate rows are processed like any other
    row, other columns are ignored, and empty input gives an empty result. Texts are not truncated.
    """
    template_tables = _TemplateTables(docs.sparkSession, templates, settings)
    sort_key = struct((-col("containment")).alias("lack"), "start", "end")
    with scratch_tables() as materialize:
        windows = materialize(template_tables.windows(docs))
        shingle_sets = windows.select("group", "shingles").distinct()
        matches = _select_best_matches(
            windows,
            materialize(template_tables.verify(template_tables.retrieve(shingle_sets))),
        )
        best_per_license = store(
            matches.groupBy(*DOC_KEY_COLUMNS, "license").agg(
                F.min(sort_key).alias("best")
            )
        )
    containment = (-col("best.lack")).alias("containment")
    match_struct = struct("license", containment, "best.start", "best.end")
    doc_matches = best_per_license.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_list(match_struct)).alias("matches")
    )
    matches = coalesce("matches", array().cast(doc_matches.schema["matches"].dataType))
    return join_with_auto_broadcast(
        docs.select(*doc_key_exprs()),
        doc_matches,
        DOC_KEY_COLUMNS,
        "left",
        best_per_license.count(),
    ).select("doc_id", matches["license"].alias("licenses"), matches.alias("matches"))


def _select_best_matches(windows: DataFrame, verified: DataFrame) -> DataFrame:
    """Keep the window-template matches that are strongest at a majority of their positions."""
    keyed_windows = select_once(
        windows, *DOC_KEY_COLUMNS, "window", "group.length", _shingle_set_id(), "seen"
    )
    occurrences = keyed_windows.select("*", inline("seen")).drop("seen")
    max_strength = F.max("strength").over(Window.partitionBy(*DOC_KEY_COLUMNS, "place"))
    return (
        join_lookup(occurrences, verified, ["set_id", "shingle"], "inner")
        .withColumn("wins", col("strength") == max_strength)
        .groupBy(*DOC_KEY_COLUMNS, "window", "template", "license", "containment")
        .agg(
            (2 * count_if("wins") > count("*")).alias("unbeaten"),
            F.min("place").alias("start"),
            F.max(col("place") + col("length")).alias("end"),
        )
        .filter("unbeaten")
    )


def _shingle_set_id() -> Column:
    return xxhash64("group", "shingles").alias("set_id")


class _TemplateTables:
    """Small lookup tables of templates, grouped by shingle length and window stride."""

    def __init__(
        self,
        spark: SparkSession,
        templates: Mapping[str, list[str]],
        settings: ScanSettings,
    ) -> None:
        notices = [(name, text) for name, texts in templates.items() for text in texts]
        if sum(len(text or "") for _, text in notices) > MAX_TEMPLATE_CHARS:
            raise TooManyValuesError(
                f"Scan for {MAX_TEMPLATE_CHARS} characters at a time at most."
            )
        self.settings = settings
        tokens, length = col("words"), col("length")
        n_positions = size(tokens) - length + 1
        shingles = transform(
            indexes(n_positions),
            lambda position: array_join(F.slice(tokens, position + 1, length), " "),
        )
        stride_col = (
            F.pow(2, ceil(log2(n_positions * MAX_LENGTH_RATIO)))
            .cast("int")
            .alias("stride")
        )
        rows = (
            create_local_df(spark, notices, "license string, text string")
            .select("license", tokenize_words(text_or_empty()).alias("words"))
            .filter(size(tokens) > 0)
            .withColumn("length", least(size(tokens), lit(settings.shingle_words)))
            .select(
                "license", length, stride_col, array_distinct(shingles).alias("wanted")
            )
            .collect()
        )
        bands_by_group = defaultdict(int)
        for _, n_words, stride, template_shingles in rows:
            required_bands = settings.n_bands(len(template_shingles), 2 * stride)
            bands_by_group[n_words, stride] = max(
                required_bands, bands_by_group[n_words, stride]
            )
        self.lengths = sorted({row.length for row in rows}) or [1]
        self.table = create_local_df(
            spark,
            (
                (
                    template_id,
                    name,
                    (n_words, stride, bands_by_group[n_words, stride]),
                    template_shingles,
                )
                for template_id, (
                    name,
                    n_words,
                    stride,
                    template_shingles,
                ) in enumerate(rows)
            ),
            "template int, license string, group struct<length: int, stride: int, bands: int>,"
            " wanted array<string>",
        )

    def windows(self, docs: DataFrame) -> DataFrame:
        """Return template ``shingles`` and positions per document, group and non-empty window."""
        vocabulary = self.table.select(
            "group", explode("wanted").alias("shingle")
        ).distinct()
        first_words = vocabulary.select(
            substring_index("shingle", " ", 1).alias("opener"), col("group.length")
        ).distinct()
        tokens = col("words")
        ngram = col("run")
        position = col("place")
        ngrams = word_ngrams(tokens, self.lengths[-1], size(tokens))
        shingle = coalesce(
            *(when(col("length") == n, ngram_to_string(ngram, n)) for n in self.lengths)
        )
        window_idx = floor(position / col("group.stride"))
        return (
            select_once(
                docs, *doc_key_exprs(), tokenize_words(text_or_empty()).alias("words")
            )
            .select(*DOC_KEY_COLUMNS, posexplode(ngrams).alias("place", "run"))
            .join(broadcast(first_words), ngram["word_0"] == col("opener"))
            .select(*DOC_KEY_COLUMNS, position, "length", shingle.alias("shingle"))
            .join(broadcast(vocabulary), "shingle")
            .filter(col("length") == col("group.length"))
            .withColumn("window", explode(array(window_idx - 1, window_idx)))
            .groupBy(*DOC_KEY_COLUMNS, "group", "window")
            .agg(
                sort_array(collect_set("shingle")).alias("shingles"),
                collect_set(struct(position, "shingle")).alias("seen"),
            )
        )

    def retrieve(self, shingle_sets: DataFrame) -> DataFrame:
        """Return candidate (shingle set, template) pairs that collide in at least one LSH band."""
        template_bands = self._bands(self.table, "wanted").select(
            "group", "band", "template"
        )
        candidates = self._bands(shingle_sets, "shingles").join(
            broadcast(template_bands), ["group", "band"]
        )
        return candidates.select("group", "shingles", "template").distinct()

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Filter candidates by exact ``containment`` and return one row per shared ``shingle``."""
        n_shared = size("shared")
        n_template_shingles = size("wanted")
        # Add the shingle length so that the longer of two single-shingle notices ranks higher.
        strength = 2 * n_shared - n_template_shingles + col("group.length")
        metrics = {"containment": n_shared / n_template_shingles, "strength": strength}
        return (
            candidates.join(broadcast(self.table.drop("group")), "template")
            .withColumn("shared", array_intersect("shingles", "wanted"))
            .withColumns(metrics)
            .filter(col("containment") >= self.settings.min_containment)
            .select(_shingle_set_id(), "template", "license", *metrics, "shared")
            .withColumn("shingle", explode("shared"))
            .drop("shared")
        )

    def _bands(self, df: DataFrame, shingles_col: str) -> DataFrame:
        band_idx = col("number")

        def min_hash(row_idx: int) -> Column:
            hashes = transform(
                shingles_col, lambda shingle: xxhash64(band_idx, lit(row_idx), shingle)
            )
            return array_min(hashes)

        signature = (
            min_hash(row_idx) for row_idx in range(self.settings.rows_per_band)
        )
        exploded_df = df.withColumn("number", explode(indexes(col("group.bands"))))
        return exploded_df.withColumn("band", xxhash64(band_idx, *signature))
