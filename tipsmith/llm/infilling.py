"""Fill-in-the-middle (FIM) transformation for training left-to-right models to infill.

Each text is split at two random boundaries and its middle is moved to the end (Bavarian et al.,
2022). Split points are looked up in the text's learned boundary index. An indexed corpus can be
stored and then re-split with a new seed for each epoch, entirely in the JVM and without a shuffle.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    least,
    length,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from tipsmith.llm.boundary_index import (
    UnitBoundaryFn,
    boundary_index,
    byte_offset,
    code_points,
    n_units,
)
from tipsmith.llm.tables import select_once, row_as_struct
from tipsmith.llm.text import text_or_empty

BOUNDARIES = "boundaries"
PLAIN, PSM, SPM = "plain", "psm", "spm"
OUTPUT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


@dataclass(frozen=True)
class FimConfig:
    """FIM settings: ``percent`` of texts are transformed, ``suffix_first_percent`` of those as SPM."""

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        """Reject sentinel tokens that could overlap, since the output would be ambiguous."""
        suffixes = (mark[start:] for mark in self.marks for start in range(len(mark)))
        overlaps = (
            a.startswith(b) or b.startswith(a) for a in suffixes for b in self.marks
        )
        if sum(overlaps) != len(self.marks):
            raise ValueError(
                f"The marks {self.marks} must be distinct and must not overlap."
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def index_boundaries(
    docs: DataFrame, units: UnitBoundaryFn = code_points, max_error: int = 15
) -> DataFrame:
    """Add or replace the ``boundaries`` column, an index of each text's valid split points."""
    index = boundary_index(text_or_empty(), units, max_error).alias(BOUNDARIES)
    return docs.select(row_as_struct(docs, [BOUNDARIES]), index).select(
        "row.*", BOUNDARIES
    )


def fill_in_middle(
    indexed_docs: DataFrame, config: FimConfig = FimConfig()
) -> DataFrame:
    """Apply FIM, replacing ``boundaries`` with the training text ``output`` and its ``form``.

    ``n_units`` is the number of units in the text. ``prefix_chars`` and ``middle_chars`` are in
    code points, and null for the plain form. Existing columns with these names are overwritten.

    The random draws for the split points and form depend only on the seed and ``doc_id``, so rows
    with the same ID get the same draws, and a null ID is treated as an empty string. Equal split
    points give an empty middle. A text stays plain if it contains a sentinel token or is null or
    empty; null and empty texts give an empty output. Long texts are never truncated or chunked, and
    an empty input gives an empty result.
    """
    seeded_id = concat_ws("", lit(f"{config.seed}:"), col("doc_id").cast("string"))
    row = row_as_struct(indexed_docs, [BOUNDARIES, *OUTPUT_COLUMNS])
    hashed_docs = indexed_docs.select(
        row, text_or_empty(), BOUNDARIES, sha2(seeded_id, 256).alias("digest")
    )

    text, index = col("text"), col(BOUNDARIES)
    draws = [
        conv(substring("digest", 8 * n + 1, 8), 16, 10).cast("long") for n in range(4)
    ]
    split_points = [draw % (n_units(index) + 1) for draw in draws[:2]]
    is_ineligible = reduce(or_, map(text.contains, config.marks), text == "")
    form = when((draws[2] % 100 >= config.percent) | is_ineligible, PLAIN)
    form = form.when(draws[3] % 100 < config.suffix_first_percent, SPM).otherwise(PSM)
    with_offsets = select_once(
        hashed_docs,
        "row",
        text.cast("binary").alias("bytes"),
        n_units(index).alias("n_units"),
        form.alias("form"),
        byte_offset(index, least(*split_points)).alias("start"),
        byte_offset(index, greatest(*split_points)).alias("stop"),
    )

    bounds = lit(0), col("start"), col("stop"), length("bytes")
    prefix, middle, suffix = (
        substring("bytes", start + 1, stop - start).cast("string")
        for start, stop in zip(bounds, bounds[1:])
    )
    p, s, m = (
        concat(lit(mark), part)
        for mark, part in zip(config.marks, (prefix, suffix, middle))
    )
    form = col("form")
    output = when(form == PSM, concat(p, s, m)).when(form == SPM, concat(s, p, m))
    return with_offsets.select(
        "row.*",
        "n_units",
        form,
        when(form != PLAIN, length(prefix)).cast("long").alias("prefix_chars"),
        when(form != PLAIN, length(middle)).cast("long").alias("middle_chars"),
        output.otherwise(col("bytes").cast("string")).alias("output"),
    )


def restore_original_text(
    output: Column, form: Column, config: FimConfig = FimConfig()
) -> Column:
    """Reconstruct the exact original text from a FIM ``output`` and its ``form``."""

    def reassemble(first_mark: str, second_mark: str, prefix_first: bool) -> Column:
        outer_parts = substring_index(output, config.middle_mark, 1)
        first = substr(
            substring_index(outer_parts, second_mark, 1), lit(len(first_mark) + 1)
        )
        second = substring_index(outer_parts, second_mark, -1)
        middle = substring_index(output, config.middle_mark, -1)
        return (
            concat(first, middle, second)
            if prefix_first
            else concat(second, middle, first)
        )

    return (
        when(form == PSM, reassemble(config.prefix_mark, config.suffix_mark, True))
        .when(form == SPM, reassemble(config.suffix_mark, config.prefix_mark, False))
        .otherwise(output)
    )
