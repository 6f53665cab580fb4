"""Quality filtering based on text heuristics and a trusted-to-raw likelihood ratio.

Unigrams, bigrams and word suffixes are hashed into buckets. One multinomial over the buckets models
the trusted corpus and another models the raw corpus; a document's score is the mean log ratio of
the two over its n-grams. Fitting takes one aggregation per corpus. Scoring is a row-level
expression and needs no shuffle. Everything runs in the JVM.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tipsmith.llm.tables import row_as_struct
from tipsmith.llm.text import (
    WORD_PATTERN,
    indexes,
    long_array_literal,
    text_or_empty,
    word_ngrams,
    words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 3
SUFFIX_CHARS = 2
# Log ratios are stored as integer thousandths of a nat, so sums are exact regardless of order.
LOG_RATIO_SCALE = 1000
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
OUTPUT_COLUMNS = (*METRIC_COLUMNS, "base_failed", "kept", "log_ratio")


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratios of trusted to raw probability, scaled by ``LOG_RATIO_SCALE``."""

    weights: tuple[int, ...]

    def mean(self, tokens: Column, hashes: Column) -> Column:
        """Return the mean n-gram log ratio from a text's tokens and their hashes, or 0 if empty."""
        weight_array = long_array_literal(self.weights)

        def add_weights(acc: Column, pos: Column) -> Column:
            unigram, suffix, bigram = _ngram_buckets(
                tokens[pos], hashes[pos], get(hashes, pos + 1), len(self.weights)
            )
            return (
                acc
                + weight_array[unigram]
                + weight_array[suffix]
                + coalesce(weight_array[bigram], lit(0))
            )

        total = aggregate(indexes(size(hashes)), lit(0).cast("long"), add_weights)
        return total / (greatest(3.0 * size(hashes) - 1, lit(1.0)) * LOG_RATIO_SCALE)


def fit_likelihood_ratio(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    bucket_bits: int = 14,
    smoothing: float = 2.0,
) -> LikelihoodRatio:
    """Fit per-bucket log ratios from the n-gram counts of both corpora.

    Every n-gram is counted, but only the ``2 ** bucket_bits`` totals are collected to the driver.
    Raw counts are scaled to the size of the trusted corpus before ``smoothing`` is added to both,
    so a bucket for which a small trusted corpus has no evidence stays near 0. If either corpus has
    no words, every weight is 0.
    """
    n_buckets = 2**bucket_bits
    trusted_counts = _bucket_counts(trusted_docs, n_buckets)
    raw_counts = _bucket_counts(raw_docs, n_buckets)
    if not any(raw_counts):
        return LikelihoodRatio((0,) * n_buckets)
    scale = sum(trusted_counts) / sum(raw_counts)
    ratios = (
        (t + smoothing) / (r * scale + smoothing)
        for t, r in zip(trusted_counts, raw_counts)
    )
    return LikelihoodRatio(
        tuple(round(LOG_RATIO_SCALE * math.log(ratio)) for ratio in ratios)
    )


def apply_quality_rules(
    docs: DataFrame,
    model: LikelihoodRatio,
    min_log_ratio: float = -0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each row, replacing columns of the same names.

    ``word_chars`` counts the code points in words, ``n_symbols`` the matches of ``SYMBOL_PATTERN``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by three-word windows that occur more than once. ``base_failed`` flags documents
    with too few words or too many repeated words. ``kept`` is true if ``base_failed`` is false and
    ``log_ratio`` is at least ``min_log_ratio``.

    Each row is evaluated independently on its full text, so null ids and duplicate rows need no
    special handling. A null or empty text gets metrics of 0 and fails. Empty input returns an
    empty result.
    """
    text = col("text")
    tokens = col("words")
    hashes = col("hashes")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    hashed_df = (
        docs.select(row_as_struct(docs, OUTPUT_COLUMNS), text_or_empty())
        .withColumns({"words": words(text), "lines": lines})
        .withColumn("hashes", transform(tokens, lambda word: xxhash64(word)))
    )
    metrics = struct(
        size(tokens).cast("long").alias("n_words"),
        length(array_join(tokens, "")).cast("long").alias("word_chars"),
        regexp_count(text, lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        size("repeated").cast("long").alias("n_repeat_words"),
        model.mean(tokens, hashes).alias("log_ratio"),
    )
    # The generator blocks predicate pushdown. Without it, a downstream filter on the flags would be
    # rewritten in terms of the text and would re-tokenize it for every word.
    metrics_df = _with_repeated_words(hashed_df).select("row", inline(array(metrics)))

    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    passed = ~failed & (col("log_ratio") >= min_log_ratio)
    return metrics_df.select(
        "row.*",
        *METRIC_COLUMNS,
        failed.alias("base_failed"),
        passed.alias("kept"),
        "log_ratio"
    )


def _ngram_buckets(
    word: Column, word_hash: Column, next_hash: Column, n_buckets: int
) -> list[Column]:
    """Return the bucket indexes for a word, its suffix, and its bigram with the next word."""
    suffix_hash = F.hash(substring(word, -SUFFIX_CHARS, SUFFIX_CHARS))
    bigram_hash = shiftrightunsigned(word_hash, 20).bitwiseXOR(
        shiftrightunsigned(next_hash, 40)
    )
    return [
        value.bitwiseAND(n_buckets - 1).cast("int")
        for value in (word_hash, suffix_hash, bigram_hash)
    ]


def _bucket_counts(docs: DataFrame, n_buckets: int) -> list[int]:
    word, next_word = col("word_0"), col("word_1")
    next_hash = when(next_word.isNotNull(), xxhash64(next_word))
    buckets = array(*_ngram_buckets(word, xxhash64(word), next_hash, n_buckets))
    counts_df = (
        docs.select(words(text_or_empty()).alias("words"))
        .select(inline(word_ngrams(col("words"), 2, size("words"))))
        .select(explode(buckets).alias("bucket"))
        .dropna()
        .groupBy("bucket")
        .count()
    )
    counts = dict(counts_df.collect())
    return [counts.get(bucket, 0) for bucket in range(n_buckets)]


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``repeated``, the positions of words covered by windows that occur more than once.

    Each window is packed into one long, with its hash in the high bits and its position in the low
    bits, so sorting makes equal windows adjacent. Only the few windows that share a hash with a
    neighbor are then compared as strings.
    """
    hashes = col("hashes")
    keys = col("keys")
    windows = col("windows")

    def to_sort_key(pos: Column) -> Column:
        window_hash = hashes[pos]
        for offset in range(1, REPEAT_WINDOW_WORDS):
            window_hash = window_hash.bitwiseXOR(
                shiftrightunsigned(hashes[pos + offset], 8 * offset)
            )
        return shiftleft(window_hash, 32).bitwiseOR(pos)

    def matches_next_hash(rank: Column) -> Column:
        return shiftrightunsigned(keys[rank].bitwiseXOR(keys[rank + 1]), 32) == 0

    def to_window(sort_key: Column) -> Column:
        pos = sort_key.bitwiseAND(2**31 - 1).cast("int")
        text = array_join(F.slice("words", pos + 1, REPEAT_WINDOW_WORDS), " ")
        return struct(text.alias("text"), pos.alias("place"))

    def is_duplicate(window: Column, rank: Column) -> Column:
        prev_window = get(windows, rank - 1)
        next_window = get(windows, rank + 1)
        return (window["text"] == prev_window["text"]) | (
            window["text"] == next_window["text"]
        )

    def word_positions(window: Column) -> Column:
        return sequence(window["place"], window["place"] + (REPEAT_WINDOW_WORDS - 1))

    ranks = F.filter(indexes(size(keys) - 1), matches_next_hash)
    candidate_keys = flatten(transform(ranks, lambda rank: F.slice(keys, rank + 1, 2)))
    repeated_positions = flatten(
        transform(F.filter(windows, is_duplicate), word_positions)
    )
    return (
        df.withColumn(
            "keys",
            sort_array(
                transform(indexes(size(hashes) - REPEAT_WINDOW_WORDS + 1), to_sort_key)
            ),
        )
        .withColumn(
            "windows", sort_array(transform(array_distinct(candidate_keys), to_window))
        )
        .withColumn("repeated", array_distinct(repeated_positions))
    )
