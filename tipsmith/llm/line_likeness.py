"""SimHash fingerprints and edit similarity for normalized lines.

A fingerprint is a sequence of blocks, and each bit is a majority vote over feature hashes. If every
word contributed to every bit, changing one word in ten would flip a seventh of the bits and alter
every block long enough to be selective in a large corpus. The hyperplanes are therefore sparse:
each block uses only the few features (its voters) whose hashes follow that block's point on the
hash ring. An edit then affects only the blocks its words contribute to.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    bit_count,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    octet_length,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tipsmith.llm.text import indexes, let

BLOCK_BITS = 48
# An average word size above this many bytes indicates a script written without spaces.
UNSPACED_WORD_BYTES = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching lines. Edit similarity is 1 - edit distance / the longer length.

    Lines are compared if their fingerprints share one of the ``blocks`` and the fraction of
    differing bits is at most ``max_differing``. This defaults to the fraction SimHash expects at a
    cosine similarity of ``min_similarity``. By the pigeonhole principle, fingerprints that differ
    in fewer bits than there are blocks always share a block; others do if the ``voters`` features
    of some block are unchanged.

    Features are words by default, which suits copies with word-level edits. ``by_characters`` uses
    character trigrams instead, for lines with typos throughout. Trigrams, fewer ``voters`` and more
    blocks all improve recall, but produce more false-positive candidates.
    """

    min_similarity: float = 0.8
    blocks: int = 8
    voters: int = 5
    by_characters: bool = False
    max_differing: float | None = None

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1 or self.blocks < 1 or self.voters % 2 == 0:
            raise ValueError(
                f"{self} needs a similarity in (0, 1], a block, and odd voters."
            )

    @property
    def block_names(self) -> list[str]:
        return [f"block_{i}" for i in range(self.blocks)]

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance between the fingerprints of a candidate pair."""
        expected_fraction = math.acos(self.min_similarity) / math.pi
        max_fraction = (
            expected_fraction if self.max_differing is None else self.max_differing
        )
        return math.floor(max_fraction * self.blocks * BLOCK_BITS)


def fingerprint_lines(lines: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add the fingerprint of each normalized ``line``, as one column per block.

    Falls back to character trigrams if a line has at most ``config.voters`` distinct words or uses
    a script written without spaces.
    """
    line = col("line")
    trigrams = regexp_extract_all(
        concat(lit("  "), line, lit("  ")), lit("(?=(...))"), 1
    )
    is_unspaced = octet_length(line) / UNSPACED_WORD_BYTES > col("n_words")
    use_trigrams = (
        is_unspaced | (size("distinct") <= config.voters) | config.by_characters
    )
    features = when(use_trigrams, array_distinct(_hash_features(trigrams))).otherwise(
        col("distinct")
    )

    ring_points = [
        expr(f"{2**64 * n // config.blocks - 2**63}L") for n in range(config.blocks)
    ]
    start_indices = {
        f"start_{n}": (array_position("merged", point) - 1 - n).cast("int")
        for n, point in enumerate(ring_points)
    }
    voters_by_block = (
        [f"ring[({start} + {n}) % size(ring)]" for n in range(config.voters)]
        for start in start_indices
    )
    blocks = (
        expr(f"{_majority_bits_sql(voters)} & {2**BLOCK_BITS - 1}L AS {name}")
        for name, voters in zip(config.block_names, voters_by_block)
    )
    return (
        lines.withColumn("hashes", _hash_features(split(line, " ")))
        .withColumns({"distinct": array_distinct("hashes"), "n_words": size("hashes")})
        .withColumn("ring", sort_array(features))
        .withColumn("merged", sort_array(concat("ring", array(*ring_points))))
        .withColumns(start_indices)
        .select(*lines.columns, *blocks)
    )


def sketch(config: SimilarityConfig) -> Column:
    """Build the struct that ``is_candidate_pair`` compares: a line's ``length`` and its blocks."""
    return struct(length("line").alias("length"), *config.block_names).alias("sketch")


def hamming_distance(left: str, right: str, config: SimilarityConfig) -> Column:
    """Return the Hamming distance between the fingerprints in two sketch columns."""
    block_distances = (
        f"bit_count({left}.{block} ^ {right}.{block})" for block in config.block_names
    )
    return expr(" + ".join(block_distances))


def is_candidate_pair(left: str, right: str, config: SimilarityConfig) -> Column:
    """Check whether two sketch columns pass the length and Hamming distance filters."""
    lengths = col(left)["length"], col(right)["length"]
    passes_length_filter = F.abs(lengths[0] - lengths[1]) <= _max_allowed_edits(
        *lengths, config.min_similarity
    )
    return passes_length_filter & (
        hamming_distance(left, right, config) <= config.max_distance
    )


def similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether two normalized lines meet an edit similarity threshold. The result is exact.

    Edit distance takes quadratic time, so two bounds are checked first: the length difference
    (lower) and the cost of a greedy word alignment (upper). These resolve near duplicates of any
    length in linear time. Other pairs are compared after trimming their common prefix and suffix.
    """

    def meets_threshold(lengths: Column) -> Column:
        max_edits = _max_allowed_edits(lengths[0], lengths[1], min_similarity)
        return (
            when(F.abs(lengths[0] - lengths[1]) > max_edits, False)
            .when(_edit_distance_upper_bound(left, right, max_edits) <= max_edits, True)
            .otherwise(_is_within_edit_distance(left, right, max_edits))
        )

    return let(array(length(left), length(right)), meets_threshold)


def _is_within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check for an edit distance of at most ``max_edits``, skipping any common prefix or suffix."""

    def common_affix_length(
        get_affix: Callable[[Column, Column], Column], limit: Column
    ) -> Column:
        def extend_match(matched_len: Column, step: Column) -> Column:
            candidate_len = matched_len + step
            is_match = (candidate_len <= limit) & (
                get_affix(left, candidate_len) == get_affix(right, candidate_len)
            )
            return when(is_match, candidate_len).otherwise(matched_len)

        return aggregate(
            lit([2**bit for bit in range(30, -1, -1)]), lit(0), extend_match
        )

    def compare_trimmed(prefix_len: Column, suffix_len: Column) -> Column:
        trimmed = (
            line.substr(prefix_len + 1, length(line) - prefix_len - suffix_len)
            for line in (left, right)
        )
        return call_function("levenshtein", *trimmed, max_edits) >= 0

    def compare_after_prefix(prefix_len: Column, min_len: Column) -> Column:
        return let(
            common_affix_length(F.right, min_len - prefix_len),
            lambda suffix_len: compare_trimmed(prefix_len, suffix_len),
        )

    min_len = least(length(left), length(right))
    return let(
        min_len,
        lambda limit: let(
            common_affix_length(F.left, limit),
            lambda prefix_len: compare_after_prefix(prefix_len, limit),
        ),
    )


def _max_allowed_edits(
    left_len: Column, right_len: Column, min_similarity: float
) -> Column:
    return floor(greatest(left_len, right_len) * (1 - min_similarity) + 1e-9).cast(
        "int"
    )


def _hash_features(features: Column) -> Column:
    return transform(features, lambda feature: xxhash64(feature))


def _majority_bits_sql(voters: Sequence[str], min_votes: int | None = None) -> str:
    """Build SQL for the bits set in at least ``min_votes`` voters (a majority by default)."""
    min_votes = min_votes or len(voters) // 2 + 1
    if min_votes in (1, len(voters)):
        return f"({(' | ' if min_votes == 1 else ' & ').join(voters)})"
    first, *rest = voters
    return f"(({first} & {_majority_bits_sql(rest, min_votes - 1)}) | {_majority_bits_sql(rest, min_votes)})"


def _edit_distance_upper_bound(
    left: Column, right: Column, max_edits: Column
) -> Column:
    """Return the edit cost of a greedy word alignment, stopping once it exceeds ``max_edits``.

    The alignment state holds the cost so far (``edits``), the word offset of the right line
    relative to the left (``shift``), and the number of consecutive failed realignments (``lost``).
    """

    def align(inputs: Column) -> Column:
        left_words = inputs["ours"]
        right_words = inputs["theirs"]

        def align_word(state: Column, index: Column) -> Column:
            is_match = left_words[index] == get(right_words, index + state["shift"])
            exceeds_limit = state["edits"] > inputs["allowed"]
            return when(is_match | exceeds_limit, state).otherwise(
                _replace_word(inputs, state, index)
            )

        def add_trailing_edits(state: Column) -> Column:
            trailing_words = F.slice(
                right_words, size(left_words) + state["shift"] + 1, size(right_words)
            )
            return state["edits"] + length(_join_with_leading_spaces(trailing_words))

        return aggregate(
            indexes(size(left_words)),
            _alignment_state(*[lit(0)] * 3),
            align_word,
            add_trailing_edits,
        )

    left_words = split(left, " ").alias("ours")
    right_words = split(right, " ").alias("theirs")
    return let(struct(left_words, right_words, max_edits.alias("allowed")), align)


def _replace_word(inputs: Column, state: Column, index: Column) -> Column:
    """Replace a mismatched left word with as many right words as needed to realign the lines.

    If no short replacement works, the word is replaced by a single word, or deleted if the left
    line has more words remaining. After several such failures the search widens in both directions;
    a negative count backtracks over words of the right line.
    """
    left_words = inputs["ours"]
    right_words = inputs["theirs"]
    right_start = index + state["shift"]

    def find_realignment(counts: Column, n_words: int) -> Column:
        def is_aligned(count: Column) -> Column:
            index_pairs = (
                (index + 1 + n, right_start + count + n) for n in range(n_words)
            )
            matches = (
                get(left_words, a).eqNullSafe(get(right_words, b))
                for a, b in index_pairs
            )
            return reduce(and_, matches) & (right_start + count >= 0)

        return get(F.filter(counts, is_aligned), 0)

    def apply_replacement(matched_count: Column) -> Column:
        count = coalesce(
            matched_count,
            (size(left_words) - index <= size(right_words) - right_start).cast("int"),
        )
        span_start = right_start + least(count, lit(0))
        old_text = _join_with_leading_spaces(array(left_words[index]))
        new_text = _join_with_leading_spaces(
            transform(indexes(F.abs(count)), lambda n: get(right_words, span_start + n))
        )
        edits = when(count < 0, length(old_text) + length(new_text)).otherwise(
            levenshtein(old_text, new_text)
        )
        n_failures = when(matched_count.isNull(), state["lost"] + 1).otherwise(0)
        return _alignment_state(
            state["edits"] + edits, state["shift"] + count - 1, n_failures
        )

    search_range = indexes(shiftright(inputs["allowed"] - state["edits"], 1))
    wide_match = find_realignment(
        transform(search_range, lambda n: shiftright(n, 1).bitwiseXOR(-(n % 2))), 3
    )
    use_wide_search = (state["lost"] >= 4) & (bit_count(state["lost"]) == 1)
    return let(
        coalesce(
            find_realignment(lit([1, 0, 2, 3]), 1), when(use_wide_search, wide_match)
        ),
        apply_replacement,
    )


def _alignment_state(edits: Column, shift: Column, n_failures: Column) -> Column:
    return struct(edits.alias("edits"), shift.alias("shift"), n_failures.alias("lost"))


def _join_with_leading_spaces(words: Column) -> Column:
    """Concatenate the words, prefixing each with a space."""
    return concat_ws(" ", lit(""), words)
