"""Encode a corpus as blocks of token ids and partition its n-grams.

Ids are ranks by descending frequency. Frequent words therefore get small ids that compress well,
and a word's count can be looked up by id in a table with one row per distinct count. That table
has at most sqrt(2 * n_tokens) rows. The vocabulary itself stays in Spark.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit, posexplode_outer

from tipsmith.llm.batches import (
    WHITESPACE,
    build_translation_table,
    iter_numbered_chunks,
    lengths_to_offsets,
    compress_columns,
    split_words,
    decompress_columns,
)
from tipsmith.llm.parcels import iter_rows
from tipsmith.llm.tables import store
from tipsmith.llm.text import text_or_empty
from tipsmith.operators.ranking import running_totals

BLOCK_BYTES = 8 * 2**20
# End-of-text token, also used as padding for the two positions before a text's first word.
# It cannot collide with a real word, since words are never empty.
END_WORD = ""
# Reserved ids for the end token and out-of-vocabulary words. Vocabulary ids start at FIRST_WORD.
END, UNKNOWN, FIRST_WORD = 0, 1, 2
MAX_HOT_PAIRS = 100_000
BLOCK_SCHEMA = "block long, doc_ids array<long>, trains array<boolean>, sizes binary, tokens binary"


@dataclass(frozen=True)
class WordFrequencies:
    """Run-length encoded word counts, indexed by word id.

    Every id from ``first_ids[i]`` up to the start of the next run has the count ``counts[i]``.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    n_ids: np.ndarray
    partition_tokens: int

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ self.n_ids)

    @property
    def n_partitions(self) -> int:
        return self.n_tokens // self.partition_tokens + 1

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[self._runs(ids)]

    def partition(self, word_ids: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """Assign n-grams keyed by ``word_ids`` to partitions of roughly equal size.

        Words are range-partitioned by cumulative count. A frequent word is spread across its
        range by the hash of ``salt`` to avoid skew; any other word maps to a single partition.
        """
        base_offsets = (
            lengths_to_offsets(self.counts * self.n_ids)[:-1]
            - self.first_ids * self.counts
        )
        run_idx = self._runs(word_ids)
        counts = self.counts.take(run_idx)
        frequent_idx = np.flatnonzero(counts > self.partition_tokens // 4)
        hash_fractions = (
            salt[frequent_idx].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        ) / 2.0**64
        salt_offsets = (hash_fractions * counts[frequent_idx]).astype(np.int64)
        # These arrays are large, so the remaining operations run in place.
        positions = np.multiply(counts, word_ids, out=counts)
        positions += base_offsets.take(run_idx)
        positions[frequent_idx] += salt_offsets
        positions //= self.partition_tokens
        return positions

    def _runs(self, ids: np.ndarray) -> np.ndarray:
        """Return the run index of each id.

        Most ids are small, so a lookup table of size ``len(ids)`` avoids a binary search for them.
        """
        run_lengths = np.diff(np.minimum(self.first_ids, len(ids)), append=len(ids))
        run_idx = np.repeat(np.arange(len(run_lengths)), run_lengths).take(
            ids, mode="clip"
        )
        rare_idx = np.flatnonzero(ids >= len(ids))
        run_idx[rare_idx] = (
            np.searchsorted(self.first_ids, ids[rare_idx], side="right") - 1
        )
        return run_idx


@dataclass(frozen=True)
class HotPairs:
    """Sorted bigrams (v, w) that are too frequent for a single partition.

    Their trigrams are salted by u, so their total ``counts`` are stored here. Each bigram is owned
    by the partition that holds its trigram with the smallest u, ``least_u``.
    """

    v: np.ndarray
    w: np.ndarray
    counts: np.ndarray
    least_u: np.ndarray

    def find(self, v: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input indices of the hot pairs and their indices in this table."""
        candidate_idx = np.flatnonzero(
            (v <= self.v.max(initial=-1)) & (w <= self.w.max(initial=-1))
        )
        table_idx = find_rows([v[candidate_idx], w[candidate_idx]], [self.v, self.w])
        return candidate_idx[table_idx >= 0], table_idx[table_idx >= 0]

    def salt(self, v: np.ndarray, w: np.ndarray, u: np.ndarray) -> np.ndarray:
        """Return the salt that spreads the trigrams of a frequent v across its partitions."""
        hot_idx, _ = self.find(v, w)
        salt = w.copy() if len(hot_idx) else w
        salt[hot_idx] += u[hot_idx]
        return salt


def find_hot_pairs(encoded_blocks: DataFrame, frequencies: WordFrequencies) -> HotPairs:
    """Count training bigrams of frequent words and return the hot ones, at most ``MAX_HOT_PAIRS``."""
    threshold = max(
        frequencies.partition_tokens // 4, frequencies.n_tokens // MAX_HOT_PAIRS
    )
    first_rare_id = FIRST_WORD + frequencies.n_ids[FIRST_WORD:] @ (
        frequencies.counts[FIRST_WORD:] > threshold
    )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            u, v, w, offsets = extract_trigrams(block)
            train_mask = np.repeat(block["trains"], np.diff(offsets))
            candidate_idx = np.flatnonzero(
                train_mask & (v < first_rare_id) & (w < first_rare_id)
            )
            (v, w), pair_idx = distinct_rows([v[candidate_idx], w[candidate_idx]])
            min_u = np.full(len(v), u.max())
            np.minimum.at(min_u, pair_idx, u[candidate_idx])
            yield pa.record_batch(
                {"v": v, "w": w, "n": np.bincount(pair_idx), "u": min_u}
            )

    by_pair = encoded_blocks.mapInArrow(
        count_pairs, "v long, w long, n long, u long"
    ).groupBy("v", "w")
    hot_rows = (
        by_pair.agg(F.sum("n").alias("n"), F.min("u"))
        .filter(col("n") > threshold)
        .collect()
    )
    return HotPairs(*np.array(sorted(hot_rows), np.int64).reshape(-1, 4).T)


def split_into_blocks(
    docs: DataFrame, is_train: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize documents into dictionary-encoded ``BLOCK_SCHEMA`` rows.

    Tokens index into the block's own ``words`` column, and ``counts`` holds their training counts.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, chunk in iter_numbered_chunks(batches, block_bytes):
            unique_words, codes, offsets = split_words(
                chunk["text"], build_translation_table(WHITESPACE, lower=True)
            )
            tokens = np.insert(codes + 1, offsets[1:], 0)
            sizes = np.diff(offsets) + 1
            train_mask = np.repeat(
                chunk["trains"].to_numpy(zero_copy_only=False), sizes
            )
            words = pa.concat_arrays([pa.array([END_WORD]), unique_words])
            columns = {
                "block": [block_id],
                "doc_ids": _to_single_list_array(chunk["doc_id"]),
                "trains": _to_single_list_array(chunk["trains"]),
                "sizes": [compress_columns([sizes])],
                "tokens": [compress_columns([tokens])],
                "words": _to_single_list_array(words),
                "counts": _to_single_list_array(
                    pa.array(np.bincount(tokens[train_mask], minlength=len(words)))
                ),
            }
            yield pa.record_batch(columns)

    texts_df = docs.select(
        col("doc_id").cast("long"),
        text_or_empty(),
        is_train.eqNullSafe(True).alias("trains"),
    )
    return texts_df.mapInArrow(
        build_blocks, f"{BLOCK_SCHEMA}, words array<string>, counts array<long>"
    )


def count_words(blocks: DataFrame) -> DataFrame:
    """Count the training tokens, returning ``word`` and ``count`` columns."""
    block_counts = blocks.select(inline(arrays_zip("words", "counts"))).toDF(
        "word", "count"
    )
    return (
        block_counts.filter(col("count") > 0)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def build_vocabulary(word_counts: DataFrame) -> DataFrame:
    """Assign each ``word`` an ``id`` in order of descending frequency."""
    words_df = word_counts.filter(col("word") != END_WORD).select(
        "word",
        (-col("count")).alias("rarity"),
        lit(0).alias("corpus"),
        lit(1).alias("one"),
    )
    ranked_df = running_totals(words_df, ["corpus"], ["rarity", "word"], "one")
    return ranked_df.select("word", (col("before") + FIRST_WORD).alias("id"))


def compute_word_frequencies(
    word_counts: DataFrame, partition_tokens: int
) -> WordFrequencies:
    """Build the frequency table for the ids assigned by ``build_vocabulary``."""
    runs = (
        word_counts.groupBy(col("word") == END_WORD, "count")
        .agg(F.count("*"))
        .collect()
    )
    n_end_tokens = sum(count for is_end, count, _ in runs if is_end)
    word_runs = sorted(
        ((count, n) for is_end, count, n in runs if not is_end), reverse=True
    )
    counts, n_ids = np.array([(n_end_tokens, 1), (0, 1), *word_runs], np.int64).T
    return WordFrequencies(
        lengths_to_offsets(n_ids)[:-1], counts, n_ids, partition_tokens
    )


def encode_blocks(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map block-local tokens to vocabulary ids, returning ``BLOCK_SCHEMA`` rows.

    Each distinct word is looked up only once per block.
    """

    def encode_block(block: pa.Table, matches: pa.Table) -> pa.Table:
        (tokens,) = decompress_columns(block["tokens"][0].as_py())
        ids = np.full(tokens.max() + 1, UNKNOWN)
        ids[0] = END
        ids[matches["place"].to_numpy()] = matches["id"].to_numpy()
        return block.drop_columns("tokens").append_column(
            "tokens", [[compress_columns([ids[tokens]])]]
        )

    block_words_df = blocks.select(
        col("block").alias("asker"), posexplode_outer("words").alias("place", "word")
    )
    matched_df = block_words_df.join(vocabulary, "word").select("asker", "place", "id")
    cogrouped = (
        blocks.drop("words", "counts")
        .groupBy("block")
        .cogroup(matched_df.groupBy("asker"))
    )
    return store(cogrouped.applyInArrow(encode_block, BLOCK_SCHEMA))


def extract_trigrams(
    block: dict,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the trigram ending at each token as arrays u, v and w, plus each text's offset."""
    (w,), offsets = decompress_columns(block["tokens"]), lengths_to_offsets(
        decompress_columns(block["sizes"])[0]
    )
    v = np.roll(w, 1)
    u = np.roll(v, 1)
    u[offsets[:-1]] = END
    return u, v, w, offsets


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows and the index of each input row among them."""
    order = _argsort_rows(columns)
    sorted_columns = [column.take(order) for column in columns]
    is_group_start = _group_start_mask(sorted_columns)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_group_start) - 1
    group_starts = np.flatnonzero(is_group_start)
    return [column.take(group_starts) for column in sorted_columns], inverse


def distinct_sorted_rows(
    columns: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Deduplicate already sorted rows, with the same output as ``distinct_rows``."""
    is_group_start = _group_start_mask(columns)
    group_starts = np.flatnonzero(is_group_start)
    return [column[group_starts] for column in columns], np.cumsum(is_group_start) - 1


def find_rows(queries: Sequence[np.ndarray], table: Sequence[np.ndarray]) -> np.ndarray:
    """Return each query row's index in a sorted, deduplicated table, or -1 if it is missing."""
    table_size = len(table[0])
    if not table_size:
        return np.full(len(queries[0]), -1)
    keys = np.zeros(table_size + len(queries[0]), np.int64)
    for column in map(np.concatenate, zip(table, queries)):
        column -= column.min()
        bit_width = int(column.max()).bit_length()
        if int(keys.max()).bit_length() + bit_width > 63:
            keys = distinct_rows([keys])[1]
        keys <<= bit_width
        keys |= column
    table_keys = np.append(keys[:table_size], -1)
    query_keys = keys[table_size:]
    indices = np.searchsorted(table_keys[:-1], query_keys)
    return np.where(table_keys[indices] == query_keys, indices, -1)


def _argsort_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that sort rows of non-negative integers lexicographically.

    Sorting int64 values is several times faster than ``argsort``, so this uses an LSD radix sort:
    each row's bits are split into digits that leave the low bits free for a row index.
    """
    indices = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    digits, used_bits = [], 63
    for column in reversed(columns):
        remaining_bits = int(column.max(initial=0)).bit_length()
        while remaining_bits:
            if used_bits == 63:
                digits.append(np.zeros(len(indices), np.int64))
                used_bits = index_bits
            n_bits = min(remaining_bits, 63 - used_bits)
            digits[-1] |= (
                column if n_bits == remaining_bits else column & (2**n_bits - 1)
            ) << used_bits
            used_bits = used_bits + n_bits
            remaining_bits = remaining_bits - n_bits
            column = column >> n_bits if remaining_bits else column
    order = indices
    for digit in digits:
        keys = digit if order is indices else digit.take(order)
        keys |= indices
        keys.sort()
        keys &= 2**index_bits - 1
        order = keys if order is indices else order.take(keys)
    return order


def _group_start_mask(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_group_start = np.ones(len(columns[0]), bool)
    is_group_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_group_start


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
