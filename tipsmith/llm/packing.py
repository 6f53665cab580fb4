"""Pack tokenized documents into as few fixed-capacity sequences as possible.

Tasks tokenize the texts and split only those that exceed the capacity. Spark counts the pieces of
each length, and that histogram is the planner's only input. The pieces are then ranked by length,
and each piece's rank determines its slot in the plan.
"""

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from tipsmith.llm.batches import (
    WHITESPACE,
    binary_slices,
    build_translation_table,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    iter_text_chunks,
)
from tipsmith.llm.packing_plan import Configuration, plan_sequences
from tipsmith.llm.tables import store
from tipsmith.llm.text import text_or_empty
from tipsmith.llm.word_ids import WordEncoder
from tipsmith.operators.ranking import running_totals

CHUNK_BYTES = 4 * 2**20
MAX_REMEMBERED_WORDS = 1_500_000
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class Tokenization:
    """A tokenizer's JSON definition and the end-of-document token id.

    Set ``word_by_word`` only for a tokenizer that drops whitespace, never lets a token span it, and
    normalizes each character independently of its context. Each task then caches the encoding of
    every distinct word, which is several times faster.
    """

    definition: str
    end_id: int = 0
    word_by_word: bool = False

    @classmethod
    def from_file(
        cls, name: str, directory: str | None = None, **settings
    ) -> "Tokenization":
        """Load a definition on the driver only. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), **settings)


@dataclass(frozen=True)
class PackingResult:
    """Materialized ``PIECES_SCHEMA`` rows and their packing plan. Ids are little-endian uint32."""

    pieces: DataFrame
    plan: Counter[Configuration]

    def placed(self, *columns: str | Column) -> DataFrame:
        """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

        The result also has doc_id, piece, start, length and ``columns``. Only the requested columns
        are shuffled, and pieces of the same length do not have to fit in a single task.
        """
        run_starts, first_sequence_ids, offsets = _compute_slot_runs(self.plan)

        @arrow_udf("sequence_id long, offset long")
        def assign_slot(ranks: pa.Array) -> pa.Array:
            ranks = ranks.to_numpy()
            run_idx = np.searchsorted(run_starts, ranks, side="right") - 1
            slot_fields = [
                first_sequence_ids[run_idx] + ranks - run_starts[run_idx],
                offsets[run_idx],
            ]
            return pa.StructArray.from_arrays(slot_fields, ["sequence_id", "offset"])

        pieces_df = self.pieces.select("doc_id", "piece", "start", "length", *columns)
        weighted_df = pieces_df.withColumns({"corpus": lit(0), "one": lit(1)})
        ranked_df = running_totals(
            weighted_df, ["corpus"], ["length", "doc_id", "piece"], "one"
        )
        return ranked_df.withColumn("seat", assign_slot("before")).select(
            *pieces_df.columns, "seat.*"
        )

    def sequences(self) -> DataFrame:
        """Return each sequence's ``ids`` and its pieces' ``doc_ids`` and ``offsets``, in order."""
        parts = col("parts")
        ids = aggregate(parts["ids"], lit(b""), lambda acc, x: concat(acc, x))
        return (
            self.placed("ids")
            .groupBy("sequence_id")
            .agg(
                sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
                    "parts"
                )
            )
            .select(
                "sequence_id",
                ids.alias("ids"),
                parts["doc_id"].alias("doc_ids"),
                parts["offset"].alias("offsets"),
            )
        )


def pack_documents(
    docs: DataFrame, tokenization: Tokenization, capacity: int = 2048
) -> PackingResult:
    """Tokenize each text in full, split those longer than ``capacity``, and plan the sequences.

    A null or empty text encodes to just the end id. Rows are packed independently, so duplicates
    are kept and null ids are passed through. Pieces of equal length are assigned slots in
    ``doc_id`` order. Other columns are ignored, and empty input produces no sequences.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(tokenization)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            ids, offsets = encoder.encode(chunk["text"])
            n_pieces = -(-np.diff(offsets) // capacity)
            row_idx = np.repeat(np.arange(chunk.num_rows), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            bounds = np.append(offsets[row_idx] + piece_idx * capacity, len(ids))
            columns = {
                "doc_id": chunk["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(bounds),
                "ids": binary_slices(ids, bounds),
            }
            yield pa.record_batch(columns)

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty())
    pieces_df = store(texts_df.mapInArrow(tokenize_and_split, PIECES_SCHEMA))
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in pieces_df.groupBy("length").count().collect():
        demand[length] = count
    return PackingResult(pieces_df, plan_sequences(demand))


def _compute_slot_runs(
    plan: Counter[Configuration],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each slot run's first piece rank, first sequence id and offset, by piece length."""
    runs, sequence_id = [], 0
    for configuration, count in sorted(plan.items()):
        offsets = lengths_to_offsets(np.array(configuration)).tolist()
        runs += [
            (length, sequence_id, offset, count)
            for length, offset in zip(configuration, offsets)
        ]
        sequence_id += count
    _, first_sequence_ids, offsets, counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    return lengths_to_offsets(counts)[:-1], first_sequence_ids, offsets


class _CachingEncoder:
    """A per-task tokenizer with a bounded cache of token ids by word."""

    def __init__(self, tokenization: Tokenization) -> None:
        self.settings = tokenization
        self.tokenizer = Tokenizer.from_str(tokenization.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.word_encoder = WordEncoder(self.tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and text offsets."""
        ids, offsets = (
            self._by_word(texts) if self.settings.word_by_word else self._whole(texts)
        )
        terminated_ids = np.insert(ids, offsets[1:], self.settings.end_id)
        return terminated_ids.astype("<u4"), offsets + np.arange(len(offsets))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode
        ids = [
            np.uint32(encode(text, add_special_tokens=False).ids)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(text_ids) for text_ids in ids])
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        unique_words, codes, offsets = split_words(
            texts, build_translation_table(WHITESPACE, lower=False)
        )
        if len(self.words) > MAX_REMEMBERED_WORDS:
            self._forget()
        cache_idx = (
            pc.index_in(unique_words, self.words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        self._learn(unique_words.take(cache_misses))
        entries = cache_idx[codes]
        sizes = self.sizes[entries]
        ids = self.ids[concat_ranges(lengths_to_offsets(self.sizes)[entries], sizes)]
        return ids, lengths_to_offsets(sizes)[offsets]

    def _learn(self, words: pa.Array) -> None:
        ids, sizes = self.word_encoder.encode(words)
        self.words = pa.concat_arrays([self.words, words])
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate(
            [self.sizes, sizes]
        )

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)
