"""Benchmark decontamination using a positional inverted index.

The corpus is split into segments of a few megabytes. The index has one row per segment and term,
holding the term's positions in that segment, so even the most frequent term's posting list is
spread across segments. A search reads only the rows for the benchmark's terms. Within each segment
it takes the positions of a window's rarest term as candidates and intersects them with the other
terms' posting lists, adjusted for their offsets in the window. The index is built once and can be
reused for any number of benchmarks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tipsmith.llm.batches import (
    binary_slices,
    build_translation_table,
    iter_numbered_chunks,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    get_text_buffers,
)
from tipsmith.llm.tables import join_with_auto_broadcast, store, row_as_struct
from tipsmith.llm.text import DOC_KEY_COLUMNS, doc_key_exprs, text_or_empty

# Words are runs of digits, a-z and non-ASCII characters, after lowercasing A-Z.
TRANSLATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower=True
)
SEGMENT_BYTES = 8 * 2**20
BENCHMARK_BLOCK_BYTES = 4 * 2**20
CANDIDATE_BATCH_SIZE = 1_000_000
# Sentinel term whose row stores a segment's document end positions and document keys.
DOCUMENT_END_TERM = ""
INDEX_SCHEMA = "segment long, term string, gaps binary, doc_ids array<long>, text_hashes array<long>"
MATCH_SCHEMA = "doc_id long, text_hash long, item_id string, start int, end int"


@dataclass(frozen=True)
class BenchmarkWindows:
    """Benchmark word n-grams: window i is the first ``lengths[i]`` term IDs of ``terms[i]``."""

    vocabulary: pa.Array
    terms: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build, write and return the inverted index of all words in ``docs``, without a shuffle.

    Posting lists are delta-encoded as little-endian 32-bit integers. An index written to ``path``
    can be reloaded with ``spark.read.parquet``.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, chunk in iter_numbered_chunks(batches, segment_bytes):
            yield from _build_segment_postings(segment, chunk)

    return store(
        docs.select(*doc_key_exprs(), text_or_empty()).mapInArrow(
            build_postings, INDEX_SCHEMA
        ),
        path,
    )


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find the word spans [``start``, ``end``) matching each benchmark (``item_id``, ``text``) row.

    A window is ``window`` consecutive words, or the whole item if it is shorter. With ``slop`` 0 it
    must match as an exact phrase; otherwise its words must appear in order, with up to ``slop``
    other words in between. Overlapping matches of the same item are merged. Item IDs are returned
    as strings, and an item without words matches nothing. The benchmark's size is computed first,
    and it is sent to the tasks in blocks of about ``block_bytes``.
    """
    spark = index.sparkSession
    items = benchmark.select(col("item_id").cast("string"), text_or_empty()).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    n_blocks = math.ceil(total_bytes / block_bytes)
    match_dfs = [spark.createDataFrame([], MATCH_SCHEMA).limit(0)]
    for block in range(n_blocks):
        in_block = pmod(xxhash64("item_id", "text"), n_blocks) == block
        windows = _build_windows(items.filter(in_block).toArrow(), window)
        if len(windows.lengths):
            terms = pa.table(
                {"term": windows.vocabulary.to_pylist() + [DOCUMENT_END_TERM]}
            )
            postings = index.join(
                broadcast(spark.createDataFrame(terms)), "term", "left_semi"
            )
            search_segment = _make_segment_searcher(windows, slop)
            match_dfs.append(
                store(
                    postings.groupBy("segment").applyInArrow(
                        search_segment, MATCH_SCHEMA
                    )
                )
            )
    return reduce(DataFrame.union, match_dfs)


def compute_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return contamination statistics for each indexed row.

    The output has ``DOC_KEY_COLUMNS``, ``n_words``, ``n_hit``, ``item_ids`` and ``matches``.
    ``n_hit`` counts the words covered by any match. ``item_ids`` are distinct and sorted; an item
    with a null ID counts toward ``n_hit`` but is not listed. A null or empty text has no words and
    no matches. Rows with null IDs and duplicate rows are treated like any other, other columns are
    ignored, and an empty corpus gives an empty result.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = _decode_gaps(batch["gaps"])[0].astype(np.int64)
            columns = [
                batch["doc_ids"].flatten(),
                batch["text_hashes"].flatten(),
                n_words,
            ]
            yield pa.record_batch(columns, [*DOC_KEY_COLUMNS, "n_words"])

    def accumulate_coverage(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["end"])
        n_new_words = max_end - greatest(acc["reach"], match["start"])
        return struct(
            max_end.alias("reach"), (acc["n_hit"] + n_new_words).alias("n_hit")
        )

    docs = index.filter(col("term") == DOCUMENT_END_TERM).mapInArrow(
        decode_documents, "doc_id long, text_hash long, n_words long"
    )
    doc_matches = matches.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set(struct("start", "end", "item_id"))).alias("found")
    )
    spans = coalesce("found", array().cast(doc_matches.schema["found"].dataType))
    initial_state = struct(lit(0).alias("reach"), lit(0).alias("n_hit"))
    return join_with_auto_broadcast(
        docs, doc_matches, DOC_KEY_COLUMNS, "left", matches.count()
    ).select(
        *DOC_KEY_COLUMNS,
        "n_words",
        aggregate(spans, initial_state, accumulate_coverage)["n_hit"]
        .cast("long")
        .alias("n_hit"),
        sort_array(array_distinct(array_compact(spans["item_id"]))).alias("item_ids"),
        spans.alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows whose text contains a benchmark window, preserving all columns."""
    contaminated_keys = store(
        find_matches(build_index(docs), benchmark, window)
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    keyed_docs = docs.select(row_as_struct(docs), *doc_key_exprs())
    return join_with_auto_broadcast(
        keyed_docs, contaminated_keys, DOC_KEY_COLUMNS, "left_anti"
    ).select("row.*")


def _build_segment_postings(
    segment: int, chunk: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    vocabulary, codes, offsets = split_words(chunk["text"], TRANSLATION_TABLE)
    positions = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))).astype(
        "<u4"
    )
    bounds = lengths_to_offsets(np.bincount(codes, minlength=len(vocabulary)))
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[bounds[:-1]] = positions[bounds[:-1]]

    def build_batch(
        terms: pa.Array, posting_lists: pa.Array, *doc_columns: pa.Array
    ) -> pa.RecordBatch:
        columns = [np.full(len(terms), segment), terms, posting_lists, *doc_columns]
        return pa.record_batch(
            columns, ["segment", "term", "gaps", "doc_ids", "text_hashes"]
        )

    doc_lengths = pa.array([np.diff(offsets).astype("<u4").tobytes()])
    doc_keys = [
        pa.ListArray.from_arrays([0, chunk.num_rows], chunk[name])
        for name in DOC_KEY_COLUMNS
    ]
    yield build_batch(pa.array([DOCUMENT_END_TERM]), doc_lengths, *doc_keys)
    null_keys = pa.nulls(len(vocabulary), pa.list_(pa.int64()))
    yield build_batch(vocabulary, binary_slices(gaps, bounds), null_keys, null_keys)


def _decode_gaps(posting_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_text_buffers(posting_lists)
    return np.frombuffer(data.tobytes(), "<u4"), offsets // 4


def _build_windows(items: pa.Table, window: int) -> BenchmarkWindows:
    vocabulary, codes, offsets = split_words(
        items["text"].combine_chunks(), TRANSLATION_TABLE
    )
    n_words = np.diff(offsets)
    n_windows = np.where(n_words > 0, np.maximum(n_words - window + 1, 1), 0)
    starts = concat_ranges(offsets[:-1], n_windows)
    item_indices = np.repeat(np.arange(len(n_words)), n_windows)
    lengths = np.minimum(n_words[item_indices], window)
    word_indices = starts[:, None] + np.minimum(np.arange(window), lengths[:, None] - 1)
    item_ids = items["item_id"].combine_chunks().cast(pa.string())
    return BenchmarkWindows(
        vocabulary, codes[word_indices], lengths, item_indices, item_ids
    )


def _make_segment_searcher(
    windows: BenchmarkWindows, slop: int
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that searches one segment's postings for ``windows``."""

    def search_segment(postings: pa.Table) -> pa.Table:
        documents = postings.filter(
            pc.equal(postings["term"], DOCUMENT_END_TERM)
        ).to_batches()[0]
        doc_ends = np.cumsum(_decode_gaps(documents["gaps"])[0], dtype=np.int64)
        doc_starts = np.append(0, doc_ends[:-1])
        spans = [np.zeros((4, 0), np.int64)]
        for window_ids, first, last in _find_occurrences(
            _Postings(postings, windows), windows, slop
        ):
            row = np.searchsorted(doc_ends, first, side="right")
            candidates = np.stack([row, windows.items[window_ids], first, last + 1])
            spans.append(_merge_overlapping_spans(candidates[:, last < doc_ends[row]]))
        row, item, first, end = _merge_overlapping_spans(np.concatenate(spans, axis=1))
        return pa.table(
            {
                "doc_id": documents["doc_ids"].flatten().take(row),
                "text_hash": documents["text_hashes"].flatten().take(row),
                "item_id": windows.item_ids.take(item),
                "start": (first - doc_starts[row]).astype(np.int32),
                "end": (end - doc_starts[row]).astype(np.int32),
            }
        )

    return search_segment


class _Postings:
    """A segment's posting lists as one sorted array of ``term_id << 32 | position`` keys."""

    # Not-found sentinel: larger than any position, but too small to reach the next term's keys.
    NOWHERE = 2**30

    def __init__(self, postings: pa.Table, windows: BenchmarkWindows) -> None:
        term_ids = pc.index_in(postings["term"], windows.vocabulary)
        posting_lists = pa.table({"number": term_ids, "gaps": postings["gaps"]})
        posting_lists = posting_lists.drop_null().sort_by("number")
        terms = posting_lists["number"].to_numpy().astype(np.int64)
        gaps, bounds = _decode_gaps(posting_lists["gaps"].combine_chunks())
        prefix_sums = lengths_to_offsets(gaps)
        sizes = np.diff(bounds)
        keys = prefix_sums[1:] + np.repeat(
            (terms << 32) - prefix_sums[bounds[:-1]], sizes
        )
        self.keys = np.concatenate([[-(2**62)], keys, [2**62]])
        self.sizes = np.zeros(len(windows.vocabulary), np.int64)
        self.sizes[terms] = sizes
        self.starts = lengths_to_offsets(self.sizes) + 1

    def positions(self, terms: np.ndarray) -> np.ndarray:
        return self.keys[concat_ranges(self.starts[terms], self.sizes[terms])] & (
            2**32 - 1
        )

    def nearest(
        self, terms: np.ndarray, positions: np.ndarray, step: int
    ) -> np.ndarray:
        """Find each term's nearest occurrence at or after (step 1) or at or before (-1) a position."""
        base = terms.astype(np.int64) << 32
        key_indices = np.searchsorted(self.keys, base + positions + (step < 0)) - (
            step < 0
        )
        found = self.keys[key_indices] - base
        return np.where((found >= 0) & (found < 2**32), found, step * self.NOWHERE)


def _find_occurrences(
    postings: _Postings, windows: BenchmarkWindows, slop: int
) -> Iterator[tuple]:
    """Yield each occurrence's window index, first position and last position, in bounded batches."""
    terms = windows.terms
    width = windows.terms.shape[1]
    frequencies = np.where(
        np.arange(width) < windows.lengths[:, None], postings.sizes[terms], 2**62
    )
    by_rarity = np.minimum(
        np.argsort(frequencies, axis=1), windows.lengths[:, None] - 1
    )
    n_candidates = frequencies.min(axis=1)
    batch_ids = np.cumsum(n_candidates) // CANDIDATE_BATCH_SIZE
    for batch in np.split(
        np.arange(len(batch_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        window_ids = np.repeat(batch, n_candidates[batch])
        anchor = postings.positions(terms[batch, by_rarity[batch, 0]])
        for rank in range(1, width):
            offset = by_rarity[window_ids, rank]
            expected = anchor + offset - by_rarity[window_ids, 0]
            actual = postings.nearest(terms[window_ids, offset], expected - slop, 1)
            is_match = actual <= expected + slop
            window_ids = window_ids[is_match]
            anchor = anchor[is_match]
        extend = partial(
            _extend_from_anchor,
            postings,
            windows,
            window_ids,
            anchor,
            by_rarity[window_ids, 0],
        )
        first, last = extend(-1), extend(1)
        within_slop = last - first < windows.lengths[window_ids] + slop
        yield window_ids[within_slop], first[within_slop], last[within_slop]


def _extend_from_anchor(
    postings: _Postings,
    windows: BenchmarkWindows,
    which: np.ndarray,
    anchor: np.ndarray,
    offset: np.ndarray,
    step: int,
) -> np.ndarray:
    """Greedily match each window's words on one side of its anchor; return the outermost position."""
    position = anchor.copy()
    for distance in range(1, windows.terms.shape[1]):
        term_offset = offset + step * distance
        active = np.flatnonzero(
            (term_offset >= 0) & (term_offset < windows.lengths[which])
        )
        terms = windows.terms[which[active], term_offset[active]]
        position[active] = postings.nearest(terms, position[active] + step, step)
    return position


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping (row, item, start, end) spans that share a row and item."""
    _, item, start, end = spans = spans[:, np.lexsort(spans[[2, 1]])]
    max_end = np.maximum.accumulate(item << 32 | end)
    group_starts = np.flatnonzero((item << 32 | start) >= np.append(-1, max_end)[:-1])
    merged = spans[:, group_starts]
    merged[3] = np.maximum.reduceat(end, group_starts)
    return merged
