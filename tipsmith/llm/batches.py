"""Arrow batch utilities: size-bounded chunking, tokenization and integer compression."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 64


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts.

    The words of text i are ``codes[offsets[i]:offsets[i + 1]]``, as indices into ``distinct``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def build_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a byte table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    table = bytes(range(256)).lower() if lower else bytes(range(256))
    return bytes(SPACE if byte in separators else byte for byte in table)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks of about ``chunk_bytes`` of ``text``, never splitting a text."""
    pending, remaining_bytes = [], chunk_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            pending.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - int(cumulative_bytes[n_rows - 1])
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], chunk_bytes
    if pending:
        yield pa.concat_batches(pending)


def iter_numbered_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Like ``iter_text_chunks``, but pair each chunk with an ID that is unique across tasks.

    The IDs should only be written to a table, which commits either all rows of a single task
    attempt or none.
    """
    return enumerate(
        iter_text_chunks(batches, chunk_bytes), TaskContext.get().partitionId() << 24
    )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based byte offsets of a text array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize non-null texts into words after applying a ``build_translation_table`` mapping."""
    raw_bytes, offsets = get_text_buffers(texts)
    data = np.frombuffer(raw_bytes.tobytes().translate(translation_table), np.uint8)
    is_word_byte = data != SPACE
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]

    word_bytes = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), offsets),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    is_nonempty = offsets[:-1] < offsets[1:]
    sums = np.zeros(
        len(is_nonempty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array with the raw bytes of each segment of ``values``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def compress_columns(columns: Sequence[np.ndarray], n_delta_columns: int = 0) -> bytes:
    """Compress equal-length columns of non-negative integers.

    The first ``n_delta_columns`` columns should be mostly increasing, and are stored as
    zigzag-encoded deltas. Each byte plane is compressed separately, as high bytes are mostly 0.
    """
    codec = pa.Codec("zstd", 1)
    planes = []
    widths = []
    for i, column in enumerate(columns):
        column = column.astype("<i8")
        if i < n_delta_columns:
            deltas = np.diff(column, prepend=0)
            column = (deltas << 1) ^ (deltas >> 63)
        widths.append((int(column.max(initial=0)).bit_length() + 7) // 8)
        column_bytes = column.view(np.uint8).reshape(-1, 8)
        planes += [
            codec.compress(column_bytes[:, byte].tobytes(), True)
            for byte in range(widths[-1])
        ]
    header = np.array([len(columns[0]), len(columns), n_delta_columns, *widths], "<u4")
    return header.tobytes() + b"".join(planes)


def decompress_columns(compressed: bytes) -> list[np.ndarray]:
    """Restore the columns compressed by ``compress_columns``."""
    n_rows, n_columns, n_delta_columns = np.frombuffer(compressed, "<u4", 3).tolist()
    widths = np.frombuffer(compressed, "<u4", n_columns, 12).tolist()
    size = n_rows * sum(widths)
    body = memoryview(compressed)[12 + 4 * n_columns :]
    data = pa.Codec("zstd").decompress(body, size) if size else b""
    planes = iter(np.frombuffer(data, np.uint8).reshape(sum(widths), n_rows))
    columns = []
    for i, width in enumerate(widths):
        column_bytes = np.zeros((n_rows, 8), np.uint8)
        for byte in range(width):
            column_bytes[:, byte] = next(planes)
        column = column_bytes.view("<i8").ravel()
        columns.append(
            np.cumsum((column >> 1) ^ -(column & 1)) if i < n_delta_columns else column
        )
    return columns
