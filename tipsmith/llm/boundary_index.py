"""A learned index that maps a text unit (code point, word or line) to its starting byte offset.

In UTF-8, byte offsets grow almost linearly with unit position. A piecewise linear model with a few
segments therefore predicts them within a small error, and one residual byte per boundary makes the
prediction exact. Fitting takes a few vectorized passes on the executors. Spark can then compute any
boundary arithmetically, without scanning the preceding text.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    conv,
    element_at,
    get,
    lit,
    size,
    substring,
)

from tipsmith.llm.batches import (
    WHITESPACE,
    binary_slices,
    lengths_to_offsets,
    concat_ranges,
    get_text_buffers,
    iter_text_chunks,
)
from tipsmith.llm.text import let

CHUNK_BYTES = 2**18
# Linear segments connect the knots (units[i], offsets[i]). The last knot is the end of the text.
INDEX_SCHEMA = "units array<int>, offsets array<int>, residuals binary"
RESIDUAL_BIAS = 128


def code_points(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def words(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts. Each word unit includes its trailing ASCII whitespace."""
    is_whitespace = np.isin(data, list(WHITESPACE))
    return ~is_whitespace & np.roll(is_whitespace, 1)


def lines(data: np.ndarray) -> np.ndarray:
    return np.roll(data == ord("\n"), 1)


# Returns a mask of the bytes that start a unit. A text's first byte always starts one.
UnitBoundaryFn = Callable[[np.ndarray], np.ndarray]


def boundary_index(
    text: Column, boundary_fn: UnitBoundaryFn = code_points, max_error: int = 15
) -> Column:
    """Build the index of a non-null text, with a prediction error of at most ``max_error`` bytes."""
    if not 0 <= max_error < RESIDUAL_BIAS:
        raise ValueError(f"A residual byte holds errors up to 127, not {max_error}.")

    @arrow_udf(INDEX_SCHEMA)
    def build_index(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], CHUNK_BYTES)
        return pa.concat_arrays(
            [fit_indexes(chunk["text"], boundary_fn, max_error) for chunk in chunks]
        )

    return build_index(text)


def n_units(index: Column) -> Column:
    return element_at(index["units"], -1).cast("long")


def byte_offset(index: Column, unit: Column) -> Column:
    """Return the byte offset of the zero-based ``unit``: the linear prediction plus the residual."""

    def predict_offset(segment: Column) -> Column:
        (x0, x1), (y0, y1) = (
            (get(index[axis], segment), get(index[axis], segment + 1))
            for axis in ("units", "offsets")
        )
        offset_in_segment = call_function(
            "div", (unit.cast("long") - x0) * (y1 - y0), x1 - x0
        )
        return y0 + coalesce(offset_in_segment, lit(0))

    segment = size(F.filter(index["units"], lambda knot: knot <= unit)) - 1
    residual = conv(
        F.hex(substring(index["residuals"], unit.cast("int") + 1, 1)), 16, 10
    )
    return (let(segment, predict_offset) + residual.cast("int") - RESIDUAL_BIAS).cast(
        "int"
    )


def fit_indexes(
    texts: pa.Array, boundary_fn: UnitBoundaryFn, max_error: int
) -> pa.StructArray:
    """Fit one ``INDEX_SCHEMA`` struct per text, vectorized over the boundaries of all texts."""
    data, text_offsets = get_text_buffers(texts)
    unit_starts = boundary_fn(data)
    unit_starts[text_offsets[text_offsets < len(data)]] = True
    unit_starts = np.flatnonzero(unit_starts)
    end_indices = np.searchsorted(unit_starts, text_offsets[1:])
    boundaries = np.insert(unit_starts, end_indices, text_offsets[1:])
    first_indices = np.append(0, end_indices) + np.arange(len(text_offsets))

    knots, residuals = _fit_segments(
        boundaries, np.union1d(first_indices[:-1], first_indices[1:] - 1), max_error
    )
    knot_offsets = np.searchsorted(knots, first_indices)
    axes = (
        knots - np.repeat(first_indices[:-1], np.diff(knot_offsets)),
        boundaries[knots] - np.repeat(text_offsets[:-1], np.diff(knot_offsets)),
    )
    columns = [
        pa.ListArray.from_arrays(knot_offsets, axis.astype(np.int32)) for axis in axes
    ]
    columns.append(binary_slices(residuals, first_indices))
    return pa.StructArray.from_arrays(columns, ["units", "offsets", "residuals"])


def _fit_segments(
    values: np.ndarray, knots: np.ndarray, max_error: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bisect segments until all are within ``max_error``. Return all knots and the residuals."""
    residuals = np.full(len(values), RESIDUAL_BIAS, np.uint8)
    all_knots = [knots]
    # The linear fit is already exact for segments in which every unit is one byte.
    has_multibyte_units = np.diff(values[knots]) > np.diff(knots)
    low, high = knots[:-1][has_multibyte_units], knots[1:][has_multibyte_units]
    while len(low):
        lengths = high - low
        indices = concat_ranges(low, lengths)
        x0, y0, dx, dy = (
            np.repeat(array, lengths)
            for array in (low, values[low], lengths, values[high] - values[low])
        )
        errors = values[indices] - y0 - (indices - x0) * dy // dx
        residuals[indices] = errors + RESIDUAL_BIAS
        needs_split = (
            np.maximum.reduceat(np.abs(errors), lengths_to_offsets(lengths)[:-1])
            > max_error
        )
        midpoints = (low[needs_split] + high[needs_split]) // 2
        low, high = np.append(low[needs_split], midpoints), np.append(
            midpoints, high[needs_split]
        )
        all_knots.append(midpoints)
    return np.sort(np.concatenate(all_knots)), residuals
