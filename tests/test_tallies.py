"""Memory usage tests for the per-partition aggregation behind the tip model."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tipsmith.operators.category_moments import _make_partition_aggregator
from tipsmith.operators.moments import Axes

NUMBERS, CATEGORIES, BATCH = 12, 14, 10_000


def generate_batches(num_batches, group_fn):
    rng = np.random.default_rng(0)
    for batch_index in range(num_batches):
        columns = {"group": group_fn(batch_index * BATCH + np.arange(BATCH))}
        columns |= {f"x{i}": rng.normal(size=BATCH) for i in range(NUMBERS)}
        columns |= {
            f"c{i}": rng.integers(0, 20, BATCH, np.int32) for i in range(CATEGORIES)
        }
        yield pa.record_batch(columns)


def assert_bounded_memory(group_fn, axes=None):
    def measure(num_batches):
        tracemalloc.start()
        try:
            aggregates = pa.concat_batches(
                _make_partition_aggregator(NUMBERS, axes or {})(
                    generate_batches(num_batches, group_fn)
                )
            )
            peak = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        counts = aggregates.to_pandas().query("a == 0 and b == 0")
        assert counts.total.sum() == num_batches * BATCH
        return peak, aggregates.num_rows

    (small_peak, small_row_count), (large_peak, large_row_count) = measure(4), measure(
        40
    )
    assert large_peak <= 1.2 * small_peak
    assert large_row_count <= 1.2 * small_row_count


def test_aggregation_by_fold_uses_bounded_memory():
    assert_bounded_memory(lambda row_index: row_index % 4)


def test_aggregation_by_month_uses_bounded_memory():
    assert_bounded_memory(lambda row_index: row_index // 2500 % 12)


def test_second_pass_with_transformed_axes_uses_bounded_memory():
    axes = Axes(np.ones(NUMBERS), 2 * np.eye(NUMBERS), np.eye(NUMBERS) / 2)
    assert_bounded_memory(
        lambda row_index: row_index % 4, dict.fromkeys(range(4), axes)
    )
