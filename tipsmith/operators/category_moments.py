"""Joint moments of one-hot encoded categorical columns and numeric columns.

The cross-products of two one-hot blocks form a contingency table. Each task computes partial
aggregates for those tables without materializing feature vectors, and Spark merges the results.
Terms are created only for observed values, so categories need not be known in advance. The driver
collects one square cross-product matrix per group.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tipsmith.functions.sql_text import quoted
from tipsmith.operators.moments import (
    Axes,
    Moments,
    ProductSums,
    compute_stable_moments,
    symmetric_from_upper,
)

ROWS_PER_CHUNK = 10_000

# Within a group, a matrix cell is keyed by two (column index, value) terms. Column 0 is the
# constant 1, followed by the numeric columns and then the categorical ones. Two negative sentinel
# values of "a" mark the maximum and the negated minimum of a numeric column.
_CELL_KEY_COLUMNS = ("group", "a", "a_value", "b", "b_value")
_GREATEST, _MINUS_LEAST = -1, -2


def category_moments(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    group: Column,
) -> dict[int, Moments]:
    """Compute moments per non-empty integer ``group``, with numeric terms before one-hot terms.

    Input columns must have no missing values, and categorical columns must be integers.
    """
    input_df = df.select(
        group.cast("int").alias("group"),
        *(
            expr(f"double({quoted(name)}) AS x{i}")
            for i, name in enumerate(numeric_cols)
        ),
        *(expr(f"{quoted(name)} AS c{i}") for i, name in enumerate(categorical_cols)),
    )
    schema = ", ".join(
        [*(f"{name} bigint" for name in _CELL_KEY_COLUMNS), "total double"]
    )
    total = when(col("a") < 0, F.max("total")).otherwise(F.sum("total")).alias("total")

    def compute_product_sums(axes: Mapping[int, Axes] | None) -> dict[int, ProductSums]:
        partials_df = input_df.mapInArrow(
            _make_partition_aggregator(len(numeric_cols), axes or {}), schema
        )
        return _product_sums(
            partials_df.groupBy(*_CELL_KEY_COLUMNS).agg(total).toArrow(),
            categorical_cols,
            numeric_cols,
        )

    return compute_stable_moments(compute_product_sums)


def _product_sums(
    cells: pa.Table, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> dict[int, ProductSums]:
    group, a, a_value, b, b_value, total = (
        column.to_numpy() for column in cells.columns
    )
    terms, row_indices, col_indices = list(numeric_cols), a.copy(), b.copy()
    for column_id, name in enumerate(categorical_cols, 1 + len(numeric_cols)):
        categories = np.unique(b_value[(a == 0) & (b == column_id)])
        for indices, column_ids, values in (
            (row_indices, a, a_value),
            (col_indices, b, b_value),
        ):
            mask = column_ids == column_id
            indices[mask] = 1 + len(terms) + np.searchsorted(categories, values[mask])
        terms += [(name, value) for value in categories.tolist()]

    def build_group_sums(group_mask: np.ndarray) -> ProductSums:
        # The negative sentinels index two extra rows, which hold the maxima and negated minima.
        matrix = np.zeros((3 + len(terms), 1 + len(terms)))
        matrix[row_indices[group_mask], col_indices[group_mask]] = total[group_mask]
        # A 0/1 indicator equals its square, so its diagonal entry is its count.
        indicators = np.arange(1 + len(numeric_cols), 1 + len(terms))
        matrix[indicators, indicators] = matrix[0, indicators]
        ranges = np.column_stack([-matrix[_MINUS_LEAST], matrix[_GREATEST]])[
            1 : 1 + len(numeric_cols)
        ]
        return ProductSums(tuple(terms), symmetric_from_upper(matrix[:-2]), ranges)

    return {
        group_id: build_group_sums(group == group_id)
        for group_id in np.unique(group).tolist()
    }


def _make_partition_aggregator(n_numeric: int, axes: Mapping[int, Axes]) -> Callable:
    """Build a self-contained ``mapInArrow`` function, so executors do not need this package.

    Rows are aggregated incrementally and then discarded, so a task holds one square cross-product
    matrix per group, regardless of how many rows it reads.
    """
    n_dense = 1 + n_numeric
    chunk_size = ROWS_PER_CHUNK
    transforms = {
        group: (group_axes.origin, group_axes.forward)
        for group, group_axes in axes.items()
    }

    def index_categories(batch: pa.RecordBatch, terms: dict[tuple, int]) -> np.ndarray:
        """Return the term index per categorical column and row, adding new values to ``terms``."""
        term_indices = np.empty((batch.num_columns - n_dense, batch.num_rows), np.int64)
        for column_id, column in enumerate(batch.columns[n_dense:], n_dense):
            encoded = column.dictionary_encode()
            values = encoded.dictionary.to_numpy().tolist()
            lookup = np.array(
                [terms.setdefault((column_id, value), len(terms)) for value in values]
            )
            term_indices[column_id - n_dense] = lookup[encoded.indices.to_numpy()]
        return term_indices

    def accumulate_products(
        matrix: np.ndarray, x: np.ndarray, term_indices: np.ndarray
    ) -> None:
        x = np.vstack([np.ones(x.shape[1]), x])
        matrix[:n_dense, :n_dense] += np.triu(x @ x.T)
        for i, weights in enumerate(x):
            matrix[i] += np.bincount(
                term_indices.ravel(), np.tile(weights, len(term_indices)), len(matrix)
            )
        for i, row_indices in enumerate(term_indices[:-1], 1):
            np.add.at(
                matrix.ravel(),
                (row_indices * len(matrix) + term_indices[i:]).ravel(),
                1.0,
            )

    def build_record_batch(
        group: int, a: np.ndarray, b: np.ndarray, totals: np.ndarray
    ) -> pa.RecordBatch:
        keys = (np.full(len(totals), group), *a.T, *b.T)
        columns = [*(key.astype(np.int64) for key in keys), totals]
        return pa.record_batch(columns, [*_CELL_KEY_COLUMNS, "total"])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        terms = {(column_id, 0): column_id for column_id in range(n_dense)}
        matrices = {}
        extrema = {}
        chunks = (
            batch.slice(i, chunk_size)
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        )
        for chunk in chunks:
            groups, term_indices = chunk["group"].to_numpy(), index_categories(
                chunk, terms
            )
            numeric = np.stack(
                [column.to_numpy() for column in chunk.columns[1:n_dense]]
            )
            for group in np.unique(groups).tolist():
                x, group_term_indices = (
                    arr.compress(groups == group, axis=1)
                    for arr in (numeric, term_indices)
                )
                chunk_extrema = np.concatenate([x.max(axis=1), -x.min(axis=1)])
                extrema[group] = np.maximum(
                    extrema.get(group, chunk_extrema), chunk_extrema
                )
                if group in transforms:
                    origin, forward = transforms[group]
                    x = forward.T @ (x - origin[:, None])
                matrix = matrices.setdefault(group, np.zeros((0, 0)))
                if len(matrix) < len(terms):
                    matrix = matrices[group] = np.pad(
                        matrix, (0, len(terms) - len(matrix))
                    )
                accumulate_products(matrix, x, group_term_indices)

        term_keys = np.array(list(terms))
        sentinel_keys = np.repeat(
            [(_GREATEST, 0), (_MINUS_LEAST, 0)], n_numeric, axis=0
        )
        for group, matrix in matrices.items():
            yield build_record_batch(
                group,
                sentinel_keys,
                np.tile(term_keys[1:n_dense], (2, 1)),
                extrema[group],
            )
            a, b = np.nonzero(matrix)
            yield build_record_batch(group, term_keys[a], term_keys[b], matrix[a, b])

    return aggregate_partition
