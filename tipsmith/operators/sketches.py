"""Approximate quantiles and distinct counts using bounded-size sketches.

Each task builds its own sketch, and a large table has hundreds of thousands of tasks. Sketches
are therefore merged in two stages, so that no single task has to merge all of them.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tipsmith.functions.numbers import finite_sql
from tipsmith.functions.sql_text import literal, quoted
from tipsmith.operators.columns import COLUMN_NAME, aggregate_columns

# Exact up to this many values. Above that, the rank error is within 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# Exact up to 2**14 distinct values. Above that, the standard error is 0.8%.
DISTINCT_SKETCH_BITS = 14

_TASKS_PER_MERGE = 64


def approx_quantiles(
    df: DataFrame,
    names: Sequence[str],
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute approximate quantiles and an exact ``n_values`` count per group and column.

    Only finite values are included. Results may vary between runs within the sketch's error bound.
    """
    partial_sketches = partial_aggregate(
        df, names, group_cols, lambda name: {"sketch": quantile_sketch_sql(name)}
    )
    sketches = partial_sketches.groupBy(*group_cols, COLUMN_NAME).agg(
        merged_quantile_sketch()
    )
    n_values_sql = "kll_sketch_get_n_double(sketch) AS n_values"
    return sketches.selectExpr(
        *group_cols, COLUMN_NAME, n_values_sql, *sketch_quantiles_sql(quantiles)
    )


def quantile_sketch_sql(name: str) -> str:
    """Return a SQL aggregate that builds a KLL sketch of a column's finite values."""
    return f"kll_sketch_agg_double({finite_sql(name)}, {QUANTILE_SKETCH_SIZE})"


def merged_quantile_sketch() -> Column:
    """Return an aggregate that merges the KLL sketches in the ``sketch`` column."""
    return expr(f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch")


def sketch_quantiles_sql(quantiles: Mapping[str, float]) -> list[str]:
    """Return SQL expressions for the named quantiles of ``sketch`` (null if it is empty)."""
    return [
        f"if(kll_sketch_get_n_double(sketch) > 0,"
        f" kll_sketch_get_quantile_double(sketch, {literal(probability)}), NULL) AS {name}"
        for name, probability in quantiles.items()
    ]


def approx_distinct(
    df: DataFrame, names: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Estimate the number of distinct non-null values per group and column.

    The Theta sketch keeps the smallest hashes, so row order and duplicates do not affect it.
    """

    def theta_sketch_sql(name: str) -> str:
        hash_sql = f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        return f"theta_sketch_agg({hash_sql}, {DISTINCT_SKETCH_BITS})"

    partial_sketches = partial_aggregate(
        df, names, group_cols, lambda name: {"sketch": theta_sketch_sql(name)}
    )
    estimate_sql = (
        f"theta_sketch_estimate(theta_union_agg(sketch, {DISTINCT_SKETCH_BITS}))"
    )
    return partial_sketches.groupBy(*group_cols, COLUMN_NAME).agg(
        expr(estimate_sql).alias("n_distinct")
    )


def partial_aggregate(
    df: DataFrame,
    names: Sequence[str],
    group_cols: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Run the first merge stage: apply ``aggregate_columns`` to each bucket of partitions."""
    bucketed_df = df.withColumn(
        "_bundle", expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}")
    )
    return aggregate_columns(
        bucketed_df, names, [*group_cols, "_bundle"], build_aggregates
    ).drop("_bundle")
