"""Exact quantiles for groups of any size.

Spark's built-in ``percentile`` holds all of a group's distinct values in one task's memory.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, when

from tipsmith.functions.sql_text import literal
from tipsmith.operators.lookups import join_lookup
from tipsmith.operators.ranking import running_totals

# Maps a group's size to its zero-based target ranks, keyed by output column name.
Ranks = Callable[[Column], Mapping[str, Column]]


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    ranks: Ranks,
    mostly_distinct: bool = False,
) -> DataFrame:
    """Return each group's size as ``total`` and its value at each named rank, ignoring nulls.

    Duplicate values are pre-aggregated before the shuffle, which is enough for amounts in cents.
    Set ``mostly_distinct`` for high-cardinality values such as residuals: an extra scan then finds
    the buckets containing the target ranks, and only the values in those buckets are shuffled.
    """
    values_df = df.select(*keys, column).filter(col(column).isNotNull())
    if mostly_distinct:
        ranked_df = _rank_candidate_values(values_df, keys, column, ranks)
    else:
        ranked_df = running_totals(
            values_df.groupBy(*keys, column).count(), keys, [column], "count"
        )
    rank_aggs = [
        F.max(when(_contains_rank(rank), col(column))).alias(name)
        for name, rank in ranks(col("total")).items()
    ]
    return ranked_df.groupBy(*keys, "total").agg(*rank_aggs)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    mostly_distinct: bool = False,
) -> DataFrame:
    """Compute the named quantiles per group, interpolating linearly between adjacent ranks.

    Groups with only null values are omitted.
    """

    def get_adjacent_ranks(total: Column) -> dict[str, Column]:
        return {
            f"{name}_{side}": round_fn((total - 1) * probability)
            for name, probability in quantiles.items()
            for side, round_fn in (("below", floor), ("above", ceil))
        }

    def build_interpolation_sql(name: str) -> str:
        fraction = f"(total - 1) * {literal(quantiles[name])} % 1"
        return f"{name}_below + ({name}_above - {name}_below) * ({fraction}) AS {name}"

    bounds_df = values_at_ranks(df, keys, column, get_adjacent_ranks, mostly_distinct)
    return bounds_df.selectExpr(*keys, *map(build_interpolation_sql, quantiles))


def _contains_rank(rank: Column) -> Column:
    return (col("before") <= rank) & (rank < col("before") + col("count"))


def _rank_candidate_values(
    df: DataFrame, keys: Sequence[str], column: str, ranks: Ranks
) -> DataFrame:
    """Compute ``before``, ``count`` and ``total`` for values in buckets holding a target rank."""
    # The bucket ID is non-decreasing in the value, and a group has at most 32,769 buckets.
    bucket_id = expr(
        f"int(sign({column}) * least(rint(sqrt(abs({column})) * 64), 16384))"
    )
    bucketed_df = df.withColumn("_cell", bucket_id)
    window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed_df.groupBy(*keys, "_cell")
        .count()
        .withColumn(
            "before", F.sum("count").over(window.orderBy("_cell")) - col("count")
        )
        .withColumn("total", F.sum("count").over(window))
        .filter(reduce(or_, map(_contains_rank, ranks(col("total")).values())))
        .selectExpr(*keys, "_cell", "before AS _cell_start", "total AS _group_size")
    )
    bucket_keys = [*keys, "_cell_start", "_group_size"]
    candidates = (
        join_lookup(bucketed_df, target_buckets, [*keys, "_cell"], "inner")
        .groupBy(*bucket_keys, column)
        .count()
    )
    return running_totals(candidates, bucket_keys, [column], "count").selectExpr(
        *keys, column, "count", "_cell_start + before AS before", "_group_size AS total"
    )
