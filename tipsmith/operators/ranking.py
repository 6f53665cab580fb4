"""Sorting and ranking operators that avoid processing a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, struct

from tipsmith.session import checkpoint
from tipsmith.sources.inputs import create_local_df

Order = Sequence[str | Column]


def preview(df: DataFrame, n: int = 20, order_by: Order = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark keeps only ``n`` rows per group in each task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, weight: str
) -> DataFrame:
    """Add ``before``, the group's exclusive running sum of ``weight``, and ``total``, its full sum.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    by sort order, and each partition is summed independently and offset by the sum of the
    preceding partitions. The sort order must have no ties within a group.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", struct(*keys, spark_partition_id().alias("_number"))
        )
    )
    by_group = Window.partitionBy(*(col("_slice")[key] for key in keys))
    offsets_df = (
        partitioned_df.groupBy("_slice")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_slice",
            (F.sum("_weight").over(by_group.orderBy("_slice")) - col("_weight")).alias(
                "_offset"
            ),
            F.sum("_weight").over(by_group).alias("total"),
        )
    )
    by_partition = Window.partitionBy("_slice").orderBy(*order_by)
    local_sum = F.sum(weight).over(
        by_partition.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(offsets_df, "_slice")
        .withColumn("before", col("_offset") + local_sum - col(weight))
        .drop("_slice", "_offset")
    )


def order_by_category(
    df: DataFrame, column: str, categories: Sequence[str]
) -> DataFrame:
    """Reindex a per-category summary to the order of ``categories``, adding a 1-based ``position``.

    Categories missing from ``df`` get a row of nulls, and unlisted values are dropped.
    """
    order_df = create_local_df(
        df.sparkSession, enumerate(categories, 1), f"position int, {column} string"
    )
    other_cols = [name for name in df.columns if name != column]
    return (
        order_df.join(df, column, "left")
        .select("position", column, *other_cols)
        .orderBy("position")
    )
