"""Histograms, kernel density estimates and distribution drift metrics."""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    var_pop,
    when,
)

from tipsmith.functions.numbers import finite_or_null, finite_sql
from tipsmith.functions.sql_text import literal, quoted
from tipsmith.operators.columns import (
    COLUMN_NAME,
    COLUMN_NUMBER,
    VALUE,
    name_columns,
    stack,
)
from tipsmith.operators.ranking import running_totals
from tipsmith.session import checkpoint
from tipsmith.sources.inputs import create_local_df

BINS = 30
DENSITY_POINTS = 200

# Binning values into cells 1/128 of a bandwidth wide and truncating the kernel at 10 bandwidths
# keeps the density's error below 0.05% of its peak, for up to 10**12 values.
_CELLS_PER_BANDWIDTH = 128
_KERNEL_RADIUS_BANDWIDTHS = 10
_DENSITY_CURVE_SCHEMA = "point int, x double, density double, expected_trips double"

Range = tuple[float, float]


class Spread(NamedTuple):
    """Summary statistics of a column's finite values. If ``n`` is 0, the other fields are None."""

    n: int = 0
    mean: float | None = None
    variance: float | None = None
    low: float | None = None
    high: float | None = None

    @staticmethod
    def of(name: str) -> Column:
        """Return an aggregate expression for a struct of these fields, using population variance."""
        agg_funcs = count, avg, var_pop, F.min, F.max
        return struct(*(agg_func(finite_or_null(name)) for agg_func in agg_funcs))

    @classmethod
    def pooled(cls, group_stats: Iterable["Spread"]) -> "Spread":
        """Combine per-group statistics into overall statistics."""
        group_stats = [stats for stats in group_stats if stats.n]
        if not group_stats:
            return cls()
        counts, means, variances, lows, highs = map(np.array, zip(*group_stats))
        mean = np.average(means, weights=counts)
        variance = np.average(variances + (means - mean) ** 2, weights=counts)
        return cls(
            int(counts.sum()), *map(float, (mean, variance, lows.min(), highs.max()))
        )

    @property
    def bandwidth(self) -> float:
        """The kernel bandwidth by Scott's rule, using the sample standard deviation."""
        return math.sqrt(self.variance * (self.n / (self.n - 1))) * self.n**-0.2


def histogram(df: DataFrame, names: Sequence[str], n_bins: int = BINS) -> DataFrame:
    """Count each column's finite values in equal-width bins between its minimum and maximum.

    The last bin includes its upper edge, and empty bins are retained. A constant column uses a
    range of width 1 centered on its value, and a column with no finite values produces no rows.
    """
    extrema = df.selectExpr(
        *(f"array(min({finite_sql(name)}), max({finite_sql(name)}))" for name in names)
    ).first()
    ranges = _bin_ranges(dict(zip(names, extrema)))
    empty_bins_df = _empty_bins(df.sparkSession, ranges, n_bins)
    if not ranges:
        return empty_bins_df
    counts_df = (
        stack(df, [], (_bin_index_sql(name, ranges[name], n_bins) for name in ranges))
        .dropna()
        .groupBy(COLUMN_NUMBER, col(VALUE).alias("bin"))
        .agg(count("*").alias("n_trips"))
        .transform(name_columns, ranges)
    )
    return _fill_bin_counts(empty_bins_df, counts_df)


def density_curve(
    df: DataFrame, name: str, n_points: int = DENSITY_POINTS, n_bins: int = BINS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of a column's finite values, using Scott's rule.

    ``expected_trips`` scales the curve to a histogram with ``n_bins`` bins. Values are pre-aggregated
    into narrow cells that contribute only to nearby grid points, so the per-row cost is independent
    of ``n_points``. The result is empty if there are fewer than two distinct values.
    """
    stats = Spread(*df.agg(Spread.of(name)).first()[0])
    if stats.low == stats.high:
        return create_local_df(df.sparkSession, [], _DENSITY_CURVE_SCHEMA)
    return _smooth_with_kernel(
        _aggregate_density_cells(df, name, stats), stats, n_points, n_bins
    )


def histogram_with_density(
    df: DataFrame,
    name: str,
    stats: Spread,
    n_points: int = DENSITY_POINTS,
    n_bins: int = BINS,
) -> tuple[DataFrame, DataFrame]:
    """Compute a column's ``histogram`` and ``density_curve`` in one scan, given its ``stats``.

    Density cells are also split at bin edges, so the histogram counts are exact.
    """
    spark = df.sparkSession
    ranges = _bin_ranges({name: (stats.low, stats.high)})
    empty_bins_df = _empty_bins(spark, ranges, n_bins)
    curve_df = create_local_df(spark, [], _DENSITY_CURVE_SCHEMA)
    if not ranges:
        return empty_bins_df, curve_df
    bin_index = expr(_bin_index_sql(VALUE, ranges[name], n_bins)).alias("bin")
    if stats.low == stats.high:
        constant_df = create_local_df(
            spark, [(stats.low, stats.n)], f"{VALUE} double, count bigint"
        )
        cells_df = constant_df.select(bin_index, "count")
    else:
        cells_df = checkpoint(_aggregate_density_cells(df, name, stats, bin_index))
        curve_df = _smooth_with_kernel(cells_df, stats, n_points, n_bins)
    counts_df = cells_df.select(
        lit(name).alias(COLUMN_NAME), "bin", col("count").alias("n_trips")
    )
    return _fill_bin_counts(empty_bins_df, counts_df), curve_df


def compute_drift(
    current_df: DataFrame, training_df: DataFrame, names: Sequence[str], group_col: str
) -> DataFrame:
    """Measure drift per column between each group of ``current_df`` and all of ``training_df``.

    Only finite values are compared. ``ks_distance`` is the exact Kolmogorov-Smirnov statistic, or
    null if either sample is empty.
    """
    value_exprs = [finite_sql(name) for name in names]
    current_values_df = stack(current_df, [group_col], value_exprs).withColumn(
        "is_new", lit(True)
    )
    training_values_df = stack(training_df, [], value_exprs).withColumn(
        "is_new", lit(False)
    )
    sample_keys = ["is_new", group_col, COLUMN_NUMBER]
    counts_df = (
        current_values_df.unionByName(training_values_df, allowMissingColumns=True)
        .groupBy(*sample_keys, VALUE)
        .agg(count(VALUE).alias("n"))
    )
    # The largest CDF difference occurs at, or just below, one of the group's values. Add those values
    # to the training sample with a count of 0, so both CDFs are evaluated at the same points.
    observed_sql = f"struct(is_new, {group_col}, n)"
    padding_sql = f"struct(false AS is_new, NULL AS {group_col}, 0L AS n)"
    padded_counts_df = (
        counts_df.selectExpr(
            COLUMN_NUMBER, VALUE, f"inline(array({observed_sql}, {padding_sql}))"
        )
        .groupBy(*sample_keys, VALUE)
        .agg(F.sum("n").alias("n"))
    )

    def get_training_value(value: Column, *partition_cols: str) -> Column:
        return F.max(when(~col("is_new"), value)).over(
            Window.partitionBy(*partition_cols)
        )

    cdf_limits = expr("try_divide(before, total)"), expr(
        "try_divide(before + n, total)"
    )
    cdf_diffs = (
        F.abs(cdf - get_training_value(cdf, COLUMN_NUMBER, VALUE)) for cdf in cdf_limits
    )
    return (
        running_totals(padded_counts_df, sample_keys, [VALUE], "n")
        .withColumn("gap", greatest(*cdf_diffs))
        .groupBy(*sample_keys)
        .agg(
            F.sum("n").alias("n_values"),
            expr(f"try_divide(sum(n * {VALUE}), sum(n))").alias("mean"),
            F.max("gap").alias("ks_distance"),
        )
        .withColumn("training_mean", get_training_value(col("mean"), COLUMN_NUMBER))
        .filter("is_new")
        .select(
            group_col, COLUMN_NUMBER, "n_values", "mean", "training_mean", "ks_distance"
        )
        .transform(name_columns, names)
    )


def _bin_ranges(extrema: Mapping[str, Sequence[float | None]]) -> dict[str, Range]:
    return {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, (low, high) in extrema.items()
        if low is not None
    }


def _bin_index_sql(name: str, bounds: Range, n_bins: int) -> str:
    low, high = map(literal, bounds)
    index_sql = (
        f"floor(try_divide({n_bins} * ({quoted(name)} - {low}), {high} - {low}))"
    )
    return (
        f"if({finite_sql(name)} IS NULL, NULL, int(least({index_sql}, {n_bins - 1})))"
    )


def _empty_bins(
    spark: SparkSession, ranges: Mapping[str, Range], n_bins: int
) -> DataFrame:
    return create_local_df(
        spark,
        (
            (
                name,
                i,
                low + i * (high - low) / n_bins,
                low + (i + 1) * (high - low) / n_bins,
                0,
            )
            for name, (low, high) in ranges.items()
            for i in range(n_bins)
        ),
        f"{COLUMN_NAME} string, bin int, bin_lo double, bin_hi double, n_trips bigint",
    )


def _fill_bin_counts(empty_bins_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    return (
        empty_bins_df.unionByName(counts_df, allowMissingColumns=True)
        .groupBy(COLUMN_NAME, "bin")
        .agg(
            F.max("bin_lo").alias("bin_lo"),
            F.max("bin_hi").alias("bin_hi"),
            F.sum("n_trips").alias("n_trips"),
        )
    )


def _aggregate_density_cells(
    df: DataFrame, name: str, stats: Spread, *extra_keys: Column
) -> DataFrame:
    """Bin values into narrow cells, each with a ``count`` and ``center`` (mean offset from the min)."""
    offset = col(VALUE) - stats.low
    return (
        df.select(finite_or_null(name).alias(VALUE))
        .dropna()
        .groupBy(floor(offset * (_CELLS_PER_BANDWIDTH / stats.bandwidth)), *extra_keys)
        .agg(count("*").alias("count"), avg(offset).alias("center"))
    )


def _smooth_with_kernel(
    cells_df: DataFrame, stats: Spread, n_points: int, n_bins: int
) -> DataFrame:
    n = stats.n
    low = stats.low
    high = stats.high
    bandwidth = stats.bandwidth
    center = col("center")
    radius = _KERNEL_RADIUS_BANDWIDTHS * bandwidth
    step = (high - low) / (n_points - 1)
    nearby_points = sequence(
        greatest(floor((center - radius) / step), lit(0)),
        least(ceil((center + radius) / step), lit(n_points - 1)),
    )
    distance = (col("point") * step - center) / bandwidth
    kernels_df = cells_df.withColumn("point", explode(nearby_points)).select(
        "point", (col("count") * exp(distance * distance / -2)).alias("mass")
    )
    grid_df = cells_df.sparkSession.range(n_points, numPartitions=1).selectExpr(
        "id", "0D"
    )
    density = F.sum("mass") / (n * bandwidth * math.sqrt(2 * math.pi))
    return (
        kernels_df.union(grid_df)
        .groupBy(col("point").cast("int").alias("point"))
        .agg(density.alias("density"))
        .select(
            "point",
            (low + col("point") * step).alias("x"),
            "density",
            (col("density") * (n * (high - low) / n_bins)).alias("expected_trips"),
        )
    )
