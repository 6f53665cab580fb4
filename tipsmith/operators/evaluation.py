"""Regression metrics over all trips with a finite tip and prediction, including outliers."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    desc,
    expr,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tipsmith.functions.numbers import finite_or_null, is_finite, has_multiple_values
from tipsmith.functions.sql_text import literal, quoted
from tipsmith.layout import PREDICTION, TIPS, TRIP_ID
from tipsmith.operators import bootstrap
from tipsmith.operators.columns import COLUMN_NUMBER, VALUE, name_columns, stack
from tipsmith.operators.grouping import with_overall_group
from tipsmith.operators.lookups import join_null_safe
from tipsmith.operators.moments import pooled
from tipsmith.operators.quantiles import exact_quantiles, values_at_ranks
from tipsmith.operators.ranking import top_per_group
from tipsmith.operators.sketches import approx_quantiles
from tipsmith.sources.inputs import create_local_df

RESIDUAL = "residual"
RESIDUAL_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def with_residuals(
    df: DataFrame, label_col: str = TIPS, prediction_col: str = PREDICTION
) -> DataFrame:
    """Add a ``residual`` column (label minus prediction), which is null if either is missing."""
    return df.withColumn(
        RESIDUAL, finite_or_null(label_col) - finite_or_null(prediction_col)
    )


def filter_evaluable_rows(scored_df: DataFrame) -> DataFrame:
    """Keep rows with a finite tip and prediction, and add their ``residual``."""
    valid_df = scored_df.filter(is_finite(TIPS, PREDICTION))
    return valid_df.withColumn(RESIDUAL, col(TIPS) - col(PREDICTION))


def error_metric_exprs(*metric_names: str) -> list[Column]:
    """Build the requested aggregate expressions for the output of ``filter_evaluable_rows``.

    Supported metrics are n_trips, mean_residual, rmse, mae and r2. ``r2`` is one minus the ratio
    of the MSE to the tip variance. It can be negative, and is null when all tips are equal.
    """
    mse = expr(f"avg({RESIDUAL} * {RESIDUAL})")
    metric_builders = {
        "n_trips": lambda: count(RESIDUAL),
        "mean_residual": lambda: avg(RESIDUAL),
        "rmse": lambda: sqrt(mse),
        "mae": lambda: avg(F.abs(RESIDUAL)),
        "r2": lambda: when(
            has_multiple_values(TIPS), 1 - try_divide(mse, var_pop(TIPS))
        ),
    }
    return [metric_builders[name]().alias(name) for name in metric_names]


def regression_metrics(
    scored_df: DataFrame, keys: Sequence[str] = (), overall: bool = False
) -> DataFrame:
    """Compute n_trips, rmse, mae and r2 per group. ``overall`` adds a total row with null keys."""
    residuals_df = filter_evaluable_rows(scored_df).select(*keys, TIPS, RESIDUAL)
    grouped = (
        with_overall_group(residuals_df, keys) if overall else residuals_df
    ).groupBy(*keys)
    return grouped.agg(*error_metric_exprs("n_trips", "rmse", "mae", "r2"))


def errors_by(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute n_trips, mean_residual, rmse and r2 per group. Supports streaming DataFrames."""
    return filter_evaluable_rows(scored_df).groupBy(*keys).agg(*_bias_and_error_exprs())


def errors_by_segment(scored_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the ``errors_by`` metrics per ``dimension`` and ``value`` in a single scan."""
    string_exprs = (f"string({quoted(name)})" for name in dimensions)
    segments_df = stack(
        filter_evaluable_rows(scored_df), [TIPS, RESIDUAL], string_exprs
    )
    errors_df = segments_df.groupBy(COLUMN_NUMBER, VALUE).agg(*_bias_and_error_exprs())
    return name_columns(errors_df, dimensions, "dimension")


def residual_summary(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute n_trips, the mean residual, the exact median residual and the RMSE per group."""
    residuals_df = filter_evaluable_rows(scored_df)
    errors_df = residuals_df.groupBy(*keys).agg(
        *error_metric_exprs("n_trips", "mean_residual", "rmse")
    )
    medians_df = exact_quantiles(
        residuals_df, keys, RESIDUAL, {"median_residual": 0.5}, mostly_distinct=True
    )
    return join_null_safe(errors_df, medians_df, keys).select(
        *keys, "n_trips", "mean_residual", "median_residual", "rmse"
    )


def residual_quantiles(
    scored_df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = RESIDUAL_QUANTILES,
) -> DataFrame:
    """Compute n_trips and approximate residual quantiles per group."""
    quantiles_df = approx_quantiles(
        filter_evaluable_rows(scored_df), [RESIDUAL], keys, quantiles
    )
    return quantiles_df.selectExpr(*keys, "n_values AS n_trips", *quantiles)


def largest_residuals(
    scored_df: DataFrame, keys: Sequence[str], n: int = 100
) -> DataFrame:
    """Return the top ``n`` rows per group by absolute residual, breaking ties deterministically."""
    detail_cols = [TRIP_ID, TIPS, PREDICTION]
    residuals_df = filter_evaluable_rows(scored_df).select(
        *keys, *detail_cols, RESIDUAL, F.abs(RESIDUAL).alias("_size")
    )
    top_df = top_per_group(residuals_df, keys, [desc("_size"), *detail_cols], n)
    return top_df.select(*keys, "place", *detail_cols, RESIDUAL)


def calibration_by_decile(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and actual tips per prediction decile. Ties share a decile.

    Only finding the nine exact cut points requires sorting; the input rows are never shuffled.
    """
    valid_df = filter_evaluable_rows(scored_df)

    def decile_boundary_ranks(total: Column) -> dict[str, Column]:
        return {
            f"cut_{k}": call_function("div", total * k - 1, lit(10))
            for k in range(1, 10)
        }

    cut_points_df = values_at_ranks(
        valid_df, [], PREDICTION, decile_boundary_ranks, mostly_distinct=True
    )
    cut_points = cut_points_df.drop("total").first() or ()
    decile_sql = " + ".join(
        ["1", *(f"int({PREDICTION} > {literal(cut)})" for cut in cut_points)]
    )
    return (
        valid_df.withColumn("decile", expr(decile_sql))
        .groupBy("decile")
        .agg(
            count("*").alias("n_trips"),
            F.min(PREDICTION).alias("min_prediction"),
            F.max(PREDICTION).alias("max_prediction"),
            avg(PREDICTION).alias("mean_prediction"),
            avg(TIPS).alias("mean_tips"),
            expr(f"avg(double({TIPS} > 0))").alias("tipped_share"),
        )
    )


def metric_intervals(
    scored_df: DataFrame,
    confidence_level: float = bootstrap.LEVEL,
    n_resamples: int = bootstrap.RESAMPLES,
    seed: int = bootstrap.SEED,
) -> DataFrame:
    """Compute the exact RMSE and R2 with bootstrap confidence intervals in a single scan."""
    loss_df = filter_evaluable_rows(scored_df).selectExpr(
        TIPS,
        RESIDUAL,
        f"{TIPS} * {TIPS} AS tips_squared",
        f"{RESIDUAL} * {RESIDUAL} AS loss",
    )
    cell_id = bootstrap.assign_cell(TIPS, RESIDUAL)
    cell_stats = bootstrap.cell_moments(
        loss_df, [TIPS, "tips_squared", "loss"], cell_id
    )
    metrics = dict.fromkeys(["rmse", "r2"], (None, None, None))
    if cell_stats:
        pooled_stats = pooled(cell_stats)
        mse = max(pooled_stats.mean[2], 0.0)
        tips_variance = pooled_stats.scatter[0, 0] / pooled_stats.count
        means, noise = bootstrap.resample_means(cell_stats, n_resamples, seed)
        resampled_mse = (means + noise)[:, 2].clip(0)
        metrics["rmse"] = math.sqrt(mse), *bootstrap.interval(
            np.sqrt(resampled_mse), confidence_level
        )
        variances, valid_mask = bootstrap.compute_resample_variance(means, noise)
        if tips_variance > 0 and valid_mask.any():
            unexplained_ratios = resampled_mse[valid_mask] / variances[valid_mask]
            metrics["r2"] = 1 - mse / tips_variance, *bootstrap.interval(
                1 - unexplained_ratios, confidence_level
            )
    return create_local_df(
        scored_df.sparkSession,
        ((name, *values) for name, values in metrics.items()),
        "metric string, estimate double, lo double, hi double",
    )


def _bias_and_error_exprs() -> list[Column]:
    return error_metric_exprs("n_trips", "mean_residual", "rmse", "r2")
