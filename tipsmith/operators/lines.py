"""Simple linear regression on pairs of columns."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    regr_intercept,
    regr_slope,
    stddev_pop,
    when,
)

from tipsmith.functions.numbers import is_finite, has_multiple_values
from tipsmith.functions.sql_text import literal, quoted
from tipsmith.operators import bootstrap
from tipsmith.operators.grouping import with_overall_group
from tipsmith.sources.inputs import create_local_df

BAND_POINTS = 100
_BAND_SCHEMA = "point int, x double, fit double, lo double, hi double, slope double, intercept double"


def fit_line(
    df: DataFrame, x: str, y: str, keys: Sequence[str] = (), overall: bool = False
) -> DataFrame:
    """Compute ``n_trips`` and the least-squares ``slope`` and ``intercept`` of y on x per group.

    Only rows with finite x and y are used. The coefficients are null if x has fewer than two
    distinct values. ``overall`` adds a row with null keys for the fit across all groups.
    """
    valid_df = df.filter(is_finite(x, y)).select(*keys, x, y)
    grouped = (with_overall_group(valid_df, keys) if overall else valid_df).groupBy(
        *keys
    )
    return grouped.agg(count(x).alias("n_trips"), *_regression_aggregates(x, y))


def fit_line_band(
    df: DataFrame,
    x: str,
    y: str,
    key: str | None = None,
    confidence_level: float = bootstrap.LEVEL,
    n_resamples: int = bootstrap.RESAMPLES,
    seed: int = bootstrap.SEED,
) -> DataFrame:
    """Evaluate the fit of y on x and its bootstrap confidence band at 100 points spanning x.

    For a small summary table, pass its integer ``key`` column to resample rows individually.
    Resamples with constant x are skipped. The result is empty unless x has at least two distinct
    values.
    """
    valid_df = df.filter(is_finite(x, y))
    slope, intercept, x_min, x_max, x_mean, x_std, y_std = valid_df.agg(
        *_regression_aggregates(x, y),
        F.min(x),
        F.max(x),
        avg(x),
        stddev_pop(x),
        stddev_pop(y),
    ).first()
    if slope is None:
        return create_local_df(df.sparkSession, [], _BAND_SCHEMA)

    # Each resample's fit equals the overall fit plus a fit to the resampled residuals.
    y_std = y_std or 1.0
    residual_sql = (
        f"{quoted(y)} - {literal(intercept)} - {literal(slope)} * {quoted(x)}"
    )
    scaled_df = valid_df.withColumns(
        {
            "_u": expr(f"({quoted(x)} - {literal(x_mean)}) / {literal(x_std)}"),
            "_e": expr(f"({residual_sql}) / {literal(y_std)}"),
        }
    ).withColumns({"_uu": expr("_u * _u"), "_ue": expr("_u * _e")})
    cell_id = col(key) if key else bootstrap.assign_cell("_u", "_e")
    cell_stats = bootstrap.cell_moments(scaled_df, ["_u", "_uu", "_e", "_ue"], cell_id)
    means, noise = bootstrap.resample_means(cell_stats, n_resamples, seed)
    variances, valid_mask = bootstrap.compute_resample_variance(means, noise)
    mean_u, _, mean_e, mean_ue = (means + noise)[valid_mask].T
    residual_slopes = (mean_ue - mean_u * mean_e) / variances[valid_mask]

    x_grid = np.linspace(x_min, x_max, BAND_POINTS)
    y_fit = intercept + slope * x_grid
    offsets = mean_e[:, None] + residual_slopes[:, None] * (
        (x_grid - x_mean) / x_std - mean_u[:, None]
    )
    lo, hi = y_fit + y_std * bootstrap.interval(offsets, confidence_level)
    rows = (
        (i, x_grid[i], y_fit[i], lo[i], hi[i], slope, intercept)
        for i in range(BAND_POINTS)
    )
    return create_local_df(df.sparkSession, rows, _BAND_SCHEMA)


def _regression_aggregates(x: str, y: str) -> list[Column]:
    slope = when(has_multiple_values(y), regr_slope(y, x)).otherwise(0.0)
    intercept = when(has_multiple_values(y), regr_intercept(y, x)).otherwise(F.min(y))
    return [
        when(has_multiple_values(x), slope).alias("slope"),
        when(has_multiple_values(x), intercept).alias("intercept"),
    ]
