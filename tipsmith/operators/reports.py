"""Aggregations for the charts of actual and predicted tips.

Reports exclude outliers, covering only the trips within the fare and tip caps. Training and
evaluation metrics use all trips.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, weekday, when

from tipsmith.functions.calendar import DAY_NAMES, day_name, truncate_to_hour
from tipsmith.functions.numbers import finite_or_null, finite_sum, is_finite, row_total
from tipsmith.layout import CHARGES, DROPOFF_DAY, FARE, PREDICTION, TIPS, ZONES
from tipsmith.operators.columns import COLUMN_NAME
from tipsmith.operators.distributions import density_curve, histogram
from tipsmith.operators.evaluation import RESIDUAL, error_metric_exprs, with_residuals
from tipsmith.operators.grouping import group_means, ratio_of_means
from tipsmith.operators.lines import fit_line_band
from tipsmith.operators.quality import with_zone_attribute
from tipsmith.operators.ranking import order_by_category
from tipsmith.sources.inputs import create_local_df

# Maximum fare and tip, in dollars, for a trip to be included in the reports.
CAPS = {FARE: 40.0, TIPS: 100.0}
# Dollar sums smaller than this in magnitude are treated as rounding error.
ZERO_AMOUNT_TOLERANCE = 1e-6

DAY_NAME, TOTAL = "day_name", "total"
AMOUNTS = (*CHARGES, "driver_pay", TIPS, PREDICTION, TOTAL)
TIP_RATIOS = {"tip_ratio": TIPS, "prediction_ratio": PREDICTION}


def within_caps(caps: Mapping[str, float] = CAPS) -> Column:
    """Check that every capped column is finite and at most its cap. There is no lower bound."""
    condition = is_finite(*caps)
    for name, cap in caps.items():
        condition &= col(name) <= cap
    return condition


def filter_caps(df: DataFrame, caps: Mapping[str, float] = CAPS) -> DataFrame:
    """Return the rows within the caps."""
    return df.filter(within_caps(caps))


def report_rows(scored_df: DataFrame, first_day: str = "Monday") -> DataFrame:
    """Filter trips by the caps and add ``residual``, dropoff ``day_name`` and ``total`` charge."""
    return with_residuals(filter_caps(scored_df)).withColumns(
        {
            PREDICTION: finite_or_null(PREDICTION),
            DAY_NAME: day_name(DROPOFF_DAY, first_day),
            TOTAL: row_total(name for name in CHARGES if name in scored_df.columns),
        }
    )


def mean_tips_per_day(scored_df: DataFrame, first_day: str = "Monday") -> DataFrame:
    """Compute mean actual and predicted tips for each weekday with trips. Supports streaming."""
    return group_means(
        report_rows(scored_df, first_day), [DAY_NAME], [TIPS, PREDICTION]
    )


def fill_missing_weekdays(daily_df: DataFrame) -> DataFrame:
    """Return seven rows, Monday to Sunday, with ``n_trips`` set to 0 for missing days."""
    return order_by_category(daily_df, DAY_NAME, DAY_NAMES).fillna({"n_trips": 0})


def tips_by_day(scored_df: DataFrame, first_day: str = "Monday") -> DataFrame:
    """Return mean actual and predicted tips per dropoff day. See ``day_name`` for ``first_day``."""
    return fill_missing_weekdays(mean_tips_per_day(scored_df, first_day))


def tip_ratio_by_day(scored_df: DataFrame, first_day: str = "Monday") -> DataFrame:
    """Compute mean amounts and the actual and predicted tip-to-charge ratios per dropoff day."""
    means_df = group_means(report_rows(scored_df, first_day), [DAY_NAME], AMOUNTS)
    return fill_missing_weekdays(ratio_of_means(means_df, TIP_RATIOS, TOTAL))


def residual_histogram(scored_df: DataFrame) -> DataFrame:
    """Count the residuals of trips within the caps in 30 equal-width bins."""
    return (
        histogram(with_residuals(filter_caps(scored_df)), [RESIDUAL])
        .drop(COLUMN_NAME)
        .orderBy("bin")
    )


def residual_density(scored_df: DataFrame) -> DataFrame:
    """Estimate the density curve to overlay on ``residual_histogram``."""
    return density_curve(with_residuals(filter_caps(scored_df)), RESIDUAL).orderBy(
        "point"
    )


def actual_vs_predicted(scored_df: DataFrame) -> DataFrame:
    """Regress predicted on actual tips over the day-of-week means, with a 95% confidence band."""
    valid_df = filter_caps(scored_df).filter(
        col(DROPOFF_DAY).between(1, len(DAY_NAMES))
    )
    means_df = group_means(valid_df, [DROPOFF_DAY], [TIPS, PREDICTION])
    local_df = create_local_df(
        scored_df.sparkSession, sorted(means_df.collect()), means_df.schema
    )
    return fit_line_band(
        local_df, f"mean_{TIPS}", f"mean_{PREDICTION}", key=DROPOFF_DAY
    )


def cap_exclusions(scored_df: DataFrame, by: str) -> DataFrame:
    """Summarize trips, tips and RMSE per group and cap status: kept, or the exclusion reason."""
    status = (
        when(~is_finite(*CAPS), "missing")
        .when(col(FARE) > CAPS[FARE], "fare_over")
        .when(col(TIPS) > CAPS[TIPS], "tip_over")
        .otherwise("kept")
    )
    share = col("n_trips") / F.sum("n_trips").over(Window.partitionBy(by))
    return (
        with_residuals(scored_df)
        .groupBy(by, status.alias("status"))
        .agg(
            count("*").alias("n_trips"),
            finite_sum(TIPS).alias("tips_total"),
            *error_metric_exprs("rmse"),
        )
        .select(by, "status", "n_trips", share.alias("share"), "tips_total", "rmse")
    )


def tips_by_weekday_and_hour(trips: DataFrame) -> DataFrame:
    """Summarize the tips of raw trips by dropoff weekday and hour, returning all 168 combinations.

    Day names are the actual calendar weekdays of the dropoff timestamps.
    """
    hourly_df = (
        filter_caps(trips)
        .groupBy(
            (weekday("dropoff_datetime") + 1).alias("position"),
            F.hour("dropoff_datetime").alias("hour"),
        )
        .agg(
            count("*").alias("n_trips"),
            avg(TIPS).alias("mean_tips"),
            expr(f"avg(double({TIPS} > 0))").alias("tipped_share"),
        )
    )
    time_spine_df = create_local_df(
        trips.sparkSession,
        (
            (position, hour, day)
            for position, day in enumerate(DAY_NAMES, 1)
            for hour in range(24)
        ),
        f"position int, hour int, {DAY_NAME} string",
    )
    keys = ["position", "hour"]
    return (
        time_spine_df.join(hourly_df, keys, "left")
        .fillna({"n_trips": 0})
        .orderBy(*keys)
    )


def tip_ratio_by_route(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Divide mean tip by mean charges per pickup and dropoff zone, for trips within the caps."""
    totals_df = filter_caps(trips).withColumn(TOTAL, row_total(CHARGES))
    means_df = group_means(totals_df, ZONES, [TIPS, TOTAL], keep_null_keys=True)
    routes_df = ratio_of_means(
        means_df, {"tip_ratio": TIPS}, TOTAL, ZERO_AMOUNT_TOLERANCE
    )
    return with_zone_attribute(
        routes_df, zones, col("district"), "district"
    ).selectExpr(
        *ZONES,
        "pickup_zone_district AS pickup_district",
        "dropoff_zone_district AS dropoff_district",
        "n_trips",
        "mean_tips",
        "mean_total",
        "tip_ratio",
    )


def hourly_tips(trips: DataFrame) -> DataFrame:
    """Aggregate trips, tipped trips and total tips by pickup hour and zone. Supports streaming."""
    return (
        trips.filter(col("pickup_datetime").isNotNull())
        .groupBy(truncate_to_hour("pickup_datetime").alias("hour_start"), "pickup_zone")
        .agg(
            count("*").alias("n_trips"),
            count_if(finite_or_null(TIPS) > 0).alias("n_tipped"),
            finite_sum(TIPS).alias("tips_total"),
        )
    )
