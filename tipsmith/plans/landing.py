"""Queries that load trips into the landing zone and profile them before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tipsmith.jobs import landing
from tipsmith.layout import (
    BASE_NUMBERS,
    FARE,
    FLAGS,
    LICENSE,
    MEASURES,
    MONTH,
    TIPS,
    TRIP_ID,
)
from tipsmith.operators import profiling, quality, reports, revenue, sketches
from tipsmith.operators.cleaning import drop_duplicates
from tipsmith.operators.distributions import histogram
from tipsmith.operators.ranking import top_per_group
from tipsmith.sources.inputs import read_table
from tipsmith.sources.lake import Lake


def land_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips as one dataset per month, then read back and summarize each month."""
    lake = Lake.scratch(spark)
    landing.land_trips(lake, read_table(spark, data_dir, "trips"))
    return landing.describe_landing(Lake(spark, lake.root))


def explore_landing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: row and null counts, moments, range and approximate quartiles."""
    return landing.explore(read_table(spark, data_dir, "trips"))


def null_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs per month and column, to show what to impute or drop and since when."""
    trips = read_table(spark, data_dir, "trips")
    return profiling.missing_values(trips, trips.drop(TRIP_ID, MONTH).columns, [MONTH])


def sampled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the measures on a 25% random sample, as a cheaper alternative to a full profile."""
    return profiling.sampled_profile(
        read_table(spark, data_dir, "trips"), MEASURES
    ).selectExpr(
        "column_name",
        "n_rows AS n_sampled",
        "n_null",
        "mean",
        "stddev",
        "min_value",
        "p50 AS median",
        "max_value",
    )


def drop_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips with exact duplicates removed."""
    return drop_duplicates(read_table(spark, data_dir, "trips"))


def duplicate_audit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's duplicates, both within its own file and against earlier months."""
    return quality.duplicate_audit(read_table(spark, data_dir, "trips"))


def preview_each_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 trips of each month, sorted so that file order has no effect."""
    preview_cols = [TRIP_ID, "pickup_datetime", FARE, "airport_fee", TIPS]
    trips = read_table(spark, data_dir, "trips").select(MONTH, *preview_cols)
    return top_per_group(trips, [MONTH], preview_cols, 20, "row_no").select(
        MONTH, "row_no", *preview_cols
    )


def code_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and mean tip for each license, base and flag value.

    This shows how much signal would be lost by dropping those columns.
    """
    trips = read_table(spark, data_dir, "trips")
    return profiling.means_by_value(trips, [LICENSE, *BASE_NUMBERS, *FLAGS], TIPS)


def approx_distinct_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinality by month, to distinguish categorical from continuous columns."""
    trips = read_table(spark, data_dir, "trips")
    return sketches.approx_distinct(trips, trips.drop(MONTH).columns, [MONTH])


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each measure with 30 equal-width bins."""
    return histogram(read_table(spark, data_dir, "trips"), MEASURES)


def landing_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving, inconsistent and unmatched records by month."""
    return quality.landing_quality_audit(*_read_trips_and_zones(spark, data_dir))


def airport_fee_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how filling null airport fees with 0 affects airport and other trips, by month."""
    return quality.airport_fee_fill_audit(*_read_trips_and_zones(spark, data_dir))


def tips_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tips by day of week and hour."""
    return reports.tips_by_weekday_and_hour(read_table(spark, data_dir, "trips"))


def tip_ratio_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of tips to total charges for each pickup and dropoff zone pair."""
    return reports.tip_ratio_by_route(*_read_trips_and_zones(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum charges, tips and pay by license and pickup month, with month-over-month growth."""
    return revenue.revenue_trend(read_table(spark, data_dir, "trips"))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next six months of revenue from its trend, deflated by the price index."""
    price_index = read_table(spark, data_dir, "price_index")
    return revenue.revenue_forecast(
        read_table(spark, data_dir, "trips"), prices=price_index
    )


def _read_trips_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trips"), read_table(
        spark, data_dir, "taxi_zones"
    )
