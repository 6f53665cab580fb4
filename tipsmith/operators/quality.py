"""Data quality audits of the raw monthly files, before cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, when

from tipsmith.functions.calendar import truncate_to_month, format_month
from tipsmith.functions.numbers import finite_or_null
from tipsmith.layout import FARE, MONTH, TIPS, TRIP_ID, ZONES
from tipsmith.operators.lookups import join_lookup


def duplicate_audit(trips: DataFrame) -> DataFrame:
    """Report each month's shape, distinct rows, conflicting IDs and IDs seen in earlier months."""
    distinct_df = trips.groupBy(*trips.columns).agg(count("*").alias("_copies"))
    id_counts_df = distinct_df.groupBy(TRIP_ID, MONTH).agg(
        F.sum("_copies").alias("n_rows"), count("*").alias("n_versions")
    )
    # Each ID now has one row per month, so window partitions stay small even for skewed IDs.
    first_month = F.min(MONTH).over(Window.partitionBy(TRIP_ID))
    return (
        id_counts_df.withColumn("seen_earlier", first_month < col(MONTH))
        .groupBy(MONTH)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            lit(len(trips.columns)).alias("n_columns"),
            F.sum("n_versions").alias("n_distinct_rows"),
            count("*").alias("n_trip_ids"),
            count_if(col("n_versions") > 1).alias("n_conflicting_ids"),
            count_if("seen_earlier").alias("n_ids_seen_earlier"),
        )
    )


def landing_quality_audit(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count late-arriving rows, invalid times, negative amounts and unknown zones per month."""
    violations = {
        "n_missing_time": "pickup_datetime IS NULL OR dropoff_datetime IS NULL",
        "n_reversed": "dropoff_datetime < pickup_datetime",
        "n_negative_amount": f"{FARE} < 0 OR {TIPS} < 0 OR driver_pay < 0",
        "n_unknown_zone": "pickup_zone_listed IS NULL OR dropoff_zone_listed IS NULL",
    }
    # Pre-aggregate by pickup month so that dates are formatted once per group, not once per row.
    by_pickup_month = (
        with_zone_attribute(trips, zones, lit(True), "listed")
        .groupBy(MONTH, truncate_to_month("pickup_datetime").alias("picked_up"))
        .agg(
            count("*").alias("n_rows"),
            *(
                expr(f"count_if({cond})").alias(name)
                for name, cond in violations.items()
            ),
        )
    )
    n_late = when(format_month("picked_up") < col(MONTH), col("n_rows")).otherwise(0)
    return by_pickup_month.groupBy(MONTH).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(n_late).alias("n_late"),
        *(F.sum(name).alias(name) for name in violations),
    )


def airport_fee_fill_audit(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare the mean airport fee before and after filling nulls with 0.

    Results are per month, split into airport and non-airport trips.
    """
    at_airport = expr("coalesce(pickup_zone_airport OR dropoff_zone_airport, false)")
    is_null = col("airport_fee").isNull()
    return (
        with_zone_attribute(trips, zones, col("is_airport"), "airport")
        .groupBy(MONTH, at_airport.alias("at_airport"))
        .agg(
            count("*").alias("n_trips"),
            count_if(is_null).alias("n_filled"),
            avg(finite_or_null("airport_fee")).alias("mean_fee_before"),
            avg(when(is_null, 0.0).otherwise(finite_or_null("airport_fee"))).alias(
                "mean_fee_after"
            ),
        )
    )


def with_zone_attribute(
    trips: DataFrame, zones: DataFrame, attribute: Column, suffix: str
) -> DataFrame:
    """Add ``pickup_zone_<suffix>`` and ``dropoff_zone_<suffix>``, null for unmatched zones."""
    for join_key in ZONES:
        lookup = zones.select(
            col("zone_id").alias(join_key), attribute.alias(f"{join_key}_{suffix}")
        )
        trips = join_lookup(trips, lookup, [join_key])
    return trips
