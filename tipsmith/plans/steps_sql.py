"""DuckDB SQL equivalents of the ``steps`` queries that have exact results."""

from tipsmith.layout import (
    CALENDAR_FIELDS,
    CLEANED_SCHEMA,
    CODES,
    LANDED_SCHEMA,
    MEASURES,
)
from tipsmith.plans import features_sql, shared_sql
from tipsmith.plans.shared_sql import (
    DOUBLE_FEATURES,
    LATEST_TAG,
    TOTAL_CHARGES,
    IS_USABLE,
    WEEKDAY_LOOKUP,
    WITHIN_CAPS,
    cleaned,
    render_per_column,
    finite_or_null,
    union_per_column,
    predicted,
)

LANDED_ROWS = "SELECT * FROM trips"
CLEANED_ROWS = "SELECT * FROM cleaned_trips"
DISTINCT_CLEANED_ROWS = "SELECT DISTINCT * FROM cleaned_trips"
CAPPED_ROWS = f"SELECT * FROM scored_trips WHERE {WITHIN_CAPS}"
SAMPLED_ROWS = f"SELECT * FROM scored_trips WHERE {shared_sql.in_hash_sample(0.1, 42)}"
FIRST_ROWS = "SELECT * FROM trips ORDER BY ALL NULLS FIRST LIMIT 20"

REPORT_COLUMNS = """
SELECT tips, prediction, base_passenger_fare, dropoff_day_of_week FROM scored_trips
"""
RETAINED_COLUMNS = f"SELECT {', '.join(c for c in LANDED_SCHEMA.names if c in CLEANED_SCHEMA.names)} FROM trips"
FEATURE_COLUMNS = f"""
SELECT {", ".join(c for c in CLEANED_SCHEMA.names if c in (*CALENDAR_FIELDS, *DOUBLE_FEATURES))}
FROM cleaned_trips
"""
FILLED_FEES = (
    "SELECT trip_id, file_month, coalesce(airport_fee, 0) AS airport_fee FROM trips"
)

TABLE_SHAPE = "SELECT count(*) AS n_rows, 26 AS n_columns FROM trips"
NULL_COUNTS = f"SELECT {render_per_column('count(*) - count({c}) AS {c}', LANDED_SCHEMA.names)} FROM trips"
_COUNTS = "'{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null"
_TEXT_RANGE = "min({c}) AS min_text, max({c}) AS max_text"
COLUMN_SUMMARY = f"""
({union_per_column(f"SELECT {_COUNTS}, {features_sql.STATISTICS} FROM trips", MEASURES)})
UNION ALL BY NAME ({union_per_column(f"SELECT {_COUNTS}, {_TEXT_RANGE} FROM trips", CODES)})
"""

MEANS_BY_DAY = f"""
SELECT dropoff_day_of_week, count(*) AS n_trips,
       {render_per_column("avg({f}) AS mean_{c}", [*MEASURES, "prediction"])}
FROM scored_trips WHERE dropoff_day_of_week IS NOT NULL GROUP BY dropoff_day_of_week
"""

TIP_RATIO_BY_MONTH = f"""
SELECT file_month, count(*) AS n_trips, avg(tips) AS mean_tips,
       avg({finite_or_null("prediction")}) AS mean_prediction, avg({TOTAL_CHARGES}) AS mean_total,
       mean_tips / nullif(mean_total, 0) AS tip_ratio,
       mean_prediction / nullif(mean_total, 0) AS prediction_ratio
FROM scored_trips WHERE {WITHIN_CAPS} GROUP BY file_month
"""

TIP_HISTOGRAMS = shared_sql.histogram_query(
    union_per_column(
        "SELECT '{c}' AS column_name, {f} AS value FROM scored_trips",
        ["tips", "prediction"],
    )
)

DAILY_MEANS_FIT_LINE = f"""
SELECT count(*) AS n_days, {shared_sql.line("mean_tips", "mean_prediction")}
FROM ({shared_sql.tips_by_day("scored_trips")}) WHERE mean_prediction IS NOT NULL
"""

TRIPS_BY_ACTUAL_WEEKDAY = f"""
SELECT position, day_name, nullif(count(trip_id), 0) AS n_trips
FROM {WEEKDAY_LOOKUP} LEFT JOIN cleaned_trips ON pickup_day_of_week = position % 7 + 1 GROUP BY ALL
"""

CALENDAR_PARTS = (
    f"SELECT trip_id, {', '.join(CALENDAR_FIELDS)} FROM ({cleaned('trips')})"
)

WEEKEND_FLAGS = f"""
SELECT trip_id, pickup_day_of_week, dropoff_day_of_week, pickup_weekend, dropoff_weekend
FROM ({cleaned("trips")})
"""

DAY_NAMES = f"""
SELECT trip_id, dropoff_day_of_week,
       (SELECT day_name FROM {WEEKDAY_LOOKUP} WHERE position = dropoff_day_of_week) AS day_name,
       (SELECT day_name FROM {WEEKDAY_LOOKUP} WHERE position % 7 + 1 = dropoff_day_of_week) AS true_day_name
FROM scored_trips
"""

TRIP_RESIDUALS = f"""
SELECT trip_id, tips, prediction, {finite_or_null("tips")} - {finite_or_null("prediction")} AS residual
FROM scored_trips
"""

TRIP_TOTALS = f"SELECT trip_id, file_month, {TOTAL_CHARGES} AS total FROM trips"

SELF_FITTED_LICENSE_RANKS = f"""
SELECT trip_id, hvfhs_license_num, license_index
FROM ({features_sql.with_license_index("cleaned_trips", "cleaned_trips")})
"""

SELF_FITTED_CALENDAR_SLOTS = f"""
SELECT trip_id, size, active
FROM ({features_sql.with_one_hot_slots(features_sql.one_hot_widths("cleaned_trips"), "cleaned_trips")})
"""

PREDICTED_ROWS = f"""
SELECT * EXCLUDE (model_tag) FROM ({predicted("FROM cleaned_trips", LATEST_TAG)})
"""

PREDICTED_TIPS_BY_DAY = shared_sql.tips_by_day(f"({PREDICTED_ROWS})")

_MODEL_WIDTHS = f"""
SELECT [{render_per_column("greatest(max(slot) FILTER (feature = '{c}') + 1, 0)", CALENDAR_FIELDS)}]
FROM model_weights WHERE model_tag = ({LATEST_TAG})
"""
_MODEL_SLOTS = features_sql.with_one_hot_slots(
    _MODEL_WIDTHS, f"(FROM ({PREDICTED_ROWS}) WHERE {IS_USABLE})"
)

MODEL_FEATURE_VECTORS = (
    f"SELECT * EXCLUDE (tips) FROM ({features_sql.assemble_vectors(_MODEL_SLOTS)})"
)

TEST_FEATURE_VECTORS = f"""
SELECT * FROM ({MODEL_FEATURE_VECTORS}) WHERE NOT {shared_sql.in_hash_sample(0.7, 45)}
"""
