"""DuckDB reference SQL for the exact (non-approximate) ``landing`` queries."""

from tipsmith.layout import BASE_NUMBERS, FLAGS, LANDED_SCHEMA, LICENSE, MEASURES
from tipsmith.plans.shared_sql import (
    TIPS_TOTAL,
    TOTAL_CHARGES,
    WEEKDAY_LOOKUP,
    WITHIN_CAPS,
    histogram_query,
    finite_or_null,
    union_per_column,
)

LANDED_MONTHS = """
SELECT file_month, count(*) AS n_rows, count(DISTINCT trip_id) AS n_trip_ids,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM trips GROUP BY file_month
"""

NULL_COUNTS_BY_MONTH = union_per_column(
    """SELECT file_month, '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null,
              count(*) FILTER (typeof({c}) = 'DOUBLE' AND {c}::VARCHAR LIKE '%nan') AS n_nan
       FROM trips GROUP BY file_month""",
    LANDED_SCHEMA.names[2:],
)

DISTINCT_TRIPS = "SELECT DISTINCT * FROM trips"

DUPLICATES_BY_MONTH = """
WITH ids AS (
    SELECT file_month, trip_id, count(*) AS versions,
           min(file_month) OVER (PARTITION BY trip_id) AS first_month
    FROM (SELECT DISTINCT * FROM trips) GROUP BY file_month, trip_id)
SELECT file_month, (SELECT count(*) FROM trips WHERE file_month = ids.file_month) AS n_rows,
       26 AS n_columns, sum(versions)::BIGINT AS n_distinct_rows, count(*) AS n_trip_ids,
       count(*) FILTER (versions > 1) AS n_conflicting_ids,
       count(*) FILTER (first_month < file_month) AS n_ids_seen_earlier
FROM ids GROUP BY file_month
"""

FIRST_TRIPS_BY_MONTH = """
SELECT file_month, row_number() OVER (
           PARTITION BY file_month
           ORDER BY trip_id, pickup_datetime NULLS FIRST, base_passenger_fare NULLS FIRST,
                    airport_fee NULLS FIRST, tips NULLS FIRST)::INT AS row_no,
       trip_id, pickup_datetime, base_passenger_fare, airport_fee, tips
FROM trips QUALIFY row_no <= 20
"""

CODE_VALUE_COUNTS = union_per_column(
    f"""SELECT '{{c}}' AS column_name, {{c}} AS value, count(*) AS n_trips,
               count(*) / (SELECT count(*) FROM trips) AS share, avg({finite_or_null("tips")}) AS mean_tips
        FROM trips GROUP BY {{c}}""",
    [LICENSE, *BASE_NUMBERS, *FLAGS],
)

MEASURE_HISTOGRAMS = histogram_query(
    union_per_column("SELECT '{c}' AS column_name, {f} AS value FROM trips", MEASURES)
)

_TRIPS_WITH_ZONES = """trips LEFT JOIN taxi_zones p ON p.zone_id = pickup_zone
    LEFT JOIN taxi_zones d ON d.zone_id = dropoff_zone"""

QUALITY_ISSUES_BY_MONTH = f"""
SELECT file_month, count(*) AS n_rows,
       count(*) FILTER (strftime(pickup_datetime, '%Y-%m') < file_month) AS n_late,
       count(*) FILTER (pickup_datetime IS NULL OR dropoff_datetime IS NULL) AS n_missing_time,
       count(*) FILTER (dropoff_datetime < pickup_datetime) AS n_reversed,
       count(*) FILTER (base_passenger_fare < 0 OR tips < 0 OR driver_pay < 0) AS n_negative_amount,
       count(*) FILTER (p.zone_id IS NULL OR d.zone_id IS NULL) AS n_unknown_zone
FROM {_TRIPS_WITH_ZONES} GROUP BY file_month
"""

AIRPORT_FEE_FILL = f"""
SELECT file_month, (p.is_airport IS TRUE OR d.is_airport IS TRUE) AS at_airport,
       count(*) AS n_trips, count(*) - count(airport_fee) AS n_filled,
       avg({finite_or_null("airport_fee")}) AS mean_fee_before,
       avg({finite_or_null("coalesce(airport_fee, 0)")}) AS mean_fee_after
FROM {_TRIPS_WITH_ZONES} GROUP BY ALL
"""

TIPS_BY_WEEKDAY_AND_HOUR = f"""
SELECT position, hour, day_name, count(tips) AS n_trips, avg(tips) AS mean_tips,
       avg((tips > 0)::INT) AS tipped_share
FROM (SELECT *, unnest(range(24))::INT AS hour FROM {WEEKDAY_LOOKUP})
LEFT JOIN (SELECT * FROM trips WHERE {WITHIN_CAPS})
  ON day_name = dayname(dropoff_datetime) AND hour = hour(dropoff_datetime)
GROUP BY ALL
"""

TIP_RATIO_BY_ROUTE = f"""
SELECT pickup_zone, dropoff_zone, p.district AS pickup_district, d.district AS dropoff_district,
       count(*) AS n_trips, avg(tips) AS mean_tips, avg({TOTAL_CHARGES}) AS mean_total,
       CASE WHEN abs(mean_total) > 1e-6 THEN mean_tips / mean_total END AS tip_ratio
FROM {_TRIPS_WITH_ZONES} WHERE {WITHIN_CAPS} GROUP BY 1, 2, 3, 4
"""

REVENUE_TREND = f"""
WITH monthly AS (
    SELECT hvfhs_license_num, date_trunc('month', pickup_datetime) AS first_day,
           count(*) AS n_trips, sum({TOTAL_CHARGES}) AS revenue, {TIPS_TOTAL},
           coalesce(sum({finite_or_null("driver_pay")}), 0) AS driver_pay_total
    FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT m.hvfhs_license_num, strftime(m.first_day, '%Y-%m') AS pickup_month, m.n_trips, m.revenue,
       m.tips_total, m.driver_pay_total,
       CASE WHEN abs(b.revenue) > 1e-6 THEN m.revenue / b.revenue END AS revenue_ratio
FROM monthly m LEFT JOIN monthly b
  ON b.hvfhs_license_num IS NOT DISTINCT FROM m.hvfhs_license_num
 AND b.first_day + INTERVAL 1 MONTH = m.first_day
"""
