"""DuckDB SQL equivalents of the ``reports`` queries that have exact results."""

from tipsmith.layout import CHARGES
from tipsmith.plans.shared_sql import (
    R2,
    RESIDUALS,
    RMSE,
    TIPS_TOTAL,
    TOTAL_CHARGES,
    WEEKDAY_LOOKUP,
    WITHIN_CAPS,
    all_finite,
    histogram_query,
    render_per_column,
    finite_or_null,
    union_per_column,
    line,
    tips_by_day,
)

TIPS_BY_DAY = tips_by_day("scored_trips")

RESIDUAL_HISTOGRAM = f"""
SELECT * EXCLUDE (column_name)
FROM ({histogram_query(f"SELECT '' AS column_name, residual AS value FROM {RESIDUALS} WHERE {WITHIN_CAPS}")})
"""

TIP_RATIO_BY_DAY = f"""
SELECT position, day_name, count(tips) AS n_trips,
       {render_per_column("avg({f}) AS mean_{c}", [*CHARGES, "driver_pay", "tips", "prediction", "total"])},
       mean_tips / nullif(mean_total, 0) AS tip_ratio,
       mean_prediction / nullif(mean_total, 0) AS prediction_ratio
FROM {WEEKDAY_LOOKUP} LEFT JOIN (SELECT *, {TOTAL_CHARGES} AS total FROM scored_trips WHERE {WITHIN_CAPS})
  ON position = dropoff_day_of_week
GROUP BY position, day_name
"""

REPORT_ROWS = f"""
SELECT trip_id, day_name, tips, {finite_or_null("s.prediction")} AS prediction,
       tips - {finite_or_null("s.prediction")} AS residual, {TOTAL_CHARGES} AS total
FROM scored_trips s LEFT JOIN {WEEKDAY_LOOKUP} ON position = dropoff_day_of_week WHERE {WITHIN_CAPS}
"""

CAP_EXCLUSIONS = f"""
SELECT file_month, status, count(*) AS n_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS share, {TIPS_TOTAL}, {RMSE}
FROM (SELECT *, {finite_or_null("tips")} - {finite_or_null("prediction")} AS residual,
             CASE WHEN NOT ({all_finite(["base_passenger_fare", "tips"])}) THEN 'missing'
                  WHEN base_passenger_fare > 40 THEN 'fare_over'
                  WHEN tips > 100 THEN 'tip_over' ELSE 'kept' END AS status
      FROM scored_trips)
GROUP BY file_month, status
"""

TRIP_LINES = f"""
SELECT file_month, count(*) AS n_trips, {line("tips", "prediction")}
FROM {RESIDUALS} WHERE {WITHIN_CAPS} GROUP BY ROLLUP (file_month)
"""

METRICS_BY_MONTH = f"""
SELECT file_month, count(*) AS n_trips, {RMSE}, avg(abs(residual)) AS mae, {R2}
FROM {RESIDUALS} GROUP BY ROLLUP (file_month)
"""

METRICS_BY_SEGMENT = union_per_column(
    f"""SELECT '{{c}}' AS dimension, {{c}}::VARCHAR AS value, count(*) AS n_trips,
               avg(residual) AS mean_residual, {RMSE}, {R2}
        FROM {RESIDUALS} GROUP BY {{c}}""",
    ["hvfhs_license_num", "pickup_hour", "dropoff_day_of_week"],
)

RESIDUALS_BY_ZONE = f"""
SELECT pickup_zone, zone_name, district, count(*) AS n_trips, avg(residual) AS mean_residual,
       median(residual) AS median_residual, {RMSE}
FROM {RESIDUALS} LEFT JOIN taxi_zones ON zone_id = pickup_zone GROUP BY ALL
"""

CALIBRATION = f"""
SELECT decile, count(*) AS n_trips, min(prediction) AS min_prediction,
       max(prediction) AS max_prediction, avg(prediction) AS mean_prediction,
       avg(tips) AS mean_tips, avg((tips > 0)::INT) AS tipped_share
FROM (SELECT *, rank() OVER (ORDER BY prediction) - 1 AS smaller,
             (10 * smaller // count(*) OVER () + 1)::INT AS decile
      FROM {RESIDUALS})
GROUP BY decile
"""

LARGEST_RESIDUALS = f"""
SELECT file_month, row_number() OVER (
           PARTITION BY file_month
           ORDER BY abs(residual) DESC, trip_id, tips, prediction)::INT AS place,
       trip_id, tips, prediction, residual
FROM {RESIDUALS} QUALIFY place <= 100
"""
