"""DuckDB SQL for the expected results of the ``streams`` queries with no batch equivalent."""

from tipsmith.plans.shared_sql import (
    LATEST_ISSUES,
    LATEST_TAG,
    R2,
    RESIDUALS,
    RMSE,
    TIPS_TOTAL,
    cleaned,
    finite_or_null,
    predicted,
)

LANDED_TRIP_SCORES = f"""
SELECT trip_id, file_month, model_tag, tips, prediction
FROM ({predicted(cleaned("trips"), LATEST_TAG)})
"""

LATEST_ISSUE_TOTALS = f"""
SELECT file_month, issued_at, count(*) AS n_rows, count(DISTINCT trip_id) AS n_trip_ids,
       count(*) FILTER (coalesce(airport_fee, 0) = 0) AS n_zero_airport_fee, {TIPS_TOTAL}
FROM {LATEST_ISSUES} GROUP BY ALL
"""

HOURLY_TIPS = f"""
SELECT date_trunc('hour', pickup_datetime) AS hour_start, pickup_zone, count(*) AS n_trips,
       count(*) FILTER ({finite_or_null("tips")} > 0) AS n_tipped, {TIPS_TOTAL}
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
"""

ERRORS_BY_DATE = f"""
SELECT dropoff_year, dropoff_month, dropoff_day_of_month, count(*) AS n_trips,
       avg(residual) AS mean_residual, {RMSE}, {R2}
FROM {RESIDUALS} GROUP BY 1, 2, 3
"""
