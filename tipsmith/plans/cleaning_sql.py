"""DuckDB reference SQL for the ``cleaning`` queries."""

from tipsmith.layout import CALENDAR_FIELDS, CLEANED_SCHEMA, LANDED_SCHEMA
from tipsmith.plans.shared_sql import (
    DOUBLE_FEATURES,
    LATEST_ISSUES,
    LATEST_TAG,
    TIPS_TOTAL,
    cleaned,
    render_per_column,
    finite_or_null,
    predicted,
)

CLEANED_TRIPS = cleaned("trips")

CORRECTED_TRIPS = cleaned(
    "(SELECT DISTINCT * FROM trips)", "dayofweek({c}_datetime) IN (0, 6)"
)

CONFORMED_TRIPS = "SELECT * FROM trips UNION ALL BY NAME SELECT * FROM reissued_trips"

TRIPS_AT_LATEST_ISSUE = f"""
SELECT *, NULL::TIMESTAMP AS issued_at FROM ({cleaned("trips")})
WHERE file_month NOT IN (SELECT file_month FROM reissued_trips)
UNION ALL
SELECT * FROM ({cleaned(LATEST_ISSUES)})
JOIN (SELECT file_month, max(issued_at) FROM reissued_trips GROUP BY file_month) USING (file_month)
"""

PUBLISHED_MONTHS = f"""
SELECT zone, file_month, issued_at, count(*) AS n_rows, count(DISTINCT trip_id) AS n_trip_ids,
       {TIPS_TOTAL}, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse
FROM (SELECT *, CASE WHEN zone = 'trusted' THEN {finite_or_null("tips")} - prediction END AS error
      FROM (SELECT *, unnest(['raw', 'trusted']) AS zone
            FROM ({predicted(TRIPS_AT_LATEST_ISSUE, LATEST_TAG)})))
GROUP BY ALL
"""

CURRENT_TRIPS = f"""
SELECT trip_id, file_month, issued_at, tips
FROM (SELECT * REPLACE ({finite_or_null("tips")} AS tips) FROM ({CONFORMED_TRIPS}))
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY issued_at DESC NULLS LAST, file_month DESC, tips DESC NULLS LAST) = 1
"""

_SHARED_COLUMNS = ", ".join(
    name for name in LANDED_SCHEMA.names if name != "access_a_ride_flag"
)
_SELECT_PER_TRIP_ID = (
    f"SELECT file_month, trip_id, count(*) AS n, max({finite_or_null('tips')}) AS tips"
)

REISSUE_CHANGES = f"""
WITH old AS (
    SELECT {_SHARED_COLUMNS} FROM trips WHERE file_month IN (SELECT file_month FROM reissued_trips)),
new AS (SELECT {_SHARED_COLUMNS} FROM {LATEST_ISSUES}),
changed AS (
    SELECT DISTINCT file_month, trip_id
    FROM ((FROM old EXCEPT ALL FROM new) UNION ALL (FROM new EXCEPT ALL FROM old)))
SELECT file_month, trip_id,
       CASE WHEN o.n IS NULL THEN 'added' WHEN n.n IS NULL THEN 'withdrawn'
            ELSE 'amended' END AS change,
       coalesce(o.n, 0) AS n_old, coalesce(n.n, 0) AS n_new, o.tips AS old_tips, n.tips AS new_tips
FROM changed
LEFT JOIN ({_SELECT_PER_TRIP_ID} FROM old GROUP BY ALL) o USING (file_month, trip_id)
LEFT JOIN ({_SELECT_PER_TRIP_ID} FROM new GROUP BY ALL) n USING (file_month, trip_id)
"""

_VALIDATED_COLUMNS = [
    c for c in CLEANED_SCHEMA.names if c in (*CALENDAR_FIELDS, *DOUBLE_FEATURES, "tips")
]

TRAINING_ROW_VALIDATION = f"""
SELECT trip_id, file_month, n_bad = 0 AS usable, n_bad, bad_columns
FROM (SELECT *, {render_per_column("({f} IS NULL)::INT", _VALIDATED_COLUMNS, " + ")} AS n_bad,
             concat_ws(',', {render_per_column("CASE WHEN {f} IS NULL THEN '{c}' END", _VALIDATED_COLUMNS)}) AS bad_columns
      FROM cleaned_trips)
"""

MONTHS_AS_OF_EACH_ISSUE = f"""
WITH issues AS (
    SELECT file_month, issued_at, count(*) AS n_rows, count(DISTINCT trip_id) AS n_trip_ids,
           {TIPS_TOTAL}
    FROM (FROM trips UNION ALL BY NAME FROM reissued_trips) GROUP BY ALL)
SELECT as_of, issues.*
FROM (SELECT DISTINCT issued_at AS as_of FROM issues) JOIN issues
    ON issued_at IS NULL OR issued_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, file_month ORDER BY issued_at DESC NULLS LAST) = 1
"""
