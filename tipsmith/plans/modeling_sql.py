"""DuckDB SQL equivalents of the ``modeling`` queries that fit at most a simple linear regression."""

from tipsmith.layout import CALENDAR_FIELDS
from tipsmith.plans.shared_sql import (
    DOUBLE_FEATURES,
    LATEST_TAG,
    R2,
    RMSE,
    IS_USABLE,
    all_finite,
    in_hash_sample,
    render_per_column,
    union_per_column,
    line,
    predicted,
)

_ALL_TAGS = "SELECT DISTINCT model_tag FROM model_weights"

SAVED_MODEL_SCORES = f"""
SELECT trip_id, file_month, model_tag, tips, prediction
FROM ({predicted("FROM cleaned_trips", LATEST_TAG)})
"""

SAVED_MODEL_ERRORS = f"""
SELECT *, row_number() OVER (PARTITION BY file_month ORDER BY rmse, model_tag DESC) = 1 AS is_best
FROM (SELECT model_tag, file_month, count(*) AS n_trips, {RMSE}, {R2}
      FROM (SELECT *, tips - prediction AS residual
            FROM ({predicted(f"FROM cleaned_trips WHERE {IS_USABLE}", _ALL_TAGS)}))
      GROUP BY model_tag, file_month)
"""

TIP_LINES_BY_ZONE = f"""
SELECT pickup_zone, count(*) AS n_trips, {line("base_passenger_fare", "tips")}
FROM cleaned_trips WHERE {all_finite(["base_passenger_fare", "tips"])} GROUP BY pickup_zone
"""

UNSEEN_VALUES = f"""
WITH known AS (
    SELECT model_tag, feature, slot::VARCHAR AS value FROM model_weights WHERE slot IS NOT NULL
    UNION ALL SELECT model_tag, 'hvfhs_license_num', hvfhs_license_num FROM model_licenses)
""" + union_per_column(
    f"""SELECT model_tag, '{{c}}' AS feature,
               (SELECT count({{c}}) FROM cleaned_trips
                WHERE NOT list_contains(seen, {{c}}::VARCHAR)) AS n_unseen_rows,
               (SELECT count(DISTINCT {{c}}) FROM cleaned_trips
                WHERE NOT list_contains(seen, {{c}}::VARCHAR)) AS n_unseen_values,
               (SELECT count(*) - count({{c}}) FROM cleaned_trips) AS n_null_rows
        FROM (SELECT model_tag, coalesce(list(value) FILTER (feature = '{{c}}'), []) AS seen
              FROM ({_ALL_TAGS}) LEFT JOIN known USING (model_tag) GROUP BY model_tag)""",
    [*CALENDAR_FIELDS, "hvfhs_license_num"],
)

_VECTOR_COLUMNS = [*CALENDAR_FIELDS, *DOUBLE_FEATURES, "license_index"]
_VECTOR_ENTRIES = " UNION ALL ".join(
    f"SELECT file_month, trains, {position} AS position, '{name}' AS feature, "
    + (f"{name} AS value, 1.0 AS entry" if name in CALENDAR_FIELDS else f"NULL, {name}")
    + " FROM ranked"
    for position, name in enumerate(_VECTOR_COLUMNS)
)

TEST_SLOT_TOTALS = f"""
WITH used AS (
    SELECT *, {in_hash_sample(0.7, 45)} AS trains FROM cleaned_trips
    WHERE {IS_USABLE} AND {render_per_column("{c} >= 0", CALENDAR_FIELDS, " AND ")}),
ranks AS (
    SELECT file_month, hvfhs_license_num, row_number() OVER (
        PARTITION BY file_month ORDER BY count(*) DESC, hvfhs_license_num) - 1 AS place
    FROM used WHERE trains AND hvfhs_license_num IS NOT NULL
    GROUP BY file_month, hvfhs_license_num),
ranked AS (
    SELECT used.*, coalesce(place, (SELECT count(*) FROM ranks known
                                    WHERE known.file_month = used.file_month)) AS license_index
    FROM used LEFT JOIN ranks USING (file_month, hvfhs_license_num)),
entries AS ({_VECTOR_ENTRIES}),
blocks AS (
    SELECT *, sum(width) OVER (PARTITION BY file_month ORDER BY position) - width AS first_slot,
           sum(width) OVER (PARTITION BY file_month) AS size
    FROM (SELECT file_month, position, coalesce(max(value) + 1, 1) AS width
          FROM entries WHERE trains GROUP BY ALL))
SELECT file_month, (first_slot + coalesce(value, 0))::INT AS slot, size::INT AS size, feature,
       value, count(*) AS n_trips, sum(entry::DOUBLE) AS entry_total
FROM entries JOIN blocks USING (file_month, position)
WHERE NOT trains AND entry <> 0 AND coalesce(value, 0) < width
GROUP BY ALL
"""
