"""DuckDB reference SQL for the ``features`` queries."""

from itertools import combinations

from tipsmith.layout import CALENDAR_FIELDS, LICENSE, MEASURES, ZONES
from tipsmith.plans.shared_sql import (
    DOUBLE_FEATURES,
    LATEST_TAG,
    IS_USABLE,
    all_finite,
    cleaned,
    in_hash_sample,
    render_per_column,
    union_per_column,
    predicted,
)

STATISTICS = """count({f}) AS n_values, avg({f}) AS mean, stddev_samp({f}) AS stddev,
    min({f}) AS min_value, quantile_cont({f}, 0.25) AS p25, quantile_cont({f}, 0.5) AS p50,
    quantile_cont({f}, 0.75) AS p75, max({f}) AS max_value"""


def with_license_index(training_table: str, trips_table: str) -> str:
    """Return SQL that adds the license's ``training_table`` frequency rank to ``trips_table``."""
    return f"""
    WITH ranks AS (
        SELECT {LICENSE}, row_number() OVER (ORDER BY count(*) DESC, {LICENSE}) - 1 AS place
        FROM {training_table} WHERE {LICENSE} IS NOT NULL GROUP BY {LICENSE})
    SELECT t.*, coalesce(place, (SELECT count(*) FROM ranks))::DOUBLE AS license_index
    FROM {trips_table} t LEFT JOIN ranks USING ({LICENSE})"""


def with_one_hot_slots(widths_sql: str, trips_table: str) -> str:
    """Return SQL that adds the one-hot vector's ``size`` and ``active`` indices to ``trips_table``.

    ``widths_sql`` gives the encoded width of each calendar field.
    """
    fields_sql = f"[{', '.join(CALENDAR_FIELDS)}]"
    return f"""
    SELECT *, list_sum(widths)::INT AS size,
           [(coalesce(list_sum(widths[:i - 1]), 0) + {fields_sql}[i])::INT
            FOR i IN range(1, 15) IF {fields_sql}[i] BETWEEN 0 AND widths[i] - 1] AS active
    FROM (SELECT *, ({widths_sql}) AS widths FROM {trips_table})"""


def one_hot_widths(training_table: str) -> str:
    return f"SELECT [{render_per_column('greatest(max({c}) + 1, 0)', CALENDAR_FIELDS)}] FROM {training_table}"


def assemble_vectors(one_hot_sql: str) -> str:
    """Return SQL that appends the numeric features to one-hot vectors (``size``, ``active``)."""
    numeric_features = f"[{', '.join(DOUBLE_FEATURES)}, license_index]"
    return f"""
    SELECT trip_id, tips, size + 11 AS size,
           active || [(size + i - 1)::INT FOR i IN range(1, 12) IF {numeric_features}[i] <> 0] AS indices,
           [1::DOUBLE FOR slot IN active] || [x FOR x IN {numeric_features} IF x <> 0] AS entries
    FROM ({one_hot_sql})"""


SUMMARY_BY_MONTH = union_per_column(
    f"SELECT file_month, '{{c}}' AS column_name, {STATISTICS} FROM cleaned_trips GROUP BY 1",
    MEASURES,
)

MEASURE_CORRELATIONS = "\nUNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_trips,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b})
                    THEN corr({a}, {b}) END AS correlation
        FROM cleaned_trips WHERE {all_finite([a, b])}"""
    for a, b in combinations(MEASURES, 2)
)

DRIFT_BY_MONTH = f"""
WITH filled AS (SELECT * REPLACE (coalesce(airport_fee, 0) AS airport_fee) FROM trips),
new AS ({union_per_column("SELECT file_month, '{c}' AS column_name, {f} AS x FROM filled", MEASURES)}),
old AS ({union_per_column("SELECT '{c}' AS column_name, {f} AS x FROM cleaned_trips", MEASURES)}),
sides AS (
    SELECT *, true AS is_new FROM new UNION ALL
    SELECT unnest((SELECT list(DISTINCT file_month) FROM trips)), *, false FROM old),
gaps AS (
    SELECT *, abs(
        count(x) FILTER (is_new) OVER so_far / nullif(count(x) FILTER (is_new) OVER whole, 0)
        - count(x) FILTER (NOT is_new) OVER so_far
          / nullif(count(x) FILTER (NOT is_new) OVER whole, 0)
    ) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY file_month, column_name), so_far AS (whole ORDER BY x))
SELECT file_month, column_name, count(x) FILTER (is_new) AS n_values,
       avg(x) FILTER (is_new) AS mean, avg(x) FILTER (NOT is_new) AS training_mean,
       max(gap) AS ks_distance
FROM gaps GROUP BY ALL
"""

SPLIT_TRIPS = f"""
SELECT trip_id, file_month, CASE WHEN {in_hash_sample(0.7, 45)} THEN 'train' ELSE 'test' END AS split
FROM cleaned_trips
"""

LICENSE_RANKS = f"""
SELECT trip_id, {LICENSE}, license_index FROM ({with_license_index("cleaned_trips", "trips")})
"""

_FEATURES = (*CALENDAR_FIELDS, *DOUBLE_FEATURES, "license_index")

FEATURE_LAYOUT = f"""
SELECT (i - 1)::INT AS position, feature, if(i <= 14, 'categorical', 'continuous') AS role,
       width::BIGINT AS width, (sum(width) OVER (ORDER BY i) - width)::BIGINT AS first_slot
FROM (SELECT unnest(range(1, 26)) AS i,
             unnest([{render_per_column("'{c}'", _FEATURES)}]) AS feature,
             coalesce(unnest(({one_hot_widths("cleaned_trips")})), 1) AS width)
"""

CALENDAR_SLOTS = f"""
SELECT trip_id, size, active FROM ({with_one_hot_slots(one_hot_widths("cleaned_trips"), "scored_trips")})
"""

FEATURE_VECTORS = f"""
WITH usable AS (
    SELECT * FROM cleaned_trips WHERE {IS_USABLE} AND {render_per_column("{c} >= 0", CALENDAR_FIELDS, " AND ")})
{assemble_vectors(with_one_hot_slots(one_hot_widths("usable"), f"({with_license_index('usable', 'usable')})"))}
"""

_CATEGORIES = (LICENSE, *ZONES, *CALENDAR_FIELDS)
_CATEGORY_INDEXES = render_per_column(
    "if({c} IS NULL, NULL, dense_rank() OVER (ORDER BY {c}) - 1)", _CATEGORIES
)

COMPACT_SLOTS = f"""
WITH numbered AS (
    SELECT trip_id, [{_CATEGORY_INDEXES}] AS places,
           (SELECT [{render_per_column("count(DISTINCT {c})", _CATEGORIES)}] FROM cleaned_trips) AS widths
    FROM cleaned_trips)
SELECT trip_id, list_sum(widths)::INT AS size,
       [(coalesce(list_sum(widths[:i - 1]), 0) + places[i])::INT
        FOR i IN range(1, 18) IF places[i] IS NOT NULL] AS active
FROM numbered
"""

_IMPUTABLE_COLUMNS = [name for name in MEASURES if name != "tips"]
_MEDIANS = render_per_column(
    "quantile_disc({c}, 0.5) FILTER ({f} IS NOT NULL) AS median_{c}", _IMPUTABLE_COLUMNS
)
_IMPUTE_TEMPLATE = "coalesce(CASE WHEN {f} IS NOT NULL THEN {c} END, r.median_{c}, o.median_{c}, 0) AS {c}"
_IMPUTED_ROWS = f"""
SELECT c.* REPLACE ({render_per_column(_IMPUTE_TEMPLATE, _IMPUTABLE_COLUMNS)}),
       {render_per_column("({f} IS NULL)::INT", _IMPUTABLE_COLUMNS, " + ")} AS n_filled
FROM ({cleaned("trips")}) c
LEFT JOIN (SELECT pickup_zone, dropoff_zone, {_MEDIANS} FROM cleaned_trips GROUP BY ALL) r
    USING (pickup_zone, dropoff_zone)
LEFT JOIN (SELECT {_MEDIANS} FROM cleaned_trips) o ON true
"""
IMPUTED_TRIPS = f"""
SELECT trip_id, file_month, {render_per_column("{c}", _IMPUTABLE_COLUMNS)}, n_filled, prediction
FROM ({predicted(_IMPUTED_ROWS, LATEST_TAG, DOUBLE_FEATURES)})
"""

_SAME_ROUTE_FILTER = "FILTER (r.dropoff_zone = t.dropoff_zone)"
TIP_HISTORIES = f"""
SELECT t.trip_id, t.pickup_datetime, t.pickup_zone, t.dropoff_zone,
       count(r.tips) AS n_zone, avg(r.tips) AS zone_mean_tips,
       avg((r.tips > 0)::INT) AS zone_tipped_share,
       count(r.tips) {_SAME_ROUTE_FILTER} AS n_route, avg(r.tips) {_SAME_ROUTE_FILTER} AS route_mean_tips,
       avg((r.tips > 0)::INT) {_SAME_ROUTE_FILTER} AS route_tipped_share
FROM (SELECT row_number() OVER () AS row_no, * FROM trips) t
LEFT JOIN (SELECT * FROM trips WHERE isfinite(tips) AND pickup_datetime <= dropoff_datetime) r
    ON r.pickup_zone = t.pickup_zone AND r.dropoff_datetime < t.pickup_datetime
   AND r.dropoff_datetime >= t.pickup_datetime - INTERVAL 28 DAYS
GROUP BY t.row_no, 1, 2, 3, 4
"""
