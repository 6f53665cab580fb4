"""SQL fragments shared by the DuckDB queries."""

from collections.abc import Iterable

from tipsmith.layout import CALENDAR_FIELDS, CHARGES, MEASURES, WEEKEND_FLAGS

DOUBLE_FEATURES = (
    *(m for m in MEASURES if m not in ("trip_time", "tips")),
    *WEEKEND_FLAGS,
)
FEATURES = (*CALENDAR_FIELDS, *DOUBLE_FEATURES)

WEEKDAY_LOOKUP = """(VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
    (6, 'Saturday'), (7, 'Sunday')) AS week(position, day_name)"""


def finite_or_null(column: str) -> str:
    return f"(CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END)"


def all_finite(columns: Iterable[str]) -> str:
    return " AND ".join(f"{finite_or_null(column)} IS NOT NULL" for column in columns)


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template per column: ``{c}`` is its name and ``{f}`` its finite value or NULL."""
    return separator.join(
        template.format(c=column, f=finite_or_null(column)) for column in columns
    )


def union_per_column(template: str, columns: Iterable[str]) -> str:
    """Render a query template per column and combine the queries with UNION ALL."""
    return render_per_column(f"({template})", columns, "\nUNION ALL ")


def in_hash_sample(fraction: float, seed: int) -> str:
    return f"('0x' || md5('{seed}:' || trip_id)[:8])::BIGINT < {fraction} * 4294967296"


def calendar_fields(prefix: str) -> str:
    timestamp = f"{prefix}_datetime"
    return f"""year({timestamp})::INT AS {prefix}_year, month({timestamp})::INT AS {prefix}_month,
        day({timestamp})::INT AS {prefix}_day_of_month, (dayofweek({timestamp}) + 1)::INT AS {prefix}_day_of_week,
        hour({timestamp})::INT AS {prefix}_hour, minute({timestamp})::INT AS {prefix}_minute,
        second({timestamp})::INT AS {prefix}_second"""


def cleaned(
    source: str, weekend_template: str = "(dayofweek({c}_datetime) IN (5, 6)) IS TRUE"
) -> str:
    """Build a query that transforms landed trips to the cleaned schema."""
    return f"""SELECT trip_id, file_month, hvfhs_license_num, pickup_zone, dropoff_zone, trip_miles,
        trip_time::BIGINT AS trip_time, base_passenger_fare, tolls, bcf, sales_tax,
        congestion_surcharge, coalesce(airport_fee::DOUBLE, 0) AS airport_fee, tips, driver_pay,
        {calendar_fields("pickup")}, {calendar_fields("dropoff")},
        {render_per_column(f"({weekend_template})::DOUBLE AS {{c}}_weekend", ["pickup", "dropoff"])}
    FROM {source}"""


def histogram_query(values_query: str) -> str:
    """Build a query for a 30-bin histogram of non-null ``value`` per ``column_name``."""
    return f"""
    WITH v AS (SELECT * FROM ({values_query}) WHERE value IS NOT NULL),
    span AS (
        SELECT column_name, min(value) - 0.5 * (min(value) = max(value))::INT AS lo,
               max(value) + 0.5 * (min(value) = max(value))::INT AS hi
        FROM v GROUP BY column_name),
    placed AS (
        SELECT column_name, least(floor(30 * (value - lo) / (hi - lo)), 29)::INT AS bin
        FROM v JOIN span USING (column_name))
    SELECT column_name, bin, lo + bin * (hi - lo) / 30 AS bin_lo,
           lo + (bin + 1) * (hi - lo) / 30 AS bin_hi, count(placed.bin) AS n_trips
    FROM (SELECT *, unnest(range(30))::INT AS bin FROM span)
    LEFT JOIN placed USING (column_name, bin)
    GROUP BY ALL"""


def predicted(
    trips_query: str, tags_query: str, required_columns: Iterable[str] = FEATURES
) -> str:
    """Build a query adding ``license_index`` and ``prediction`` to cleaned trips per model tag."""
    terms = " UNION ALL ".join(
        [
            union_per_column("SELECT row_no, '{c}', {c}, 1 FROM t", CALENDAR_FIELDS),
            union_per_column(
                "SELECT row_no, '{c}', NULL, {c} FROM t",
                [*DOUBLE_FEATURES, "license_index"],
            ),
            "SELECT row_no, 'intercept', NULL, 1 FROM t",
        ]
    )
    return f"""
    WITH t AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, c.*,
               coalesce(l.license_index, (SELECT count(*) FROM model_licenses
                                          WHERE model_tag = c.model_tag))::DOUBLE AS license_index
        FROM (SELECT *, unnest((SELECT list(model_tag) FROM ({tags_query}))) AS model_tag
              FROM ({trips_query})) c
        LEFT JOIN model_licenses l USING (model_tag, hvfhs_license_num)),
    sums AS (
        SELECT row_no, sum(weight * x) AS total
        FROM ({terms}) v(row_no, feature, slot, x) JOIN t USING (row_no)
        JOIN model_weights w ON w.model_tag = t.model_tag AND w.feature = v.feature
         AND w.slot IS NOT DISTINCT FROM v.slot
        GROUP BY row_no)
    SELECT t.* EXCLUDE (row_no),
           CASE WHEN {all_finite(required_columns)} THEN total END AS prediction
    FROM t LEFT JOIN sums USING (row_no)"""


def tips_by_day(source: str) -> str:
    return f"""
    SELECT position, day_name, count(tips) AS n_trips, avg(tips) AS mean_tips,
           avg({finite_or_null("prediction")}) AS mean_prediction
    FROM {WEEKDAY_LOOKUP} LEFT JOIN (SELECT * FROM {source} WHERE {WITHIN_CAPS})
      ON position = dropoff_day_of_week
    GROUP BY ALL"""


def line(x: str, y: str) -> str:
    return f"""CASE WHEN min({x}) < max({x}) THEN regr_slope({y}, {x}) END AS slope,
        CASE WHEN min({x}) < max({x}) THEN regr_intercept({y}, {x}) END AS intercept"""


LATEST_TAG = "SELECT max(model_tag) AS model_tag FROM model_weights"
LATEST_ISSUES = """(SELECT * FROM reissued_trips
    QUALIFY issued_at = max(issued_at) OVER (PARTITION BY file_month))"""
IS_USABLE = all_finite([*CALENDAR_FIELDS, *DOUBLE_FEATURES, "tips"])
WITHIN_CAPS = (
    f"{finite_or_null('base_passenger_fare')} <= 40 AND {finite_or_null('tips')} <= 100"
)
TOTAL_CHARGES = render_per_column("coalesce({f}, 0)", CHARGES, " + ")
TIPS_TOTAL = f"coalesce(sum({finite_or_null('tips')}), 0) AS tips_total"
RESIDUALS = f"""(SELECT *, tips - prediction AS residual FROM scored_trips
    WHERE {all_finite(["tips", "prediction"])})"""
RMSE = "sqrt(avg(residual * residual)) AS rmse"
R2 = "CASE WHEN min(tips) < max(tips) THEN 1 - avg(residual * residual) / var_pop(tips) END AS r2"
