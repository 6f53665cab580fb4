"""Monthly revenue trends and forecasts, based on rider charges."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    regr_slope,
    regr_sxx,
    regr_syy,
    sequence,
    when,
)

from tipsmith.functions.calendar import truncate_to_month, format_month
from tipsmith.functions.numbers import (
    finite_sql,
    finite_sum,
    safe_divide,
    row_total,
    has_multiple_values,
)
from tipsmith.functions.sql_text import array_literal, literal
from tipsmith.layout import CHARGES, LICENSE, MONTH, TIPS
from tipsmith.operators.lookups import MAX_MONTHS, collect_at_most
from tipsmith.operators.reports import ZERO_AMOUNT_TOLERANCE

ANNUAL_INFLATION = 0.03
MONTHS_AHEAD = 6

_Z_95 = 1.959964
# Number of months since a fixed epoch.
_MONTH_INDEX_SQL = "(year(first_day) - 2020) * 12 + month(first_day)"


def revenue_trend(trips: DataFrame) -> DataFrame:
    """Aggregate revenue, tips and driver pay by license and pickup month.

    ``revenue_ratio`` is the month-over-month revenue ratio.
    """
    monthly_df = (
        trips.filter(col("pickup_datetime").isNotNull())
        .groupBy(LICENSE, truncate_to_month("pickup_datetime").alias("first_day"))
        .agg(
            count("*").alias("n_trips"),
            F.sum(row_total(CHARGES)).alias("revenue"),
            finite_sum(TIPS).alias("tips_total"),
            finite_sum("driver_pay").alias("driver_pay_total"),
        )
    )
    window = Window.partitionBy(LICENSE).orderBy("first_day")
    is_consecutive = lag("first_day").over(window) == add_months("first_day", -1)
    prev_revenue = when(is_consecutive, lag("revenue").over(window))
    return monthly_df.select(
        LICENSE,
        format_month("first_day").alias("pickup_month"),
        "n_trips",
        "revenue",
        "tips_total",
        "driver_pay_total",
        safe_divide(col("revenue"), prev_revenue, ZERO_AMOUNT_TOLERANCE).alias(
            "revenue_ratio"
        ),
    )


def delivered_revenue(trips: DataFrame) -> DataFrame:
    """Return ``revenue`` per pickup month (``first_day``) for the months whose file has arrived.

    Late-arriving rows count toward their pickup month. Months that appear only through late rows
    or a clock reset are excluded, since they would look like a sharp drop in revenue.
    """
    per_file_df = trips.groupBy(
        MONTH, truncate_to_month("pickup_datetime").alias("first_day")
    ).agg(F.sum(row_total(CHARGES)).alias("revenue"))
    return (
        per_file_df.groupBy("first_day")
        .agg(
            F.sum("revenue").alias("revenue"),
            bool_or(format_month("first_day") == col(MONTH)).alias("delivered"),
        )
        .filter("delivered")
        .drop("delivered")
    )


def revenue_forecast(
    trips: DataFrame,
    months_ahead: int = MONTHS_AHEAD,
    annual_inflation: float = ANNUAL_INFLATION,
    prices: DataFrame | None = None,
) -> DataFrame:
    """Forecast revenue beyond the last delivered month, with a 95% prediction interval.

    A linear trend is fitted to historical revenue per day, adjusted for inflation.
    ``real_revenue`` extrapolates that trend in the last month's prices, and ``revenue`` multiplies
    it by ``price_index``. One month of history gives a flat trend, and the interval requires three.

    ``prices`` holds an observed ``index_value`` per ``month``. Gaps are interpolated, and both ends
    are extrapolated at the growth rate of its last twelve months. With fewer than two observed
    months, prices grow at ``annual_inflation``.
    """
    price_level = _make_price_level_sql(prices, annual_inflation)
    history_df = (
        delivered_revenue(trips)
        .withColumn("t", expr(_MONTH_INDEX_SQL))
        .withColumn(
            "daily", expr(f"revenue / day(last_day(first_day)) / {price_level('t')}")
        )
    )
    trend_df = history_df.agg(
        count("*").alias("n"),
        F.max("first_day").alias("last_month"),
        F.max("t").alias("last_t"),
        avg("t").alias("mean_t"),
        avg("daily").alias("mean_daily"),
        when(has_multiple_values("t"), regr_slope("daily", "t"))
        .otherwise(0.0)
        .alias("slope"),
        regr_sxx("daily", "t").alias("sxx"),
        regr_syy("daily", "t").alias("syy"),
    ).filter("n > 0")

    mse = "greatest(syy - slope * slope * sxx, 0) / (n - 2)"
    margin = f"{_t_critical_95_sql('(n - 2)')} * sqrt({mse} * (1 + 1 / n + pow(t - mean_t, 2) / sxx))"
    forecast_df = (
        trend_df.withColumn(
            "months_ahead", explode(sequence(lit(1), lit(months_ahead)))
        )
        .withColumn("t", col("last_t") + col("months_ahead"))
        .withColumn("first_day", add_months("last_month", "months_ahead"))
        .withColumns(
            {
                "month": format_month("first_day"),
                "price_index": expr(f"{price_level('t')} / {price_level('last_t')}"),
                "to_revenue": expr(f"day(last_day(first_day)) * {price_level('t')}"),
                "daily": expr("greatest(mean_daily + slope * (t - mean_t), 0)"),
                "margin": expr(f"if(n > 2, {margin}, NULL)"),
            }
        )
    )
    return forecast_df.selectExpr(
        "month",
        "months_ahead",
        "n AS n_history_months",
        "price_index",
        "daily * to_revenue / price_index AS real_revenue",
        "daily * to_revenue AS revenue",
        "if(margin > daily, 0, daily - margin) * to_revenue AS revenue_lo",
        "(daily + margin) * to_revenue AS revenue_hi",
    )


def _make_price_level_sql(
    prices: DataFrame | None, annual_inflation: float
) -> Callable[[str], str]:
    """Return a function that builds the price level SQL for a given month index expression."""
    observations = []
    if prices is not None:
        dated_df = prices.withColumn("first_day", expr("try_to_date(month, 'yyyy-MM')"))
        valid_df = dated_df.selectExpr(
            _MONTH_INDEX_SQL, f"ln({finite_sql('index_value')})"
        ).dropna()
        observations = sorted(
            dict(collect_at_most(valid_df, MAX_MONTHS, "months of prices")).items()
        )
    if len(observations) < 2:
        observations = [(0, 0.0), (1, np.log1p(annual_inflation) / 12)]
    first_t = observations[0][0]
    last_t = observations[-1][0]
    log_levels = np.interp(np.arange(first_t, last_t + 1), *zip(*observations))
    monthly_rate = np.diff(log_levels[-13:]).mean()

    def build_level_sql(t: str) -> str:
        clamped_t = f"greatest({first_t}, least({last_t}, {t}))"
        log_level = f"get({array_literal(log_levels)}, int({clamped_t} - ({first_t})))"
        return f"exp({log_level} + {literal(monthly_rate)} * ({t} - {clamped_t}))"

    return build_level_sql


def _t_critical_95_sql(dof: str) -> str:
    """Build SQL for the two-sided 95% critical value of Student's t, accurate to within 1%.

    Uses tabulated values for 1 and 2 degrees of freedom and a series expansion otherwise.
    """
    z = _Z_95
    terms = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    )
    series = " + ".join(f"{term}D / pow({dof}, {k})" for k, term in enumerate(terms, 1))
    return (
        f"CASE {dof} WHEN 1 THEN 12.7062D WHEN 2 THEN 4.3027D ELSE {z}D + {series} END"
    )
