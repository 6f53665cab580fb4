import calendar
from datetime import datetime

import numpy as np
import pytest

from tests.brute_force import read
from tests.made_up import make_df, trip
from tipsmith.layout import CHARGES, LANDED_SCHEMA
from tipsmith.operators.revenue import delivered_revenue, revenue_forecast
from tipsmith.plans import landing
from tipsmith.sources.inputs import create_local_df


def days_in_month(month):
    return calendar.monthrange(*map(int, month.split("-")))[1]


def make_revenue_df(spark, revenue_by_month, *extra_rows):
    """Build a DataFrame with one trip per month charged that month's revenue, plus any extra rows."""
    rows = [
        trip(1, month, pickup_datetime=datetime.fromisoformat(f"{month}-09"))
        | dict.fromkeys(CHARGES, None)
        | {"tolls": total}
        for month, total in revenue_by_month.items()
    ]
    return make_df(spark, [*rows, *extra_rows], LANDED_SCHEMA)


def test_forecast_extrapolates_linear_real_revenue_trend_exactly(spark):
    months = ["2021-10", "2021-11", "2021-12", "2022-01", "2022-02", "2022-03"]
    nominal = {
        m: (100 + 10 * t) * days_in_month(m) * 1.2 ** (t / 12)
        for t, m in enumerate(months)
    }
    history = {month: nominal[month] for month in ("2021-10", "2021-11", "2022-01")}
    misdated_trip = trip(2, "2022-01", pickup_datetime=datetime(2001, 1, 1))
    trips_df = make_revenue_df(
        spark, history, misdated_trip, trip(3, "2022-01", pickup_datetime=None)
    )
    forecast = revenue_forecast(
        trips_df, months_ahead=2, annual_inflation=0.2
    ).collect()
    assert [row.month for row in forecast] == months[-2:]
    for row in forecast:
        assert row.n_history_months == 3
        amounts = row.revenue_lo, row.revenue, row.revenue_hi
        assert amounts == pytest.approx([nominal[row.month]] * 3)
        assert row.real_revenue * row.price_index == pytest.approx(row.revenue)


@pytest.mark.parametrize(("n", "student"), [(3, 12.706), (5, 3.182), (12, 2.228)])
def test_prediction_interval_matches_ols_formula(spark, n, student):
    t = np.arange(n)
    daily_revenue = 1000 + np.random.default_rng(n).normal(0, 5, n)
    history = {
        f"2021-{i + 1:02d}": daily_revenue[i] * days_in_month(f"2021-{i + 1}")
        for i in t
    }
    [row] = revenue_forecast(
        make_revenue_df(spark, history), 1, annual_inflation=0
    ).collect()
    residual_variance = (
        (daily_revenue - np.polyval(np.polyfit(t, daily_revenue, 1), t)) ** 2
    ).sum() / (n - 2)
    margin = student * np.sqrt(
        residual_variance * (1 + 1 / n + (n - t.mean()) ** 2 / (n * t.var()))
    )
    assert row.revenue_hi - row.revenue == pytest.approx(
        margin * days_in_month(row.month), rel=0.01
    )


def test_forecast_deflates_by_interpolated_and_extrapolated_price_index(spark):
    price_levels = {
        "2021-01": 100,
        "2021-02": 120,
        "2021-03": 144,
        "2021-04": 100,
        "2021-05": 100,
    }
    observed_prices = [*{**price_levels, "2021-02": None}.items()][:-1]
    prices_df = create_local_df(
        spark, observed_prices, "month string, index_value double"
    )
    history = {
        month: level * days_in_month(month)
        for month, level in [*price_levels.items()][:3]
    }
    forecast = revenue_forecast(
        make_revenue_df(spark, history), 2, prices=prices_df
    ).collect()
    assert [row.revenue for row in forecast] == pytest.approx([100 * 30, 100 * 31])
    assert [row.price_index for row in forecast] == pytest.approx([100 / 144] * 2)


def test_single_month_history_gives_flat_forecast_without_interval(spark):
    [row] = revenue_forecast(
        make_revenue_df(spark, {"2021-01": 310.0}), 1, annual_inflation=0
    ).collect()
    assert (row.revenue, row.revenue_lo, row.revenue_hi) == (
        pytest.approx(280),
        None,
        None,
    )


def test_holdout_months_fall_within_prediction_interval(spark, larger_dir):
    trips_df = spark.read.parquet(f"{larger_dir}/trips.parquet")
    months = sorted(set(read(larger_dir, "trips").file_month))
    actual = {
        f"{day:%Y-%m}": revenue
        for day, revenue in delivered_revenue(trips_df).collect()
    }
    assert sorted(actual) == months
    for row in revenue_forecast(
        trips_df.filter(trips_df.file_month < months[-3]), 3
    ).collect():
        assert row.revenue_lo < actual[row.month] < row.revenue_hi
    forecast_months = [
        row.month for row in landing.revenue_forecast(spark, larger_dir).collect()
    ]
    assert len(forecast_months) == 6 and min(forecast_months) > months[-1]
