from datetime import date, datetime

import pytest
from pyspark.sql.functions import avg, col, expr, lit, struct

from tests.made_up import INF, NAN, EDGE_CASE_CODES
from tests.support import assert_same_rows
from tipsmith.functions import calendar, draws, numbers
from tipsmith.functions.sql_text import literal, build_lookup_expr
from tipsmith.sources.inputs import create_local_df


def column(spark, values, data_type, expression):
    """Load the values into column ``v``, evaluate the expression and collect the results."""
    df = create_local_df(spark, ([value] for value in values), f"v {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_datetime_functions_handle_dst_gap_in_session_time_zone(spark):
    dst_gap_time = datetime(2022, 3, 13, 2, 30, 59, 999_999)
    parts = struct(*calendar.datetime_parts("v", "at").values())
    actual = column(spark, [dst_gap_time, None], "timestamp_ntz", parts)
    assert actual == [(2022, 3, 13, 1, 2, 30, 59), (None,) * 7]
    truncated = struct(
        calendar.truncate_to_hour("v"),
        calendar.truncate_to_month("v"),
        calendar.format_month("v"),
    )
    assert column(spark, [dst_gap_time], "timestamp_ntz", truncated) == [
        (datetime(2022, 3, 13, 2), date(2022, 3, 1), "2022-03")
    ]


def test_weekend_flag_defaults_to_friday_and_saturday(spark):
    thursday_to_sunday = [5, 6, 7, 1, None]
    default_flag = calendar.weekend_flag("v")
    corrected_flag = calendar.weekend_flag(
        "v", calendar.SATURDAY_AND_SUNDAY, unknown=None
    )
    assert column(spark, thursday_to_sunday, "int", default_flag) == [0, 1, 1, 0, 0]
    assert column(spark, thursday_to_sunday, "int", corrected_flag) == [
        0,
        0,
        1,
        1,
        None,
    ]


def test_day_name_is_off_by_one_unless_week_starts_on_sunday(spark):
    days, nulls = [1, 7, 0, 8, -1, None], [None] * 4
    assert column(spark, days, "int", calendar.day_name("v")) == [
        "Monday",
        "Sunday",
        *nulls,
    ]
    corrected_names = calendar.day_name("v", "Sunday")
    assert column(spark, days, "int", corrected_names) == ["Sunday", "Saturday", *nulls]


def test_null_nan_and_infinity_are_treated_as_missing(spark):
    values = [-2.5, None, NAN, INF, -INF]
    assert column(spark, values, "double", numbers.finite_or_null("v")) == [
        -2.5,
        *[None] * 4,
    ]
    assert column(spark, values, "double", numbers.is_finite("v")) == [
        True,
        *[False] * 4,
    ]
    assert column(spark, values, "double", numbers.row_total(["v", "v"])) == [
        -5,
        0,
        0,
        0,
        0,
    ]
    assert column(spark, values[1:], "double", numbers.finite_sum("v")) == [0]


def test_safe_divide_returns_null_for_near_zero_or_null_denominator(spark):
    ratio = numbers.safe_divide(lit(1.0), col("v"), zero_within=1e-6)
    assert column(spark, [4.0, 0.0, -1e-7, None], "double", ratio) == [
        0.25,
        None,
        None,
        None,
    ]


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        0.1 + 0.2,
        -5e-324,
        1.7e308,
        NAN,
        -INF,
        -(2**63),
        None,
        "back\\slash",
        *EDGE_CASE_CODES,
    ]
    assert_same_rows(
        spark.range(1).selectExpr(*map(literal, values)).collect(), [values], 0
    )


@pytest.mark.parametrize(
    "keys", [[0, 5], [1, 3], [2020, 2022], [-4, 4], [7, 2**40], []]
)
def test_lookup_returns_null_for_unknown_keys(spark, keys):
    mapping = {key: f"is {key}" for key in keys}
    values = [*keys, 2, -1, 2021, 2**32 + 1, -(2**63), None]
    actual = column(spark, values, "bigint", expr(build_lookup_expr("v", mapping)))
    assert actual == [mapping.get(value) for value in values]


def test_is_sampled_matches_fraction_and_is_independent_across_seeds(spark):
    first = draws.is_sampled("id", 0.7, 45)
    second = draws.is_sampled("id", 0.1, 42)
    never = draws.is_sampled("id", 0, 1)
    always = draws.is_sampled("id", 1, 1)
    conditions = [first, second, ~first & second, never, always]
    fractions = (
        spark.range(50_000)
        .select(*(avg(cond.cast("int")) for cond in conditions))
        .first()
    )
    assert fractions == pytest.approx((0.7, 0.1, 0.03, 0, 1), abs=0.007)
    with pytest.raises(ValueError):
        draws.is_sampled("id", 1.5, 1)


def test_assign_fold_is_non_negative_and_seed_spreads_ids_across_folds(spark):
    assert column(spark, [-4, 0, 5], "bigint", draws.assign_fold("v", 3)) == [2, 0, 2]
    assert set(
        column(spark, range(0, 90, 3), "bigint", draws.assign_fold("v", 3, seed=1))
    ) == {0, 1, 2}
