"""Test median imputation and trailing-window history features."""

import random
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, count, count_if, least, lit, spark_partition_id

from tests.made_up import INF, NAN, as_cleaned, make_df, trip
from tests.support import assert_same_rows, get_file_mtimes
from tipsmith.jobs.history_features import write_history_features
from tipsmith.jobs.imputation import fit_fill_values, score_imputed
from tipsmith.layout import (
    CLEANED_SCHEMA,
    HISTORY_FEATURES,
    LANDED_SCHEMA,
    WITH_HISTORY_SCHEMA,
)
from tipsmith.operators import history, lookups
from tipsmith.operators.history import trailing_window_sums, with_tip_history
from tipsmith.operators.imputation import impute_missing, fit_medians
from tipsmith.plans.inputs import read_models
from tipsmith.session import checkpoint
from tipsmith.sources.inputs import create_local_df
from tipsmith.sources.lake import Lake

# Not exactly representable as a double.
LARGE_INT = 2**53 + 1


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_imputation_uses_group_lower_median_then_global_median_then_zero(
    spark, monkeypatch, many_partitions, max_broadcast
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", max_broadcast)
    schema = "key long, x double, n long, never double"
    train_rows = [(1, x, LARGE_INT, NAN) for x in (4.0, 1.0, 9.0, 2.0, INF)]
    train_rows += [(2, NAN, 5, None), *[(None, 7.0, 3, None)] * 6]
    medians = fit_medians(
        create_local_df(spark, train_rows, schema), ["key"], ["x", "n", "never"]
    )
    rows = [
        (1, NAN, None, 1.0),
        (2, -INF, None, None),
        (None, None, None, 1.0),
        (3, 0.5, 1, 1.0),
    ]
    assert_same_rows(
        impute_missing(
            create_local_df(spark, rows, schema), checkpoint(medians), ["key"]
        ).collect(),
        [
            (1, 2.0, LARGE_INT, 1.0, ["x", "n"]),
            (2, 7.0, 5, 0.0, ["x", "n", "never"]),
            (None, 7.0, 3, 1.0, ["x", "n"]),
            (3, 0.5, 1, 1.0, []),
        ],
    )


def test_score_imputed_uses_saved_medians_scores_all_trips_and_reports_counts(
    spark, lake, odd_dir
):
    fit_fill_values(lake, make_df(spark, [as_cleaned(trip(tolls=6.5))], CLEANED_SCHEMA))
    incomplete = [
        trip(1, tolls=NAN, trip_time=None),
        trip(2, "2021-06", pickup_datetime=None, bcf=INF),
    ]
    trips = make_df(
        spark, map(as_cleaned, [*incomplete, trip(3, tolls=6.5)]), CLEANED_SCHEMA
    )
    for _ in range(2):
        reopened_lake = Lake(spark, lake.root)
        counts = score_imputed(reopened_lake, trips, read_models(spark, odd_dir))
    assert counts == {
        ("2021-05", "tolls"): 1,
        ("2021-05", "trip_time"): 1,
        ("2021-06", "bcf"): 1,
    }
    imputed, null_pickup, complete = (
        reopened_lake.imputed.read().orderBy("trip_id").collect()
    )
    assert (imputed.filled_columns, imputed.prediction) == (
        ["trip_time", "tolls"],
        complete.prediction,
    )
    assert null_pickup.pickup_hour is None and null_pickup.prediction is not None


@pytest.mark.parametrize("tile, tiles", [(1, 12), (4, 3), (6, 2)])
def test_trailing_sums_are_independent_of_tile_size(
    spark, many_partitions, tile, tiles
):
    rng = random.Random(0)
    times = [*range(-30, 30), None]
    events = [(rng.choice([1, 1, 2, None]), rng.choice(times), 2**n) for n in range(60)]
    query_points = [(key, time) for key in (1, 2, 3, None) for time in times] * 2
    actual = trailing_window_sums(
        create_local_df(spark, query_points, "key int, time long"),
        create_local_df(spark, events, "key int, time long, x long"),
        ["key"],
        "time",
        tile,
        tiles,
    )
    expected = [
        (
            key,
            now,
            sum(
                x
                for event_key, time, x in events
                if event_key == key and time in range(now - 12, now)
            ),
        )
        for key, now in set(query_points)
        if None not in (key, now)
    ]
    assert_same_rows(actual.collect(), expected)


def test_groupings_sum_independently_and_null_key_affects_only_its_grouping(
    spark, many_partitions
):
    rng = random.Random(1)
    query_points = list(product((1, 2, None), (1, 2, None), [*range(-15, 15), None]))
    events = [(*rng.choice(query_points), 2**n) for n in range(55)]
    events += [*events[:5], (1, 1, 3, 2**56), (1, 2, 3, 2**57)]
    actual = trailing_window_sums(
        create_local_df(spark, query_points * 2, "a int, b int, time long"),
        create_local_df(spark, events, "a int, b int, time long, x long"),
        ["a", "b"],
        "time",
        4,
        3,
        {"wide_": ["a"], "narrow_": ["a", "b"]},
    )

    def window_sum(now, *keys):
        in_window = (event for event in events if event[2] in range(now - 12, now))
        return sum(
            event[3]
            for event in in_window
            if None not in keys and event[: len(keys)] == keys
        )

    assert actual.columns == ["a", "b", "time", "wide_x", "narrow_x"]
    assert_same_rows(
        actual.collect(),
        [
            (a, b, t, window_sum(t, a), window_sum(t, a, b))
            for a, b, t in query_points
            if None not in (a, t)
        ],
    )


def test_trailing_sums_keep_partition_size_bounded(spark, monkeypatch):
    monkeypatch.setattr(history, "POINTS_PER_TASK", 2000, raising=False)
    events = spark.range(40_000).selectExpr("0 AS key", "id AS time", "1 AS x")
    actual = trailing_window_sums(events, events, ["key"], "time", 20, 3)
    n_mismatches = count_if(col("x") != least("time", lit(60)))
    partition_stats = actual.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), n_mismatches.alias("wrong")
    )
    sizes, errors = zip(*partition_stats.select("n", "wrong").collect())
    assert (sum(sizes), sum(errors)) == (40_000, 0)
    assert max(sizes) <= 2000


def make_timed_trip(trip_id, dropoff, minutes=10, **overrides):
    pickup = dropoff - timedelta(minutes=minutes)
    return trip(trip_id, pickup_datetime=pickup, dropoff_datetime=dropoff, **overrides)


def test_history_window_has_exact_bounds_and_no_leakage_from_outside_tips(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    # This timestamp falls in a DST gap in the session time zone.
    now = datetime(2022, 3, 13, 2, 30)
    one_microsecond = timedelta(microseconds=1)
    window_start = now - timedelta(days=28)
    trips = [
        *[make_timed_trip(0, now, minutes=0, tips=1e300)] * 3,
        make_timed_trip(1, window_start - one_microsecond, tips=-1e300),
        make_timed_trip(2, window_start, tips=0.1),
        *[make_timed_trip(3, now - one_microsecond, tips=0.0, dropoff_zone=None)] * 2,
        make_timed_trip(4, now - timedelta(days=9), tips=0.3),
        make_timed_trip(5, now - timedelta(days=9), tips=NAN),
        make_timed_trip(6, now - timedelta(days=9), minutes=-1),
        make_timed_trip(7, now - timedelta(days=9), pickup_zone=None),
    ]
    actual = with_tip_history(make_df(spark, trips, LANDED_SCHEMA)).filter(
        "trip_id IN (0, 7)"
    )
    assert_same_rows(
        actual.select("trip_id", *HISTORY_FEATURES).collect(),
        [*[(0, 4, 0.1, 0.5, 2, 0.2, 1.0)] * 3, (7, 0, None, None, 0, None, None)],
    )


def test_single_join_adds_zone_and_route_history_to_duplicate_and_incomplete_trips(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    now = datetime(2021, 5, 20)
    trips = [
        make_timed_trip(1, now - timedelta(days=2), tips=3.0),
        make_timed_trip(2, now - timedelta(days=2), tips=0.0, dropoff_zone=None),
        *[make_timed_trip(3, now)] * 2,
        make_timed_trip(4, now, dropoff_zone=None),
        trip(5, pickup_datetime=None),
    ]
    actual = with_tip_history(make_df(spark, trips, LANDED_SCHEMA))
    assert actual._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert actual.columns == [*LANDED_SCHEMA.names, *HISTORY_FEATURES]
    assert_same_rows(
        actual.select("trip_id", *HISTORY_FEATURES).collect(),
        [
            *((trip_id, 0, None, None, 0, None, None) for trip_id in (1, 2, 5)),
            *[(3, 2, 1.5, 0.5, 1, 3.0, 1.0)] * 2,
            (4, 2, 1.5, 0.5, 0, None, None),
        ],
    )


def test_written_month_is_cleaned_and_uses_history_from_other_months(spark, lake):
    trips = [
        make_timed_trip(1, datetime(2021, 5, 30)),
        make_timed_trip(2, datetime(2021, 6, 2), file_month="2021-06"),
    ]
    assert write_history_features(
        lake, make_df(spark, trips, LANDED_SCHEMA), ["2021-06"]
    ) == ["2021-06"]
    june_df = spark.read.parquet(lake.with_history.path("2021-06"))
    assert set(june_df.schema) == set(WITH_HISTORY_SCHEMA)
    assert june_df.select("trip_id", "n_zone", "n_route").collect() == [(2, 1, 1)]


def test_write_shuffles_trips_once_and_produces_one_file_per_small_month(
    spark, lake, monkeypatch, configure, many_partitions, whole_trip_shuffles
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    days = [datetime(2021, 5, day) for day in range(1, 21)]
    variants = [
        {},
        {},
        {"pickup_zone": None},
        {"dropoff_zone": None},
        {"file_month": "2021-06"},
    ]
    trips = [
        make_timed_trip(day.day, day, **overrides)
        for day in days
        for overrides in variants
    ]
    landed_df = make_df(spark, [*trips, trip(0, pickup_datetime=None)], LANDED_SCHEMA)
    assert write_history_features(lake, landed_df) == ["2021-05", "2021-06"]
    assert whole_trip_shuffles == [1]
    assert len(get_file_mtimes(lake.root, "part-*.parquet")) == 2
    columns = [
        "trip_id",
        "file_month",
        "pickup_zone",
        "dropoff_zone",
        *HISTORY_FEATURES,
    ]
    actual = lake.with_history.read()
    expected = with_tip_history(landed_df)
    assert_same_rows(
        actual.select(columns).collect(), expected.select(columns).collect()
    )
    assert write_history_features(lake, landed_df.limit(0)) == []
