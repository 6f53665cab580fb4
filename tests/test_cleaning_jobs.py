import random
from datetime import datetime
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.made_up import INF, NAN, as_cleaned, make_df, trip
from tests.support import assert_same_rows, get_file_mtimes
from tipsmith.errors import (
    MissingDatasetError,
    OutputExistsError,
    ReconciliationError,
    SchemaError,
)
from tipsmith.jobs import cleaning, reissues
from tipsmith.jobs.landing import land_trips
from tipsmith.layout import CLEANED_SCHEMA, LANDED_SCHEMA, REISSUED_SCHEMA
from tipsmith.operators import changes
from tipsmith.operators.cleaning import CORRECTED_RULES, clean_trips
from tipsmith.sources.lake import Lake
from tipsmith.sources.table import Table

TRIPS = [
    trip(1, "2021-05", airport_fee=None),
    trip(1, "2021-05", airport_fee=None),
    trip(2, "2021-05", airport_fee=NAN, pickup_datetime=None),
    trip(3, "2021-06", tips=None),
    trip(4, "2021-07", pickup_datetime=datetime(2021, 5, 7)),
]
JULY = datetime(2021, 7, 20)
AUGUST = datetime(2021, 8, 20)


@pytest.fixture
def landed(spark, lake):
    land_trips(lake, make_df(spark, TRIPS, LANDED_SCHEMA))
    return lake


def reopened(lake):
    return Lake(lake.spark, lake.root)


def assert_cleaned_table_matches(lake, trips):
    rows = reopened(lake).cleaned.read().select(CLEANED_SCHEMA.names).collect()
    assert_same_rows(rows, [as_cleaned(record).values() for record in trips])


def fail_commits(monkeypatch):
    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    monkeypatch.setattr(Table, "commit", raise_interrupt)


def test_landing_is_idempotent_and_adds_only_new_months(spark, landed):
    mtimes_before = get_file_mtimes(landed.root, "trips/*/*.parquet")
    assert land_trips(reopened(landed), make_df(spark, TRIPS, LANDED_SCHEMA)) == {}
    assert get_file_mtimes(landed.root, "trips/*/*.parquet") == mtimes_before

    all_trips = [*TRIPS, trip(5, "2021-08")]
    assert land_trips(reopened(landed), make_df(spark, all_trips, LANDED_SCHEMA)) == {
        "2021-08": 1
    }
    assert_same_rows(
        reopened(landed).landed.read().collect(),
        make_df(spark, all_trips, LANDED_SCHEMA).collect(),
    )


def test_new_rows_for_landed_month_are_rejected_or_appended_once(spark, lake):
    batches = [
        make_df(spark, [trip(trip_id, "2021-07")] * 2, LANDED_SCHEMA)
        for trip_id in (1, 2)
    ]
    land_trips(lake, batches[0])
    with pytest.raises(OutputExistsError, match="2021-07 has landed with other rows"):
        land_trips(reopened(lake), batches[1])
    assert land_trips(reopened(lake), batches[1], append=True) == {"2021-07": 2}
    for replayed_df in (*batches, batches[0].union(batches[1])):
        assert land_trips(reopened(lake), replayed_df, append=True) == {}
    assert [report.rows for report in cleaning.clean_months(reopened(lake))] == [4]
    with pytest.raises(OutputExistsError, match="Reissue"):
        land_trips(
            reopened(lake),
            make_df(spark, [trip(3, "2021-07")], LANDED_SCHEMA),
            append=True,
        )


def test_reissue_and_upsert_preserve_extra_columns_and_upsert_requires_trip_id(
    spark, lake
):
    cleaning.write_cleaned(lake, make_df(spark, map(as_cleaned, TRIPS), CLEANED_SCHEMA))
    reissues.upsert_current(lake, make_df(spark, TRIPS, LANDED_SCHEMA))
    reissue_df = make_df(spark, [trip(1, issued_at=JULY)], REISSUED_SCHEMA).withColumn(
        "new.1", lit("kept")
    )
    reissues.apply_reissues(lake, reissue_df)
    reissues.upsert_current(lake, reissue_df)
    for table in (lake.cleaned, lake.current):
        may_df = spark.read.parquet(table.path("2021-05")).filter("trip_id = 1")
        assert may_df.select("`new.1`").collect() == [("kept",)]
    with pytest.raises(SchemaError, match="trip_id"):
        reissues.upsert_current(lake, reissue_df.drop("trip_id"))


def test_cleaning_reports_row_column_and_null_counts(landed):
    may, june = cleaning.clean_months(landed, ["2021-06", "2021-05"])
    assert (may.month, may.landed_rows, may.rows, may.columns) == ("2021-05", 3, 3, 31)
    assert (may.nulls["airport_fee"], may.nulls["pickup_hour"], june.nulls["tips"]) == (
        0,
        1,
        1,
    )
    assert Path(landed.root, "raw", "cleaned_trips/month=2021-05").is_dir()
    assert_cleaned_table_matches(landed, TRIPS[:4])


def test_write_cleaned_partitions_by_month_and_never_overwrites(spark, lake):
    cleaned_df = make_df(spark, map(as_cleaned, TRIPS), CLEANED_SCHEMA)
    assert cleaning.write_cleaned(lake, cleaned_df.filter("trip_id < 4")) == [
        "2021-05",
        "2021-06",
    ]
    mtimes_before = get_file_mtimes(lake.root, "*")
    with pytest.raises(OutputExistsError, match="month=2021-05"):
        cleaning.write_cleaned(lake, cleaned_df)
    assert get_file_mtimes(lake.root, "*") == mtimes_before
    cleaning.write_cleaned(lake, cleaned_df.filter("trip_id = 4"))
    stored_df = spark.read.parquet(f"{lake.root}/raw/cleaned_trips").filter(
        "month = file_month"
    )
    assert_same_rows(stored_df.drop("month").collect(), cleaned_df.collect())
    assert lake.cleaned.unused_folders() == []


def test_corrected_cleaning_reports_input_and_output_row_counts(landed):
    [may] = cleaning.clean_months(landed, ["2021-05"], CORRECTED_RULES)
    assert (may.landed_rows, may.rows) == (3, 2)


def test_cleaning_rejects_existing_output_and_missing_input(landed):
    cleaning.clean_months(landed, ["2021-06"])
    with pytest.raises(OutputExistsError, match="cleaned_trips/month=2021-06"):
        cleaning.clean_months(landed)
    with pytest.raises(MissingDatasetError, match="trips/month=2030-01"):
        cleaning.clean_months(landed, ["2030-01"])
    assert reopened(landed).cleaned.keys() == ["2021-06"]


def test_preserves_extra_columns_and_widens_drifted_types(spark, lake):
    drifted_df = make_df(spark, TRIPS[3:4], LANDED_SCHEMA).withColumns(
        {"trip_time": col("trip_time").cast("int"), "odd name.1": lit("kept")}
    )
    land_trips(lake, drifted_df)
    land_trips(lake, make_df(spark, TRIPS[4:], LANDED_SCHEMA))
    cleaning.clean_months(lake)
    cleaned_df = lake.cleaned.read()
    assert dict(cleaned_df.dtypes)["trip_time"] == "bigint"
    assert_same_rows(
        cleaned_df.select("trip_id", "`odd name.1`").collect(), [(3, "kept"), (4, None)]
    )


def test_schema_error_lists_all_missing_columns(spark):
    with pytest.raises(SchemaError, match="dropoff_datetime, airport_fee"):
        clean_trips(
            make_df(spark, TRIPS, LANDED_SCHEMA).drop("airport_fee", "dropoff_datetime")
        )


def test_resumed_backfill_reprocesses_only_uncommitted_month(landed, monkeypatch):
    original_stage = cleaning.stage_cleaned_month

    def fail_after_staging_june(lake, month, *args):
        dataset = original_stage(lake, month, *args)
        if month == "2021-06":
            raise OSError("stopped after writing")
        return dataset

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(cleaning, "stage_cleaned_month", fail_after_staging_june)
        cleaning.clean_months(landed)
    assert reopened(landed).cleaned.keys() == ["2021-05", "2021-07"]
    mtimes_before = get_file_mtimes(landed.root, "cleaned_trips/month=2021-0[57]/*")

    reports = cleaning.clean_months(reopened(landed), resume=True)
    assert [report.month for report in reports] == ["2021-06"]
    assert (
        get_file_mtimes(landed.root, "cleaned_trips/month=2021-0[57]/*")
        == mtimes_before
    )
    assert_cleaned_table_matches(landed, TRIPS)
    counts = (
        cleaning.reconcile_zones(reopened(landed))
        .select("n_landed", "n_cleaned")
        .collect()
    )
    assert sorted(counts) == [(1, 1), (1, 1), (3, 3)]


def test_month_is_not_committed_on_row_count_mismatch(landed, monkeypatch):
    monkeypatch.setattr(
        cleaning, "clean_trips", lambda df, rules: clean_trips(df).limit(2)
    )
    with pytest.raises(ReconciliationError, match="3 rows landed but 2 cleaned"):
        cleaning.clean_months(landed, ["2021-05"])
    assert reopened(landed).cleaned.keys() == []
    assert not Path(landed.cleaned.path("2021-05")).exists()


def test_union_of_usable_and_quarantined_rows_equals_input(spark, lake):
    cleaned_df = make_df(spark, map(as_cleaned, TRIPS), CLEANED_SCHEMA)
    for _ in range(2):
        counts = cleaning.quarantine_invalid_trips(lake, cleaned_df)
    assert counts["2021-05", "airport_fee"] == counts["2021-06", "tips"] == 1
    assert len(counts) == 9
    combined_df = lake.usable.read().union(lake.quarantine.read().drop("bad_columns"))
    assert_same_rows(combined_df.collect(), cleaned_df.collect())


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_reissues_are_order_independent_and_idempotent(spark, lake, order):
    cleaning.write_cleaned(lake, make_df(spark, map(as_cleaned, TRIPS), CLEANED_SCHEMA))
    mtimes_before = get_file_mtimes(lake.root, "cleaned_trips/month=2021-0[67]/*")
    batches = [
        [trip(8, "2021-05", issued_at=JULY), trip(9, "2021-08", issued_at=JULY)],
        [trip(1, "2021-05", issued_at=AUGUST, tips=7.0)] * 2,
    ]
    for i in order:
        reissues.apply_reissues(
            reopened(lake), make_df(spark, batches[i], REISSUED_SCHEMA)
        )
    assert_cleaned_table_matches(lake, [*batches[1], *TRIPS[3:], batches[0][1]])
    assert (
        get_file_mtimes(lake.root, "cleaned_trips/month=2021-0[67]/*") == mtimes_before
    )


def test_interrupted_reissue_leaves_existing_partition_intact(spark, lake, monkeypatch):
    cleaning.write_cleaned(lake, make_df(spark, map(as_cleaned, TRIPS), CLEANED_SCHEMA))
    fail_commits(monkeypatch)
    with pytest.raises(KeyboardInterrupt):
        reissues.apply_reissues(
            lake, make_df(spark, [trip(8, issued_at=JULY)], REISSUED_SCHEMA)
        )
    assert_cleaned_table_matches(lake, TRIPS)


def test_upserts_are_order_independent_and_can_move_trips_between_partitions(
    spark, tmp_path
):
    initial_df = make_df(spark, [*TRIPS, trip(2, "2021-05", tips=NAN)], LANDED_SCHEMA)
    updates_df = make_df(
        spark,
        [trip(3, "2021-05", issued_at=JULY), trip(5, issued_at=JULY)],
        REISSUED_SCHEMA,
    )
    for i, order in enumerate(permutations([initial_df, updates_df])):
        lake = Lake(spark, f"{tmp_path}/{i}")
        for batch_df in (*order, initial_df):
            reissues.upsert_current(lake, batch_df)
        current = reopened(lake).current
        assert current.keys() == ["2021-05", "2021-07"]
        assert_same_rows(
            current.read().select("trip_id", "issued_at", "tips").collect(),
            [
                (1, None, 1.0),
                (2, None, 1.0),
                (3, JULY, 1.0),
                (4, None, 1.0),
                (5, JULY, 1.0),
            ],
        )


def test_upsert_is_atomic_and_rewrites_only_affected_partitions(
    spark, lake, monkeypatch
):
    reissues.upsert_current(lake, make_df(spark, TRIPS, LANDED_SCHEMA))
    updates_df = make_df(
        spark, [trip(4, "2021-07", tips=5.0, issued_at=JULY)], REISSUED_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_commits(patch)
        reissues.upsert_current(lake, updates_df)
    assert reopened(lake).current.read().filter("issued_at IS NULL").count() == 4
    assert reissues.upsert_current(reopened(lake), updates_df) == ["2021-07"]


def test_upsert_shuffles_full_rows_once_and_writes_one_file_per_small_partition(
    spark, lake, many_partitions, whole_trip_shuffles
):
    assert reissues.upsert_current(lake, make_df(spark, [], LANDED_SCHEMA)) == []
    reissues.upsert_current(
        lake, make_df(spark, [*TRIPS, *map(trip, range(5, 40))], LANDED_SCHEMA)
    )
    updates = [trip(trip_id, "2021-06", issued_at=JULY) for trip_id in range(20, 60)]
    reissues.upsert_current(lake, make_df(spark, updates, REISSUED_SCHEMA))
    assert whole_trip_shuffles[1:] == [1, 1]
    assert [
        len(lake.current.file_sizes(dataset))
        for dataset in lake.current.datasets.values()
    ] == [1] * 3
    assert lake.current.read().count() == 59


@pytest.mark.parametrize("hot_keys", [1000, 1])
def test_get_latest_records_handles_nulls_duplicates_and_hot_keys(
    spark, monkeypatch, hot_keys
):
    monkeypatch.setattr(changes, "HOT_KEYS", hot_keys, raising=False)
    rng = random.Random(0)
    choices = (
        ["2021-05", "2021-06", "", None],
        [JULY, AUGUST, None],
        [0.0, 2.0, NAN, INF, None],
    )
    ids = [*rng.choices(range(1, 200), k=500), *[0, None] * 150]
    samples = [
        (trip_id, *map(rng.choice, choices), index) for index, trip_id in enumerate(ids)
    ]
    records = [
        trip(i, month, issued_at=at, tips=t, trip_time=n)
        for i, month, at, t, n in samples
    ]
    latest_df = changes.get_latest_records(
        make_df(spark, records + records[:50], REISSUED_SCHEMA)
    )
    assert latest_df.columns == REISSUED_SCHEMA.names

    def sort_key(record):
        _, month, issued_at, tips, _ = record
        return (
            issued_at or datetime.min,
            month is not None,
            month,
            tips if tips in (0, 2) else -1,
        )

    latest_records = [samples[row.trip_time] for row in latest_df.collect()]
    assert len(latest_records) == len(set(ids))
    expected = {record[0]: sort_key(record) for record in sorted(samples, key=sort_key)}
    assert {record[0]: sort_key(record) for record in latest_records} == expected


def test_null_month_fails_upsert_only_if_record_is_latest(spark, lake):
    assert reissues.upsert_current(
        lake, make_df(spark, [trip(1), trip(1, None)], LANDED_SCHEMA)
    )
    with pytest.raises(SchemaError, match="null key"):
        reissues.upsert_current(
            lake, make_df(spark, [trip(1, None, issued_at=JULY)], REISSUED_SCHEMA)
        )
    assert reopened(lake).current.read().select("file_month").collect() == [
        ("2021-05",)
    ]


def test_hot_keys_are_deduplicated_before_shuffle(spark, monkeypatch):
    records_df = spark.range(50_000, numPartitions=4).selectExpr(
        "least(id, 500) AS trip_id",
        "string(id % 3) AS file_month",
        "timestamp_seconds(id) AS issued_at",
        "double(id) AS tips",
    )
    shuffled_counts = []
    original_repartition = type(records_df).repartitionById

    def spy_repartition(df, *args):
        shuffled_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(records_df), "repartitionById", spy_repartition)
    latest_records = changes.get_latest_records(records_df).collect()
    assert sorted(row.tips for row in latest_records) == [*range(500), 49_999]
    assert 500 < sum(shuffled_counts) <= 500 + changes.HOT_KEY_THRESHOLD
