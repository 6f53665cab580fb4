from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr, lit
from pyspark.sql.types import StructType

from tests import made_up
from tests.support import assert_same_rows, get_file_mtimes
from tipsmith import layout, session
from tipsmith.errors import (
    MissingDatasetError,
    OutputExistsError,
    SchemaError,
    TipsmithError,
)
from tipsmith.sources.conform import (
    SchemaDrift,
    check_schema,
    conform_to_schema,
    widen_types,
)
from tipsmith.sources.files import FileStore
from tipsmith.sources.inputs import create_local_df, read_source_trips
from tipsmith.sources.lake import RAW, Lake, scan_parquet


def numbers(lake):
    """Open a fresh handle to the numbers table, as a new reader would."""
    return lake.monthly(RAW, "numbers", lake.spark.range(0).schema)


def read_stored_ids(lake, keys=None):
    return sorted(row.id for row in numbers(lake).read(keys).collect())


def test_staged_rows_are_invisible_until_committed(spark, lake):
    table = numbers(lake)
    table.create(spark.range(2), "a")
    staged = {
        "a": table.stage(spark.range(5, 7), "a"),
        "b": table.stage(spark.range(9, 10), "b"),
    }
    assert read_stored_ids(lake) == [0, 1]
    table.commit(staged)
    assert read_stored_ids(lake) == [5, 6, 9]
    assert read_stored_ids(lake, ["b"]) == [9]


def read_ids_by_path(spark, table, key):
    df = spark.read.parquet(table.path(key))
    assert df.columns == ["id"]
    return sorted(row.id for row in df.collect())


def test_direct_read_returns_current_rows_and_retired_data_is_listed_as_unused(
    spark, lake
):
    table = numbers(lake)
    table.create(spark.range(2), "a")
    replacement = table.stage(spark.range(5, 7), "a")
    assert read_ids_by_path(spark, table, "a") == [0, 1]
    table.commit({"a": replacement})
    table.commit(table.append_by(spark.range(9, 10), lit("a")))
    assert read_ids_by_path(spark, table, "a") == [5, 6, 9]
    [retired_dir] = [
        folder for folder in table.unused_folders() if "_retired" in folder
    ]
    assert spark.read.parquet(retired_dir).count() == 2
    table.commit({"a": None})
    assert read_stored_ids(lake) == [] and not Path(table.path("a")).exists()


@pytest.mark.parametrize("renames_done", range(4))
def test_commit_interrupted_between_renames_is_consistent_and_recoverable(
    spark, lake, monkeypatch, renames_done
):
    table = numbers(lake)
    key = expr("string(id % 2)")
    table.commit(table.stage_by(spark.range(4), key))
    staged = table.stage_by(spark.range(4, 8), key)
    original_move = FileStore.move
    moved_paths = []

    def move_until_interrupted(file_store, source, target):
        if "_commits" not in target:
            if len(moved_paths) == renames_done:
                raise KeyboardInterrupt
            moved_paths.append(target)
        original_move(file_store, source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileStore, "move", move_until_interrupted)
        table.commit(staged)
    for parity in (0, 1):
        if Path(table.path(str(parity))).exists():
            assert read_ids_by_path(spark, table, str(parity)) in (
                [parity, parity + 2],
                [parity + 4, parity + 6],
            )
    mtimes_before = get_file_mtimes(lake.root, "*")
    assert read_stored_ids(lake) == [4, 5, 6, 7]
    assert get_file_mtimes(lake.root, "*") == mtimes_before
    numbers(lake).finish_replacements()
    assert [read_ids_by_path(spark, table, key) for key in "01"] == [[4, 6], [5, 7]]


def test_new_partitions_and_appends_do_not_move_data_files(spark, lake, monkeypatch):
    original_move, moved_paths = FileStore.move, []
    monkeypatch.setattr(
        FileStore,
        "move",
        lambda *args: moved_paths.append(args[2]) or original_move(*args),
    )
    table = numbers(lake)
    key = expr("string(id % 3)")
    table.commit(table.stage_by(spark.range(2), key))
    table.commit(table.append_by(spark.range(2, 5), key))
    table.create(spark.range(5, 6), "3")
    assert [read_ids_by_path(spark, table, key) for key in "0123"] == [
        [0, 3],
        [1, 4],
        [2],
        [5],
    ]
    assert len(moved_paths) == 3 and all(
        target.endswith(".json") for target in moved_paths
    )


@pytest.mark.parametrize("keys", [None, ["0", "1"]])
def test_orphan_files_from_killed_append_are_not_read_or_duplicated(spark, lake, keys):
    table = numbers(lake)
    key = expr("string(id % 2)")
    append_df = spark.range(2, 4)
    table.create(spark.range(1), "0")
    table.append_by(append_df, key)
    # Simulate the output Spark leaves behind when a task finishes before its job is killed.
    append_df.write.parquet(
        f"{table.zone}/numbers/_temporary/0/task_202101010000_0001_m_000009/month=0"
    )
    assert read_stored_ids(lake) == [0]
    reopened_table = numbers(lake)
    reopened_table.commit(reopened_table.append_by(append_df, key, keys))
    assert read_stored_ids(lake) == [0, 2, 3]
    assert [read_ids_by_path(spark, table, key) for key in "01"] == [[0, 2], [3]]


def test_new_partition_is_written_directly_to_final_path(spark, lake):
    table = numbers(lake)
    assert table.stage(spark.range(2), "a").waiting is None
    table.create(spark.range(5, 6), "a")
    assert read_ids_by_path(spark, table, "a") == [5]


def test_append_requires_matching_schema(spark, lake):
    table = numbers(lake)
    table.create(spark.range(1), "a")
    table.commit(table.append_by(spark.range(3, 4), lit("a")))
    assert read_stored_ids(lake) == [0, 3]
    with pytest.raises(SchemaError):
        table.append_by(spark.range(1).toDF("other"), lit("a"))
    assert read_ids_by_path(spark, table, "a") == [0, 3]


def test_partition_key_accepts_arbitrary_strings(spark, lake):
    keys = ["", "2021-07", "a/b", "../up", "*", "x=1", "100%", "é 月", "007"]
    df = create_local_df(spark, enumerate(keys), "id long, key string")
    table = numbers(lake)
    table.commit(table.stage_by(df, col("key")))
    assert {key: read_stored_ids(lake, [key]) for key in keys} == {
        key: [i] for i, key in enumerate(keys)
    }
    assert [path.name for path in Path(lake.root).iterdir()] == [RAW]


def test_null_partition_key_is_rejected(spark, lake):
    with pytest.raises(SchemaError, match="null key"):
        numbers(lake).stage_by(spark.range(2), expr("if(id = 0, 'a', NULL)"))


def test_create_rejects_overwrite_and_detects_concurrent_writer(spark, lake):
    table, stale_table = numbers(lake), numbers(lake)
    table.create(spark.range(1), "a")
    with pytest.raises(OutputExistsError, match="numbers/month=a"):
        table.create(spark.range(2), "a")
    with pytest.raises(OutputExistsError, match="Another job"):
        stale_table.create(spark.range(3), "b")
    assert read_stored_ids(lake) == [0]


def test_output_file_count_is_configurable(spark, lake):
    table = numbers(lake)
    df = spark.range(100, numPartitions=4)
    table.create(df, "all", files=1)
    table.commit(table.stage_by(df, expr("string(id % 2)"), files=1))
    assert [len(table.read([key]).inputFiles()) for key in ("all", "0", "1")] == [
        1,
        1,
        1,
    ]


def test_mllib_vectors_round_trip(spark, lake):
    vectors_df = spark.range(2).select(
        array_to_vector(array(col("id") / 2)).alias("features")
    )
    numbers(lake).create(vectors_df, "a")
    assert_same_rows(numbers(lake).read().collect(), vectors_df.collect())


def test_scan_parquet_resolves_datasets_by_zone_and_name(spark, lake):
    numbers(lake).create(spark.range(2), "2021-07")
    numbers(lake).stage(spark.range(9), "2021-08")
    spark.range(3).write.parquet(f"{lake.root}/{RAW}/foreign.parquet")
    assert scan_parquet(spark, lake.root, RAW, "numbers/month=2021-07").count() == 2
    assert scan_parquet(spark, lake.root, RAW, "foreign.parquet").count() == 3
    for name in ("numbers/month=2021-08", "numbers/month=2021-09"):
        with pytest.raises(MissingDatasetError, match=name):
            scan_parquet(spark, lake.root, RAW, name)


def test_schema_drift_is_reported_and_widening_preserves_values(spark):
    drifted_df = spark.sql(
        "SELECT float(0.1) AS airport_fee, 7 AS trip_time, 1 AS new, NULL AS tolls"
    )
    target_schema = StructType.fromDDL(
        "trip_time long, tolls double, airport_fee double, tips double"
    )
    assert check_schema(drifted_df, target_schema) == SchemaDrift(
        absent=("tips",), extra=("new",), widened=("trip_time", "tolls", "airport_fee")
    )
    conformed_df = conform_to_schema(drifted_df, target_schema)
    assert conformed_df.schema.simpleString() == target_schema.simpleString()
    assert conformed_df.first() == (7, None, 0.10000000149011612, None)
    assert widen_types(drifted_df, target_schema).columns == drifted_df.columns


@pytest.mark.parametrize("column", ["1.5D AS trip_time", "'2' AS tips", "1L AS tips"])
def test_lossy_cast_is_rejected(spark, column):
    with pytest.raises(SchemaError, match=column.split()[-1]):
        conform_to_schema(spark.sql(f"SELECT {column}"), layout.LANDED_SCHEMA)


def test_read_source_trips_adds_missing_file_month_and_trip_id(spark, tmp_path):
    rows = [
        made_up.trip(),
        made_up.trip(),
        made_up.trip(pickup_datetime=datetime(2021, 5, 9)),
    ]
    source_table = made_up.make_arrow_table(rows, layout.LANDED_SCHEMA).drop_columns(
        ["trip_id", "file_month"]
    )
    path = f"{made_up.write_tables(tmp_path, {'bare': source_table})}/bare.parquet"
    first, duplicate, other = read_source_trips(spark, path, "2021-05").collect()
    assert (first.file_month, first.trip_id) == ("2021-05", duplicate.trip_id)
    assert other.trip_id != first.trip_id
    with pytest.raises(SchemaError, match="which month"):
        read_source_trips(spark, path)


def test_rows_differing_only_in_null_position_get_distinct_trip_ids(spark, tmp_path):
    zones = [(None, 7), (7, None)]
    rows = [
        made_up.trip(pickup_zone=pickup, dropoff_zone=dropoff)
        for pickup, dropoff in zones
    ]
    source_table = made_up.make_arrow_table(rows, layout.LANDED_SCHEMA).drop_columns(
        ["trip_id"]
    )
    path = f"{made_up.write_tables(tmp_path, {'bare': source_table})}/bare.parquet"
    assert read_source_trips(spark, path).select("trip_id").distinct().count() == 2
    assert "trip_id" not in read_source_trips(spark, path, number_rows=False).columns


def test_scratch_lakes_get_unique_roots_under_checkpoint_dir(spark):
    first = Lake.scratch(spark)
    second = Lake.scratch(spark)
    assert first.root.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert first.root != second.root


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(TipsmithError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_yields_successful_results_before_raising(spark):
    results = {}
    with pytest.raises(ZeroDivisionError):
        results.update(session.run_concurrently(spark, lambda n: 6 // n, [1, 0, 3]))
    assert results == {1: 6, 3: 2}
