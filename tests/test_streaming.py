"""Check that every stream matches its batch result regardless of batching, failures and replays."""

import shutil
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import assert_matches_sql, get_file_mtimes
from tipsmith.jobs.reissues import describe_issues
from tipsmith.layout import CORE_FEATURES
from tipsmith.operators.lookups import prune_files_by_keys
from tipsmith.plans import cleaning_sql, landing_sql, reports_sql, streams_sql
from tipsmith.plans.inputs import read_models
from tipsmith.sources.lake import Lake
from tipsmith.sources.table import Table
from tipsmith.streaming import ingest, monitors
from tipsmith.streaming.sink import Arrivals

SCORE_COLUMNS = ("trip_id", "file_month", "model_tag", "tips", "prediction")

# Stream name -> (input table, start function, result reader, reference SQL).
STREAMS = {
    "cleaning": (
        "trips",
        ingest.start_cleaning,
        lambda lake: lake.cleaned.read(),
        cleaning_sql.CLEANED_TRIPS,
    ),
    "distinct": (
        "trips",
        ingest.start_dropping_duplicates,
        lambda lake: lake.distinct.read(),
        landing_sql.DISTINCT_TRIPS,
    ),
    "reissues": (
        "reissued_trips",
        ingest.start_applying_reissues,
        describe_issues,
        streams_sql.LATEST_ISSUE_TOTALS,
    ),
    "tips by day": (
        "scored_trips",
        monitors.start_tips_by_day,
        lambda lake: monitors.tips_by_day_table(lake).read(),
        reports_sql.TIPS_BY_DAY,
    ),
    "hourly tips": (
        "trips",
        monitors.start_hourly_tips,
        lambda lake: monitors.hourly_tips_table(lake).read(),
        streams_sql.HOURLY_TIPS,
    ),
    "model error": (
        "scored_trips",
        monitors.start_model_error,
        lambda lake: monitors.model_error_table(lake).read(),
        streams_sql.ERRORS_BY_DATE,
    ),
}


@dataclass
class StreamHarness:
    """Writes files to a source directory and runs a stream over them as a new process would."""

    lake: Lake
    folder: object
    monkeypatch: pytest.MonkeyPatch

    def __post_init__(self):
        self.folder.mkdir()
        self.numbers = count()

    def deliver(self, table):
        pq.write_table(table, self.folder / f"{next(self.numbers)}.parquet")

    def reopened(self):
        return Lake(self.lake.spark, self.lake.root)

    def run(self, start_stream):
        start_stream(
            self.reopened(), Arrivals(str(self.folder), files_per_batch=1)
        ).awaitTermination()

    def run_and_stop(self, start_stream, after_commit):
        original_commit = Table.commit

        def failing_commit(*args, **kwargs):
            if after_commit:
                original_commit(*args, **kwargs)
            raise OSError("stopped")

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(Table, "commit", failing_commit)
            self.run(start_stream)

    def run_with_mishaps(self, start_stream, table):
        """Stream the table in random batches (one empty), failing once before and once after a commit."""
        batch_indices = np.array_split(
            np.random.default_rng(0).permutation(len(table)), 3
        )
        self.deliver(table.take(batch_indices[0]))
        self.run(start_stream)
        self.deliver(table.take(batch_indices[1]))
        self.run_and_stop(start_stream, after_commit=False)
        self.run_and_stop(start_stream, after_commit=True)
        self.deliver(table.slice(0, 0))
        self.deliver(table.take(batch_indices[2]))
        self.run(start_stream)
        return self.reopened()


@pytest.fixture
def feed(lake, tmp_path, monkeypatch):
    return StreamHarness(lake, tmp_path / "arrivals", monkeypatch)


def read_parquet_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_matches_batch_result_after_failures_and_replays(feed, odd_dir, stream):
    table_name, start_stream, read_result, reference_sql = STREAMS[stream]
    lake = feed.run_with_mishaps(start_stream, read_parquet_table(odd_dir, table_name))
    assert_matches_sql(read_result(lake), odd_dir, reference_sql)


def test_scoring_writes_each_row_exactly_once(spark, feed, odd_dir):
    def start_stream(lake, source):
        return ingest.start_scoring(lake, source, read_models(spark, odd_dir))

    lake = feed.run_with_mishaps(start_stream, read_parquet_table(odd_dir, "trips"))
    assert_matches_sql(
        lake.scores.read().select(*SCORE_COLUMNS),
        odd_dir,
        streams_sql.LANDED_TRIP_SCORES,
    )


def corrupt_column(path, column_name):
    """Corrupt one column of a Parquet test file so that reading that column fails."""
    row_group = pq.read_metadata(path).row_group(0)
    chunk = row_group.column(pq.read_schema(path).get_field_index(column_name))
    with open(path, "r+b") as file:
        file.seek(chunk.dictionary_page_offset or chunk.data_page_offset)
        file.write(bytes(chunk.total_compressed_size))
    path.with_name(f".{path.name}.crc").unlink()


def test_deduplication_reads_full_rows_only_from_files_with_matching_ids(
    feed, data_dir
):
    trips = read_parquet_table(data_dir, "trips").slice(0, 60)
    trips = trips.set_column(0, "trip_id", pa.array(range(60), pa.int64()))
    first, second, third = (trips.take(np.arange(offset, 60, 3)) for offset in range(3))
    feed.deliver(first)
    feed.run(ingest.start_dropping_duplicates)
    for path in get_file_mtimes(f"{feed.lake.root}/raw", "part-*.parquet"):
        corrupt_column(path, "tips")

    feed.deliver(second)
    feed.deliver(pa.concat_tables([third, second.slice(5, 3)]))
    feed.run(ingest.start_dropping_duplicates)
    ids = feed.reopened().distinct.read().select("trip_id").collect()
    assert sorted(ids) == list(zip(range(60)))


@pytest.mark.parametrize(
    "keys, expected",
    [([1], {1, 7}), ([None, 3, 3], {None, 2, 3, 9}), ([5], set()), ([], set())],
)
def test_file_pruning_keeps_exactly_the_files_with_matching_keys(
    spark, tmp_path, keys, expected
):
    for file_index, ids in enumerate([[1, 7], [2, None], [3, 9]]):
        pq.write_table(pa.table({"id": ids}), tmp_path / f"{file_index}.parquet")
    keys_df = spark.createDataFrame(pa.table({"id": pa.array(keys, pa.int64())}))
    pruned_df = prune_files_by_keys(spark.read.parquet(str(tmp_path)), keys_df)
    assert {row.id for row in pruned_df.collect()} == expected


def test_hourly_tips_stream_has_no_stateful_operators(feed, odd_dir):
    feed.deliver(read_parquet_table(odd_dir, "trips"))
    query = monitors.start_hourly_tips(feed.lake, Arrivals(str(feed.folder)))
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]


def test_refitting_counts_each_batch_exactly_once(feed, odd_dir):
    lake = feed.run_with_mishaps(
        monitors.start_refitting, read_parquet_table(odd_dir, "cleaned_trips")
    )
    finite_rows = brute_force.filter_finite_rows(
        brute_force.read(odd_dir), [*CORE_FEATURES, "tips"]
    )
    _, coefficients, row_counts = zip(*lake.core_models.read().collect())
    assert coefficients == pytest.approx(
        brute_force.fit_least_squares(finite_rows, CORE_FEATURES)
    )
    assert set(row_counts) == {len(finite_rows)}


@pytest.mark.parametrize("order", ["ascending", "descending"])
def test_only_latest_issue_is_kept_regardless_of_arrival_order(feed, odd_dir, order):
    table = read_parquet_table(odd_dir, "reissued_trips").sort_by(
        [("issued_at", order)]
    )
    for batch_indices in np.array_split(np.arange(len(table)), 4):
        feed.deliver(table.take(batch_indices))
    feed.run(ingest.start_applying_reissues)
    assert_matches_sql(
        describe_issues(feed.reopened()), odd_dir, streams_sql.LATEST_ISSUE_TOTALS
    )


def test_lost_checkpoint_raises_instead_of_duplicating_rows(feed, odd_dir):
    feed.deliver(read_parquet_table(odd_dir, "trips"))
    feed.run(ingest.start_cleaning)
    shutil.move(f"{feed.lake.root}/_checkpoints", f"{feed.lake.root}/_elsewhere")
    with pytest.raises(
        StreamingQueryException, match="not the one that filled its table"
    ):
        feed.run(ingest.start_cleaning)
    assert_matches_sql(
        feed.reopened().cleaned.read(), odd_dir, cleaning_sql.CLEANED_TRIPS
    )
