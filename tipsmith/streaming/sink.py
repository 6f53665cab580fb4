"""Exactly-once streaming writes to a table.

Each micro-batch's rows and batch ID are written in the same commit. Spark replays the last batch
after a restart, and skipping batch IDs that are already committed makes the replay idempotent.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tipsmith.errors import TipsmithError
from tipsmith.operators.lookups import distinct_keys, join_null_safe
from tipsmith.sources.inputs import read_parquet_stream
from tipsmith.sources.lake import Lake
from tipsmith.sources.table import Dataset, Table

Changes = Mapping[str, Dataset | None]


@dataclass(frozen=True)
class Arrivals:
    """Input path, batch size and trigger settings for a streaming file source.

    Without a trigger ``interval``, such as ``"5 minutes"``, the query stops after processing all
    available files.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, lake: Lake, schema: StructType) -> DataFrame:
        return read_parquet_stream(lake.spark, self.path, schema, self.files_per_batch)


def start_stream(
    name: str,
    lake: Lake,
    source: Arrivals,
    stream_df: DataFrame,
    table: Table,
    stage_batch: Callable[[DataFrame], Changes],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that commits the changes returned by ``stage_batch`` for each micro-batch.

    Progress is checkpointed in ``_checkpoints/<name>``.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_commit = table.notes.get(name, {"stream": query_id, "batch": -1})
        if last_commit["stream"] != query_id:
            raise TipsmithError(
                f"The checkpoint of {name} is not the one that filled its table."
            )
        with nullcontext() if output_mode == "append" else _materialize_batch(batch):
            if batch_id > last_commit["batch"]:
                table.commit(
                    stage_batch(batch),
                    **{name: {"stream": query_id, "batch": batch_id}},
                )

    table.finish_replacements()
    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{lake.root}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def stage_increments(
    table: Table, totals_df: DataFrame, merge_keys: Sequence[str], dataset_key: Column
) -> Changes:
    """Stage the affected datasets, adding ``totals_df`` to existing totals by ``merge_keys``."""
    if table.datasets:
        existing_df = table.read(
            key for key in distinct_keys(totals_df, dataset_key) if key in table
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in totals_df.columns
            if name not in merge_keys
        )
        totals_df = (
            existing_df.unionByName(totals_df).groupBy(*merge_keys).agg(*sum_exprs)
        )
    return table.stage_by(totals_df, dataset_key, shuffled=True)


def stage_upserts(
    table: Table, df: DataFrame, merge_keys: Sequence[str], dataset_key: Column
) -> Changes:
    """Stage the affected datasets, upserting the rows of ``df`` on ``merge_keys``."""
    if table.datasets:
        existing_df = table.read(
            key for key in distinct_keys(df, dataset_key) if key in table
        )
        df = join_null_safe(existing_df, df, merge_keys, "left_anti").unionByName(df)
    return table.stage_by(df, dataset_key, shuffled=True)


@contextmanager
def _materialize_batch(batch: DataFrame) -> Iterator[None]:
    """Cache and fully evaluate a micro-batch once, then unpersist it on exit.

    A streaming aggregation only updates all of its state when the whole batch is evaluated.
    """
    try:
        batch.persist().count()
        yield
    finally:
        batch.unpersist()
