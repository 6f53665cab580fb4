"""Append-only history of every issue (published version) of each month's trips, cleaned.

    raw/issue_history/<write>/month=2022-03/issue=2022-04-11T09-30-00/part-*.parquet
    raw/issue_history/<write>/_SUCCESS

Each write gets its own directory, and is committed once Spark adds its success marker. There is no
other metadata, so nothing is moved, rewritten or deleted, and any number of jobs may write
concurrently. To reproduce a past training run's input, read the history as of that run's time.
"""

import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    translate,
)
from pyspark.sql.types import StructType

from tipsmith.errors import SchemaError
from tipsmith.functions.numbers import finite_sum
from tipsmith.layout import (
    CLEANED_SCHEMA,
    ISSUED_AT,
    MONTH,
    REISSUED_SCHEMA,
    TIPS,
    TRIP_ID,
)
from tipsmith.operators.cleaning import REQUIRED_COLUMNS, clean_trips
from tipsmith.operators.lookups import collect_at_most, join_null_safe
from tipsmith.sources import partitions
from tipsmith.sources.conform import conform_to_schema, require_columns
from tipsmith.sources.files import FileStore
from tipsmith.sources.inputs import create_local_df
from tipsmith.sources.lake import RAW, Lake

log = logging.getLogger(__name__)

ISSUES_PER_WRITE = 12
MAX_ISSUES = 100_000
ISSUE_KEY_SCHEMA = f"{MONTH} string, {ISSUED_AT} timestamp_ntz"
FIRST_ISSUE = "first"
SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class Issue:
    """One published version of a month. The first delivery has no ``issued_at`` and sorts first."""

    month: str
    issued_at: datetime | None
    path: str = field(default="", compare=False)


def publish_issues(lake: Lake, delivery_df: DataFrame) -> list[Issue]:
    """Clean and store the delivery's issues that are not stored yet, and return them.

    Rows without ``issued_at`` are first deliveries. Unknown columns pass through. Issues are
    written in batches, so an interruption loses only the current batch and a rerun writes the rest.
    """
    require_columns(delivery_df, [MONTH, *REQUIRED_COLUMNS], "The delivery")
    trips = conform_to_schema(
        delivery_df, REISSUED_SCHEMA, "The delivery", keep_extra=True
    )
    issue_keys = collect_at_most(
        trips.select(MONTH, ISSUED_AT).distinct(), MAX_ISSUES, "issues"
    )
    if any(month is None for month, _ in issue_keys):
        raise SchemaError(f"Some rows of the delivery have a null {MONTH}.")
    new_issues = _sort_issues(
        {Issue(*row) for row in issue_keys} - set(stored_issues(lake))
    )
    for batch in batched(new_issues, ISSUES_PER_WRITE):
        _write(lake, trips, batch)
        log.info("Published %s.", batch)
    return new_issues


def stored_issues(lake: Lake) -> list[Issue]:
    """List committed issues by month and time, deduplicating any written more than once."""
    file_store = FileStore(lake.spark, lake.root)
    issues = {}
    for marker in file_store.matching(f"{_get_history_root(lake)}/*/_SUCCESS"):
        for path in file_store.matching(
            marker.removesuffix("_SUCCESS") + "month=*/issue=*"
        ):
            month, issue_label = map(partitions.key_of, path.split("/")[-2:])
            issues.setdefault(Issue(month, _parse_issue_label(issue_label), path))
    return _sort_issues(issues)


def get_current_issues(issues: Iterable[Issue], as_of: datetime | None) -> list[Issue]:
    """Return each month's latest issue at or before ``as_of``, or its first delivery for None."""
    visible_issues = (
        issue
        for issue in _sort_issues(issues)
        if _issue_time_sort_key(issue.issued_at) <= _issue_time_sort_key(as_of)
    )
    return list({issue.month: issue for issue in visible_issues}.values())


def read_as_of(
    lake: Lake,
    as_of: datetime | None = datetime.max,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Read a point-in-time snapshot of the cleaned trips (default: latest).

    Only the issues in that snapshot are scanned.
    """
    issues = (
        issue
        for issue in stored_issues(lake)
        if months is None or issue.month in months
    )
    return _read_issues(lake, get_current_issues(issues, as_of)).drop(ISSUED_AT)


def describe_history(lake: Lake) -> DataFrame:
    """Return control totals for each month in the snapshot at each issue time.

    Each issue is read and aggregated once, however many snapshots include it.
    """
    issues = stored_issues(lake)
    issue_times = {issue.issued_at for issue in issues}
    snapshot_rows = (
        (as_of, issue.month, issue.issued_at)
        for as_of in issue_times
        for issue in get_current_issues(issues, as_of)
    )
    snapshots = create_local_df(
        lake.spark, snapshot_rows, f"as_of timestamp_ntz, {ISSUE_KEY_SCHEMA}"
    )
    totals = (
        _read_issues(lake, issues)
        .groupBy(MONTH, ISSUED_AT)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(TRIP_ID).alias("n_trip_ids"),
            finite_sum(TIPS).alias("tips_total"),
        )
    )
    return join_null_safe(snapshots, totals, [MONTH, ISSUED_AT])


def _write(lake: Lake, trips: DataFrame, issues: Sequence[Issue]) -> None:
    keys_df = create_local_df(
        lake.spark,
        ((issue.month, issue.issued_at) for issue in issues),
        ISSUE_KEY_SCHEMA,
    )
    months_df = trips.filter(col(MONTH).isin([issue.month for issue in issues]))
    cleaned_df = clean_trips(
        join_null_safe(months_df, broadcast(keys_df), keys_df.columns, "left_semi")
    )
    issue_label = translate(col(ISSUED_AT).cast("string"), " :", "T-")
    partition_cols = {
        "month": partitions.partition_label_column(col(MONTH)),
        "issue": coalesce(issue_label, lit(FIRST_ISSUE)),
    }
    if conflicting_cols := partition_cols.keys() & cleaned_df.columns:
        raise SchemaError(
            f"The columns {sorted(conflicting_cols)} would be lost to the folder names."
        )
    writer = (
        cleaned_df.withColumns(partition_cols)
        .write.partitionBy(*partition_cols)
        .option(SUCCESS_MARKER_CONF, True)
    )
    writer.parquet(f"{_get_history_root(lake)}/{uuid.uuid4().hex}")


def _read_issues(lake: Lake, issues: Sequence[Issue]) -> DataFrame:
    if not issues:
        return create_local_df(
            lake.spark, [], StructType([*CLEANED_SCHEMA, REISSUED_SCHEMA[ISSUED_AT]])
        )
    return lake.spark.read.parquet(*(issue.path for issue in issues), mergeSchema=True)


def _get_history_root(lake: Lake) -> str:
    return f"{lake.root}/{RAW}/issue_history"


def _parse_issue_label(label: str) -> datetime | None:
    if label == FIRST_ISSUE:
        return None
    date, _, time = label.partition("T")
    return datetime.fromisoformat(f"{date} {time.replace('-', ':')}")


def _issue_time_sort_key(issued_at: datetime | None) -> tuple[bool, datetime]:
    return issued_at is not None, issued_at or datetime.min


def _sort_issues(issues: Iterable[Issue]) -> list[Issue]:
    return sorted(
        issues, key=lambda issue: (issue.month, _issue_time_sort_key(issue.issued_at))
    )
