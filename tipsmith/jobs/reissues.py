"""Update the raw zone when the source republishes months or individual trips."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tipsmith.functions.numbers import finite_sum
from tipsmith.functions.sql_text import quoted
from tipsmith.layout import ISSUED_AT, MONTH, REISSUED_SCHEMA, TIPS, TRIP_ID
from tipsmith.operators.changes import (
    get_latest_records,
    get_latest_issue_times,
    filter_by_issues,
)
from tipsmith.operators.cleaning import REQUIRED_COLUMNS, clean_trips
from tipsmith.operators.lookups import distinct_keys
from tipsmith.sources.conform import conform_to_schema, require_columns
from tipsmith.sources.lake import Lake
from tipsmith.sources.table import Dataset, Table

log = logging.getLogger(__name__)


def apply_reissues(lake: Lake, reissued_df: DataFrame) -> list[str]:
    """Overwrite each cleaned month with its latest issue, if newer, and return the updated months.

    Other months are neither read nor written, and all replacements are committed atomically.
    Applying issues is therefore idempotent and order-independent. Extra columns are preserved.
    """
    require_columns(reissued_df, [MONTH, ISSUED_AT, *REQUIRED_COLUMNS], "The reissue")
    staged = stage_issues(
        lake.cleaned,
        conform_to_schema(reissued_df, REISSUED_SCHEMA, "The reissue", keep_extra=True),
    )
    if staged:
        lake.cleaned.commit(staged)
    log.info("Replaced the months %s.", sorted(staged))
    return sorted(staged)


def stage_issues(
    table: Table, reissued_df: DataFrame, in_pieces: bool = False
) -> dict[str, Dataset]:
    """Clean and stage the issues that supersede the stored ones.

    With ``in_pieces``, an issue may arrive in several batches, so rows with the same ``issued_at``
    as the stored issue are appended instead of being skipped as duplicates.
    """
    table.finish_replacements()
    stored_issues = {
        month: datetime.fromisoformat(dataset.notes[ISSUED_AT])
        for month, dataset in table.datasets.items()
        if ISSUED_AT in dataset.notes
    }
    pending_issues = {
        month: issued_at
        for month, issued_at in get_latest_issue_times(reissued_df).items()
        if month not in stored_issues
        or issued_at > stored_issues[month]
        or (in_pieces and issued_at == stored_issues[month])
    }
    to_replace = {
        m: ts
        for m, ts in pending_issues.items()
        if m in table and ts != stored_issues.get(m)
    }
    to_append = {m: ts for m, ts in pending_issues.items() if m not in to_replace}
    staged, partition_key = {}, col(MONTH)
    if to_append:
        staged |= table.append_by(
            clean_trips(filter_by_issues(reissued_df, to_append)),
            partition_key,
            to_append,
        )
    if to_replace:
        staged |= table.stage_by(
            clean_trips(filter_by_issues(reissued_df, to_replace)), partition_key
        )
    return {
        month: dataset.noting(issued_at=pending_issues[month].isoformat())
        for month, dataset in staged.items()
    }


def read_cleaned_with_issued_at(lake: Lake) -> DataFrame:
    """Read the cleaned trips with ``issued_at`` as the last column, null if never reissued."""
    trips = lake.cleaned.read()
    issued_at = trips[ISSUED_AT] if ISSUED_AT in trips.columns else lit(None)
    other_columns = [quoted(name) for name in trips.columns if name != ISSUED_AT]
    return trips.select(
        *other_columns, issued_at.cast("timestamp_ntz").alias(ISSUED_AT)
    )


def describe_issues(lake: Lake) -> DataFrame:
    """Return the issue timestamp and control totals for each cleaned month."""
    return (
        read_cleaned_with_issued_at(lake)
        .groupBy(MONTH, ISSUED_AT)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(TRIP_ID).alias("n_trip_ids"),
            count_if(col("airport_fee") == 0).alias("n_zero_airport_fee"),
            finite_sum(TIPS).alias("tips_total"),
        )
    )


def upsert_current(lake: Lake, records: DataFrame) -> list[str]:
    """Upsert records into ``raw/current_trips``, which has one row per trip.

    Rewrites and returns only the months that receive records or contain an earlier version of an
    incoming trip. Readers see the previous snapshot until the atomic commit. Records must carry
    the source's trip IDs. Extra columns are preserved.
    """
    require_columns(records, [TRIP_ID, MONTH], "The records")
    table = lake.current
    incoming_df = conform_to_schema(
        records, REISSUED_SCHEMA, "The records", keep_extra=True
    )
    affected_months = []
    if table.datasets:
        # The join key is unique on both sides, so heavily duplicated IDs cannot skew this join.
        incoming_ids = incoming_df.select(TRIP_ID).distinct()
        matched_months_df = (
            table.read().join(incoming_ids, TRIP_ID, "left_semi").select(MONTH)
        )
        months = distinct_keys(
            matched_months_df.union(incoming_df.select(MONTH)), MONTH
        )
        affected_months = [month for month in months if month in table]
    latest_df = get_latest_records(
        incoming_df.unionByName(table.read(affected_months), allowMissingColumns=True)
    )
    changes = {
        **dict.fromkeys(affected_months),
        **table.stage_by(latest_df, col(MONTH)),
    }
    table.commit(changes)
    log.info("Merged records into the months %s.", sorted(changes))
    return sorted(changes)
