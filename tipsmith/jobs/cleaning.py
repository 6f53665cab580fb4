"""Clean trips from the landing zone into the raw zone, and validate them for training."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if

from tipsmith.errors import ReconciliationError
from tipsmith.functions.numbers import finite_sum
from tipsmith.layout import LANDED_SCHEMA, MONTH, TIPS
from tipsmith.operators.cleaning import STANDARD_RULES, CleaningRules, clean_trips
from tipsmith.operators.lookups import MAX_MONTHS, collect_at_most, distinct_keys
from tipsmith.operators.profiling import null_count_aggregates
from tipsmith.operators.validation import (
    bad_column_counts,
    filter_unusable_rows,
    filter_usable_rows,
)
from tipsmith.session import run_concurrently
from tipsmith.sources.conform import widen_types
from tipsmith.sources.lake import Lake
from tipsmith.sources.table import Dataset

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonthCleaningStats:
    """Input and output counts for one cleaned month. ``nulls`` are counted after null filling."""

    month: str
    landed_rows: int
    rows: int
    columns: int
    nulls: dict[str, int]


def clean_months(
    lake: Lake,
    months: Sequence[str] | None = None,
    rules: CleaningRules = STANDARD_RULES,
    resume: bool = False,
    files: int | None = None,
) -> list[MonthCleaningStats]:
    """Clean the given landed months (default: all) into ``raw/cleaned_trips``.

    Months run concurrently, and each is committed as soon as its row count reconciles with the
    landing zone. An already cleaned month raises an error, or is skipped with ``resume`` so that
    an interrupted backfill only reprocesses unfinished months.
    """
    landed, cleaned = lake.landed, lake.cleaned
    months = landed.keys() if months is None else sorted(set(months))
    landed.require_present(months)
    if resume:
        cleaned.finish_replacements()
        months = [month for month in months if month not in cleaned]
    cleaned.require_absent(months)

    def stage_month(month: str) -> Dataset:
        return stage_cleaned_month(lake, month, rules, files)

    stats = []
    for month, dataset in run_concurrently(lake.spark, stage_month, months):
        cleaned.commit({month: dataset})
        stats.append(MonthCleaningStats(month, **dataset.notes))
        log.info("Wrote %s: %s", cleaned.name(month), stats[-1])
    return sorted(stats, key=lambda month_stats: month_stats.month)


def stage_cleaned_month(
    lake: Lake,
    month: str,
    rules: CleaningRules = STANDARD_RULES,
    files: int | None = None,
) -> Dataset:
    """Write one cleaned month without committing it, collecting null counts during the write."""
    trips = widen_types(
        lake.landed.read([month]), LANDED_SCHEMA, lake.landed.name(month)
    )
    cleaned_df = clean_trips(trips, rules)
    null_counts = Observation()
    dataset = lake.cleaned.stage(
        cleaned_df.observe(null_counts, *null_count_aggregates(cleaned_df)),
        month,
        files,
    )

    n_landed = lake.landed.datasets[month].notes["rows"]
    n_cleaned = lake.cleaned.read_datasets([dataset]).count()
    if n_cleaned > n_landed or (n_cleaned < n_landed and not rules.drop_copies):
        lake.cleaned.withdraw([month])
        raise ReconciliationError(
            f"{month} has {n_landed} rows landed but {n_cleaned} cleaned."
        )
    return dataset.noting(
        landed_rows=n_landed,
        rows=n_cleaned,
        columns=len(cleaned_df.columns),
        nulls=null_counts.get,
    )


def write_cleaned(
    lake: Lake, cleaned_df: DataFrame, files: int | None = None
) -> list[str]:
    """Store already cleaned trips in a single partitioned write. Never overwrites a month."""
    months = distinct_keys(cleaned_df, MONTH) if lake.cleaned.datasets else None
    lake.cleaned.require_absent(months or [])
    staged = lake.cleaned.append_by(cleaned_df, col(MONTH), months, files=files)
    lake.cleaned.commit(staged)
    return sorted(staged)


def reconcile_zones(lake: Lake) -> DataFrame:
    """Return each landed month's row counts in both zones and its cleaned control totals."""
    landed_counts = lake.landed.read().groupBy(MONTH).agg(count("*").alias("n_landed"))
    cleaned_totals = (
        lake.cleaned.read()
        .groupBy(MONTH)
        .agg(
            count("*").alias("n_cleaned"),
            count_if(col("airport_fee") == 0).alias("n_zero_airport_fee"),
            count_if(col("pickup_weekend") == 1).alias("n_pickup_weekend"),
            finite_sum(TIPS).alias("tips_total"),
        )
    )
    return landed_counts.join(cleaned_totals, MONTH, "left").fillna(0)


def quarantine_invalid_trips(
    lake: Lake, trips: DataFrame
) -> dict[tuple[str, str], int]:
    """Split cleaned trips into ``raw/usable_trips`` and ``raw/quarantine``.

    Returns quarantined row counts per month and invalid column. A rerun overwrites its months.
    """
    outputs = {
        lake.usable: filter_usable_rows(trips),
        lake.quarantine: filter_unusable_rows(trips),
    }
    staged = dict(
        run_concurrently(
            lake.spark, lambda t: t.stage_by(outputs[t], col(MONTH)), outputs
        )
    )
    months = {month for datasets in staged.values() for month in datasets}
    for table in outputs:
        table.commit({month: staged[table].get(month) for month in months})

    counts_df = bad_column_counts(lake.quarantine.read(staged[lake.quarantine]), MONTH)
    count_rows = collect_at_most(
        counts_df, MAX_MONTHS * len(trips.columns), "months and columns"
    )
    counts = {(month, name): n_rows for month, name, n_rows in sorted(count_rows)}
    log.info("Quarantined rows per month and faulty column: %s", counts)
    return counts
