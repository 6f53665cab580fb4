"""Compact the small files that streaming appends leave in monthly partitions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from tipsmith.errors import ReconciliationError
from tipsmith.layout import MONTH
from tipsmith.operators.profiling import content_digests
from tipsmith.session import run_concurrently
from tipsmith.sources.lake import Lake
from tipsmith.sources.table import Dataset, Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class MonthCompactionStats:
    """A month's data file counts before and after compaction, and its total size afterwards."""

    month: str
    n_files_before: int
    n_files_after: int
    n_bytes: int


def compact_months(
    lake: Lake,
    months: Sequence[str] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    table: Table | None = None,
) -> list[MonthCompactionStats]:
    """Compact the given months (default: all) whose files average under half the target size.

    ``table`` is any month-partitioned table in the lake, and defaults to the cleaned trips.
    A month is replaced only after its new files are verified to hold the same rows as the old ones,
    which move to ``_retired``. Each month is committed separately, so an interruption neither loses
    nor duplicates rows, and a rerun is a no-op. No stream may write to the table during compaction.
    """
    table = lake.cleaned if table is None else table
    months = table.keys() if months is None else sorted(set(months))
    table.require_present(months)
    table.withdraw(months)
    sizes_before = {month: table.file_sizes(table.datasets[month]) for month in months}
    months_to_compact = [
        month
        for month in months
        if _needs_compaction(sizes_before[month], target_bytes)
    ]

    def stage_month(month: str) -> Dataset:
        return _stage_compacted(table, month, sizes_before[month], target_bytes)

    for month, dataset in run_concurrently(lake.spark, stage_month, months_to_compact):
        table.commit({month: dataset})
        log.info(
            "Compacted the %d files of %s.", len(sizes_before[month]), table.name(month)
        )
    sizes_after = (table.file_sizes(table.datasets[month]) for month in months)
    return [
        MonthCompactionStats(m, len(sizes_before[m]), len(sizes), sum(sizes))
        for m, sizes in zip(months, sizes_after)
    ]


def _needs_compaction(file_sizes: list[int], target_bytes: int) -> bool:
    return len(file_sizes) > 1 + 2 * sum(file_sizes) / target_bytes


def _stage_compacted(
    table: Table, month: str, file_sizes: list[int], target_bytes: int
) -> Dataset:
    month_df = table.read([month])
    # Tiny files are mostly overhead, so the first pass can overestimate the output file count.
    while _needs_compaction(file_sizes, target_bytes):
        staged = table.stage(
            month_df, month, files=max(1, sum(file_sizes) // target_bytes)
        )
        file_sizes = table.file_sizes(staged)
    if content_digests(table.read_from_footers([staged]), MONTH) != content_digests(
        month_df, MONTH
    ):
        raise ReconciliationError(
            f"The compacted files of {month} do not hold its rows."
        )
    return replace(table.datasets[month], writes=staged.writes, waiting=staged.waiting)
