"""Write reports on a model's test results, and run the pipeline from landing to reports."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tipsmith.jobs.cleaning import clean_months
from tipsmith.jobs.training import TrainingReport, TrainingSettings, train_from_raw
from tipsmith.layout import TRIP_ID
from tipsmith.operators.cleaning import STANDARD_RULES, CleaningRules
from tipsmith.operators.report_set import ReportSet
from tipsmith.operators.sampling import sample_rows
from tipsmith.session import run_concurrently
from tipsmith.sources.lake import TRUSTED, Lake
from tipsmith.sources.table import Table

log = logging.getLogger(__name__)

REPORTS: dict[str, Callable[[ReportSet], DataFrame]] = {
    "tips_by_day": ReportSet.tips_by_day,
    "residual_histogram": ReportSet.residual_histogram,
    "residual_density": ReportSet.residual_density,
    "tip_ratio_by_day": ReportSet.tip_ratio_by_day,
    "actual_vs_predicted": ReportSet.actual_vs_predicted,
}


def read_report(lake: Lake, name: str, tag: str) -> DataFrame:
    """Read one of the ``REPORTS`` for a model tag, sorted by its first column."""
    report = _get_report_table(lake, name).read([tag])
    return report.orderBy(report.columns[0])


def write_reports(lake: Lake, tag: str, sample_share: float | None = None) -> list[str]:
    """Write a tag's missing reports from its stored test results, and return their names.

    The reports share two scans of the test results. With ``sample_share``, every report except
    ``tips_by_day`` uses a deterministic sample of the trips, which requires a third scan.
    """
    scored_df = lake.test_results.read([tag])
    full_reports = sampled_reports = ReportSet(scored_df)
    if sample_share is not None:
        sampled_reports = ReportSet(sample_rows(scored_df, sample_share, key=TRIP_ID))
    tables = {name: _get_report_table(lake, name) for name in REPORTS}

    def write_report(name: str) -> str:
        report = REPORTS[name](
            full_reports if name == "tips_by_day" else sampled_reports
        )
        return tables[name].create(report.coalesce(1), tag)

    missing_reports = [name for name, table in tables.items() if tag not in table]
    for name, path in run_concurrently(lake.spark, write_report, missing_reports):
        log.info("Wrote the report %s to %s.", name, path)
    return missing_reports


def run_landing_to_reports(
    lake: Lake,
    months: Sequence[str] | None = None,
    rules: CleaningRules = STANDARD_RULES,
    settings: TrainingSettings = TrainingSettings(),
    tag: str | None = None,
) -> TrainingReport:
    """Clean the landed months (all by default), train and test one model, and write its reports.

    Committed outputs are reused, so an interrupted run resumes where it stopped. Pass a new ``tag``
    to retrain when no later month has landed, for example after a reissue.
    """
    clean_months(lake, months, rules, resume=True)
    report = train_from_raw(lake, months, settings, tag, resume=True)
    write_reports(lake, report.tag)
    return report


def _get_report_table(lake: Lake, name: str) -> Table:
    return lake.table(TRUSTED, f"report_{name}")
