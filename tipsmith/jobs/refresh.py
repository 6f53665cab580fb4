"""Incrementally reprocess republished months through cleaning, scoring and reporting.

The scores and the report record the input versions they were built from. Each step recomputes
only stale outputs, so an interrupted run can safely be rerun.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, lit, sqrt

from tipsmith.functions.numbers import finite_or_null, finite_sum
from tipsmith.jobs.reissues import apply_reissues
from tipsmith.jobs.scoring import tagged_scores
from tipsmith.layout import ISSUED_AT, MONTH, PREDICTION, TIPS, TRIP_ID
from tipsmith.models.saved import SavedModels
from tipsmith.operators.reports import tips_by_day
from tipsmith.sources.lake import RAW, TRUSTED, Lake
from tipsmith.sources.table import Table

log = logging.getLogger(__name__)

ALL_MONTHS = "all"


def refresh_after_reissue(
    lake: Lake, reissued_df: DataFrame, saved_models: SavedModels
) -> list[str]:
    """Clean the newer issues, then run ``refresh_scores``. Returns the months that were scored."""
    apply_reissues(lake, reissued_df)
    return refresh_scores(lake, saved_models)


def refresh_scores(lake: Lake, saved_models: SavedModels) -> list[str]:
    """Score the cleaned months that changed or that the latest model has not scored.

    Returns those months. The tips-by-day report is rebuilt from the stored scores of all months.
    """
    tag, model = saved_models.load_latest()
    scores = lake.scores
    report = scored_tips_by_day(lake)
    for table in (scores, report):
        table.finish_replacements()
    source_versions = {
        month: [tag, dataset.version]
        for month, dataset in lake.cleaned.datasets.items()
    }
    stale_months = [
        month
        for month, version in source_versions.items()
        if _get_source_version(scores, month) != version
    ]
    if stale_months:
        staged = scores.stage_by(
            tagged_scores(model, tag, lake.cleaned.read(stale_months)), col(MONTH)
        )
        scores.commit(
            {
                month: dataset.noting(source=source_versions[month])
                for month, dataset in staged.items()
            }
        )
    log.info("Scored the months %s with the model %s.", stale_months, tag)

    score_versions = {
        month: dataset.version for month, dataset in scores.datasets.items()
    }
    if _get_source_version(report, ALL_MONTHS) != score_versions:
        staged_report = report.stage(tips_by_day(scores.read()).coalesce(1), ALL_MONTHS)
        report.commit({ALL_MONTHS: staged_report.noting(source=score_versions)})
    return stale_months


def scored_tips_by_day(lake: Lake) -> Table:
    """Return the report table that ``refresh_scores`` maintains under the key ``all``."""
    return lake.table(TRUSTED, "scored_tips_by_day")


def describe_published(lake: Lake) -> DataFrame:
    """Return control totals per lake zone and month, reading the Parquet paths directly."""

    def describe_zone(zone: str, table: Table) -> DataFrame:
        paths = list(map(table.path, table.keys()))
        df = (
            lake.spark.read.parquet(*paths, mergeSchema=True) if paths else table.read()
        )
        issued_at = col(ISSUED_AT) if ISSUED_AT in df.columns else lit(None)
        residual = finite_or_null(TIPS) - (
            finite_or_null(PREDICTION) if zone == TRUSTED else lit(None)
        )
        return df.groupBy(
            lit(zone).alias("zone"),
            MONTH,
            issued_at.cast("timestamp_ntz").alias(ISSUED_AT),
        ).agg(
            count("*").alias("n_rows"),
            count_distinct(TRIP_ID).alias("n_trip_ids"),
            finite_sum(TIPS).alias("tips_total"),
            count(residual).alias("n_scored"),
            sqrt(avg(residual * residual)).alias("rmse"),
        )

    return describe_zone(RAW, lake.cleaned).union(describe_zone(TRUSTED, lake.scores))


def _get_source_version(table: Table, key: str) -> object:
    return table.datasets[key].notes.get("source") if key in table else None
