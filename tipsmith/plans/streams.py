"""Streaming queries, each run until all available files of its input table are processed."""

from pyspark.sql import DataFrame, SparkSession

from tipsmith.jobs.reissues import describe_issues
from tipsmith.layout import MODEL_TAG, MONTH, PREDICTION, TIPS, TRIP_ID
from tipsmith.operators.reports import tips_by_day
from tipsmith.plans.inputs import read_models
from tipsmith.sources.inputs import table_path
from tipsmith.sources.lake import Lake
from tipsmith.streaming import ingest, monitors
from tipsmith.streaming.sink import Arrivals

FILES_PER_BATCH = 10_000


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming trips, append them to the raw zone exactly once, and return the table."""
    lake = Lake.scratch(spark)
    ingest.start_cleaning(lake, _files(data_dir, "trips")).awaitTermination()
    return lake.cleaned.read()


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming records, regardless of how late the duplicates arrive."""
    lake = Lake.scratch(spark)
    ingest.start_dropping_duplicates(lake, _files(data_dir, "trips")).awaitTermination()
    return lake.distinct.read()


def stream_score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming trips with the latest saved model."""
    lake = Lake.scratch(spark)
    models = read_models(spark, data_dir)
    ingest.start_scoring(lake, _files(data_dir, "trips"), models).awaitTermination()
    return lake.scores.read().select(TRIP_ID, MONTH, MODEL_TAG, TIPS, PREDICTION)


def stream_apply_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reissues, which may arrive out of order, and summarize each month's latest issue."""
    lake = Lake.scratch(spark)
    ingest.start_applying_reissues(
        lake, _files(data_dir, "reissued_trips")
    ).awaitTermination()
    return describe_issues(lake)


def stream_tips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean actual and predicted tips per dropoff day from a stream of scored trips."""
    lake = Lake.scratch(spark)
    monitors.start_tips_by_day(
        lake, _files(data_dir, "scored_trips")
    ).awaitTermination()
    report = monitors.tips_by_day_table(lake)
    return report.read() if report.datasets else tips_by_day(lake.scores.read())


def stream_hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and tips per pickup hour and zone, including late-arriving rows."""
    lake = Lake.scratch(spark)
    monitors.start_hourly_tips(lake, _files(data_dir, "trips")).awaitTermination()
    return monitors.hourly_tips_table(lake).read()


def stream_model_error_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model error metrics per dropoff date from a stream of scored trips."""
    lake = Lake.scratch(spark)
    monitors.start_model_error(
        lake, _files(data_dir, "scored_trips")
    ).awaitTermination()
    return monitors.model_error_table(lake).read()


def stream_refit_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the core tip model after each batch of cleaned trips and return its coefficients."""
    lake = Lake.scratch(spark)
    monitors.start_refitting(lake, _files(data_dir, "cleaned_trips")).awaitTermination()
    return lake.core_models.read()


def _files(data_dir: str, name: str) -> Arrivals:
    return Arrivals(table_path(data_dir, name), FILES_PER_BATCH)
