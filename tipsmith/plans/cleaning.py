"""Queries that load and update the raw zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tipsmith.functions.numbers import finite_or_null
from tipsmith.jobs import cleaning as job
from tipsmith.jobs import issue_history, refresh, reissues
from tipsmith.layout import (
    ISSUED_AT,
    LANDED_SCHEMA,
    MONTH,
    REISSUED_SCHEMA,
    TIPS,
    TRIP_ID,
)
from tipsmith.operators import changes, cleaning
from tipsmith.operators.validation import BAD_COLUMNS
from tipsmith.plans.inputs import create_landed_lake, read_models
from tipsmith.sources.conform import conform_to_schema, widen_types
from tipsmith.sources.inputs import read_table
from tipsmith.sources.lake import Lake


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the trips, clean each month into the raw zone, and read the cleaned trips back."""
    lake = create_landed_lake(spark, data_dir)
    job.clean_months(lake)
    return lake.cleaned.read()


def clean_trips_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``clean_trips``, but drop exact duplicates and use Saturday/Sunday as the weekend."""
    lake = create_landed_lake(spark, data_dir)
    job.clean_months(lake, rules=cleaning.CORRECTED_RULES)
    return lake.cleaned.read()


def conform_drifted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the original and reissued trips after resolving schema drift in columns and types."""
    original_df, reissued_df = (
        conform_to_schema(
            read_table(spark, data_dir, table_name), REISSUED_SCHEMA, table_name
        )
        for table_name in ("trips", "reissued_trips")
    )
    return original_df.union(reissued_df)


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each reissued month with its latest version and return the raw zone's trips."""
    lake = Lake.scratch(spark)
    trips = widen_types(read_table(spark, data_dir, "trips"), LANDED_SCHEMA)
    job.write_cleaned(lake, cleaning.clean_trips(trips))
    reissues.apply_reissues(lake, read_table(spark, data_dir, "reissued_trips"))
    return reissues.read_cleaned_with_issued_at(lake)


def refresh_after_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate reissues downstream, then summarize each published cleaned and scored month."""
    lake = Lake.scratch(spark)
    models = read_models(spark, data_dir)
    trips = widen_types(read_table(spark, data_dir, "trips"), LANDED_SCHEMA)
    job.write_cleaned(lake, cleaning.clean_trips(trips))
    refresh.refresh_scores(lake, models)
    refresh.refresh_after_reissue(
        lake, read_table(spark, data_dir, "reissued_trips"), models
    )
    return refresh.describe_published(lake)


def publish_issue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each version immutably and return monthly totals as of each issue timestamp."""
    lake = Lake.scratch(spark)
    for table_name in ("trips", "reissued_trips"):
        issue_history.publish_issues(lake, read_table(spark, data_dir, table_name))
    return issue_history.describe_history(lake)


def upsert_current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the original trips, then the reissues, and return the current record for each trip."""
    lake = Lake.scratch(spark)
    for table_name in ("trips", "reissued_trips"):
        reissues.upsert_current(lake, read_table(spark, data_dir, table_name))
    return lake.current.read().select(
        TRIP_ID, MONTH, ISSUED_AT, finite_or_null(TIPS).alias(TIPS)
    )


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips added, withdrawn or amended by a reissue, to help decide whether to retrain."""
    original_df, reissued_df = (
        widen_types(
            read_table(spark, data_dir, table_name), REISSUED_SCHEMA, table_name
        )
        for table_name in ("trips", "reissued_trips")
    )
    return changes.diff_reissued_trips(original_df, reissued_df)


def validate_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine cleaned trips that are invalid for training and return every trip's status."""
    lake = Lake.scratch(spark)
    job.quarantine_invalid_trips(lake, read_table(spark, data_dir, "cleaned_trips"))
    valid_df = lake.usable.read().select(TRIP_ID, MONTH, lit("").alias(BAD_COLUMNS))
    return valid_df.union(lake.quarantine.read().select(valid_df.columns)).selectExpr(
        TRIP_ID,
        MONTH,
        f"{BAD_COLUMNS} = '' AS usable",
        f"if({BAD_COLUMNS} = '', 0, size(split({BAD_COLUMNS}, ','))) AS n_bad",
        BAD_COLUMNS,
    )
