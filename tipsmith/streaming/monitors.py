"""Streaming queries that incrementally update reports and models.

No query sets a watermark, so late-arriving rows still update their hour or date. The hourly totals
need no streaming state. The other reports run the batch operators as streaming aggregations, with
one state row per weekday or date.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tipsmith.functions.calendar import format_month
from tipsmith.layout import (
    CLEANED_SCHEMA,
    CORE_FEATURES,
    LANDED_SCHEMA,
    SCORED_SCHEMA,
    TIPS,
)
from tipsmith.models.core_model import Coefficients
from tipsmith.operators import reports
from tipsmith.operators.evaluation import errors_by
from tipsmith.operators.moments import Moments, moments, pooled
from tipsmith.sources.lake import TRUSTED, Lake
from tipsmith.sources.table import Table
from tipsmith.streaming.sink import (
    Arrivals,
    Changes,
    stage_increments,
    stage_upserts,
    start_stream,
)

DROPOFF_DATE = ("dropoff_year", "dropoff_month", "dropoff_day_of_month")
CURRENT, STREAMED = "current", "streamed"


def tips_by_day_table(lake: Lake) -> Table:
    """Return the output table of ``start_tips_by_day``, stored under the key ``current``."""
    ddl = "position int, day_name string, n_trips long, mean_tips double, mean_prediction double"
    return lake.table(TRUSTED, "tips_by_day", StructType.fromDDL(ddl))


def hourly_tips_table(lake: Lake) -> Table:
    """Return the output table of ``start_hourly_tips``, partitioned by pickup month."""
    ddl = "hour_start timestamp_ntz, pickup_zone long, n_trips long, n_tipped long"
    return lake.monthly(
        TRUSTED, "hourly_tips", StructType.fromDDL(f"{ddl}, tips_total double")
    )


def model_error_table(lake: Lake) -> Table:
    """Return the output table of ``start_model_error``, partitioned by dropoff year."""
    date_fields = ", ".join(f"{name} int" for name in DROPOFF_DATE)
    ddl = f"{date_fields}, n_trips long, mean_residual double, rmse double, r2 double"
    return lake.table(TRUSTED, "model_error", StructType.fromDDL(ddl), "year")


def start_tips_by_day(lake: Lake, arrivals: Arrivals) -> StreamingQuery:
    """Overwrite the mean actual and predicted tips for all seven days after each micro-batch."""
    table = tips_by_day_table(lake)

    def stage_batch(batch_df: DataFrame) -> Changes:
        return {
            CURRENT: table.stage(
                reports.fill_missing_weekdays(batch_df), CURRENT, files=1
            )
        }

    means_df = reports.mean_tips_per_day(arrivals.read(lake, SCORED_SCHEMA))
    return start_stream(
        "tips_by_day", lake, arrivals, means_df, table, stage_batch, "complete"
    )


def start_hourly_tips(lake: Lake, arrivals: Arrivals) -> StreamingQuery:
    """Add each micro-batch of trips to the stored totals per pickup hour and zone.

    Only the affected month partitions are rewritten, each with at most one row per hour and zone.
    """
    table = hourly_tips_table(lake)

    def stage_batch(batch_df: DataFrame) -> Changes:
        merge_keys = ["hour_start", "pickup_zone"]
        return stage_increments(
            table, reports.hourly_tips(batch_df), merge_keys, format_month("hour_start")
        )

    trips_df = arrivals.read(lake, LANDED_SCHEMA).select(
        "pickup_datetime", "pickup_zone", TIPS
    )
    return start_stream("hourly_tips", lake, arrivals, trips_df, table, stage_batch)


def start_model_error(lake: Lake, arrivals: Arrivals) -> StreamingQuery:
    """Upsert error metrics for the dropoff dates affected by each micro-batch of scores."""
    table = model_error_table(lake)

    def stage_batch(updates_df: DataFrame) -> Changes:
        year = expr("coalesce(string(dropoff_year), 'unknown')")
        return stage_upserts(table, updates_df, DROPOFF_DATE, year)

    errors_df = errors_by(arrivals.read(lake, SCORED_SCHEMA), DROPOFF_DATE)
    return start_stream(
        "model_error", lake, arrivals, errors_df, table, stage_batch, "update"
    )


def start_refitting(lake: Lake, arrivals: Arrivals) -> StreamingQuery:
    """Refit the core tip model per micro-batch and save it as ``models/core_tip_model_streamed``.

    The cumulative moments are committed with the model. Merging in each batch's moments gives an
    exact fit over all data without rereading earlier files.
    """
    table = lake.core_models
    columns = [*CORE_FEATURES, TIPS]

    def stage_batch(batch_df: DataFrame) -> Changes:
        previous = table.datasets.get(STREAMED)
        total_moments = pooled(
            [previous and Moments.from_json(previous.notes), moments(batch_df, columns)]
        )
        if total_moments is None:
            return {}
        dataset = table.stage(
            Coefficients.fit(total_moments).to_table(lake.spark), STREAMED
        )
        return {STREAMED: dataset.noting(**total_moments.to_json())}

    training_df = arrivals.read(lake, CLEANED_SCHEMA).select(*columns)
    return start_stream("refitting", lake, arrivals, training_df, table, stage_batch)
