"""Write cleaned trips enriched with recent tip history per zone and route, for training."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tipsmith.layout import HISTORY_AS_OF, LANDED_SCHEMA, MONTH, TIPS, ZONES
from tipsmith.operators.cleaning import REQUIRED_COLUMNS, clean_trips
from tipsmith.operators.history import LOOKBACK_WINDOW, with_tip_history
from tipsmith.sources.conform import require_columns, widen_types
from tipsmith.sources.lake import Lake


def write_history_features(
    lake: Lake,
    landed_df: DataFrame,
    months: Sequence[str] | None = None,
    lookback: timedelta = LOOKBACK_WINDOW,
) -> list[str]:
    """Write the given months (default: all) to ``raw/trips_with_history`` and return them.

    History is computed over all of ``landed_df``, since a late-arriving trip can appear in any
    later file. A rerun overwrites its months. ``history_as_of`` holds the pickup time, which is
    the point-in-time cutoff for a row's history.
    """
    require_columns(
        landed_df, [MONTH, TIPS, *ZONES, *REQUIRED_COLUMNS], "The landed trips"
    )
    enriched_df = with_tip_history(
        widen_types(landed_df, LANDED_SCHEMA), lookback, by_month=True
    )
    if months is not None:
        enriched_df = enriched_df.filter(col(MONTH).isin(list(months)))
    cleaned_df = clean_trips(
        enriched_df.withColumn(HISTORY_AS_OF, col("pickup_datetime"))
    )
    staged = lake.with_history.stage_by(cleaned_df, col(MONTH))
    lake.with_history.commit(staged)
    return sorted(staged)
