"""Transform raw trips into the cleaned schema used for training."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tipsmith.functions.calendar import (
    FRIDAY_AND_SATURDAY,
    SATURDAY_AND_SUNDAY,
    datetime_parts,
    weekend_flag,
)
from tipsmith.layout import BASE_NUMBERS, FLAGS, TIMESTAMPS, TRIP_ENDPOINTS
from tipsmith.operators.columns import drop_columns, fill_nulls
from tipsmith.sources.conform import require_columns

REQUIRED_COLUMNS = ("pickup_datetime", "dropoff_datetime", "airport_fee")


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning options. The defaults match those used to train the saved models."""

    drop_copies: bool = False
    weekend_days: Collection[int] = FRIDAY_AND_SATURDAY
    weekend_of_unknown_day: float | None = 0.0


STANDARD_RULES = CleaningRules()
CORRECTED_RULES = CleaningRules(True, SATURDAY_AND_SUNDAY, None)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Map-side aggregation collapses duplicates before the shuffle."""
    return df.dropDuplicates()


def add_calendar_fields(trips: DataFrame) -> DataFrame:
    """Append the seven calendar fields for the pickup time, then for the dropoff time."""
    endpoint_fields = (
        datetime_parts(f"{endpoint}_datetime", endpoint) for endpoint in TRIP_ENDPOINTS
    )
    return trips.withColumns(
        {name: expr for fields in endpoint_fields for name, expr in fields.items()}
    )


def add_weekend_flags(
    trips: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Append 0/1 weekend flags for pickup and dropoff."""
    days = rules.weekend_days
    default = rules.weekend_of_unknown_day
    return trips.withColumns(
        {
            f"{endpoint}_weekend": weekend_flag(
                f"{endpoint}_day_of_week", days, default
            )
            for endpoint in TRIP_ENDPOINTS
        }
    )


def clean_trips(trips: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Fill null airport fees, derive calendar fields, and drop columns the model does not use.

    Unknown columns pass through. The standard rules neither drop rows nor shuffle, so they also
    work on streaming DataFrames.
    """
    require_columns(trips, REQUIRED_COLUMNS, "The landed trips")
    if rules.drop_copies:
        trips = drop_duplicates(trips)
    return (
        fill_nulls(trips, {"airport_fee": 0.0})
        .transform(add_calendar_fields)
        .transform(add_weekend_flags, rules)
        .transform(drop_columns, (*BASE_NUMBERS, *FLAGS, *TIMESTAMPS))
    )
