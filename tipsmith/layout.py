"""Column names and schemas for the trip tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRIP_ID = "trip_id"
MONTH = "file_month"
ISSUED_AT = "issued_at"
LICENSE = "hvfhs_license_num"
LICENSE_INDEX = "license_index"
MODEL_TAG = "model_tag"
FARE = "base_passenger_fare"
TIPS = "tips"
FEATURES = "features"
PREDICTION = "prediction"
FILLED_COLUMNS = "filled_columns"
HISTORY_AS_OF = "history_as_of"
DROPOFF_DAY = "dropoff_day_of_week"

ZONES = ("pickup_zone", "dropoff_zone")
BASE_NUMBERS = ("dispatching_base_num", "originating_base_num")
TIMESTAMPS = (
    "request_datetime",
    "on_scene_datetime",
    "pickup_datetime",
    "dropoff_datetime",
)
FLAGS = (
    "shared_request_flag",
    "shared_match_flag",
    "access_a_ride_flag",
    "wav_request_flag",
    "wav_match_flag",
)
CODES = (LICENSE, *BASE_NUMBERS, *FLAGS)

# Passenger charges, excluding tips.
CHARGES = (FARE, "tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee")
MEASURES = ("trip_miles", "trip_time", *CHARGES, TIPS, "driver_pay")

TRIP_ENDPOINTS = ("pickup", "dropoff")
CALENDAR_PARTS = (
    "year",
    "month",
    "day_of_month",
    "day_of_week",
    "hour",
    "minute",
    "second",
)
CALENDAR_FIELDS = tuple(
    f"{endpoint}_{part}" for endpoint in TRIP_ENDPOINTS for part in CALENDAR_PARTS
)
WEEKEND_FLAGS = tuple(f"{endpoint}_weekend" for endpoint in TRIP_ENDPOINTS)

# Counts and tip statistics for recently completed trips in the same zone and on the same route.
HISTORY_FEATURES = (
    "n_zone",
    "zone_mean_tips",
    "zone_tipped_share",
    "n_route",
    "route_mean_tips",
    "route_tipped_share",
)

# Features of the small, interpretable tip model.
CORE_FEATURES = ("trip_time", "trip_miles", FARE, "sales_tax", "airport_fee", "tolls")


def _make_fields(names: Iterable[str], data_type: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_ID_FIELDS = [
    StructField(TRIP_ID, LongType()),
    *_make_fields((MONTH, LICENSE), StringType()),
]
_RIDE_FIELDS = [
    *_make_fields(ZONES, LongType()),
    *(
        StructField(name, LongType() if name == "trip_time" else DoubleType())
        for name in MEASURES
    ),
]

LANDED_SCHEMA = StructType(
    [
        *_ID_FIELDS,
        *_make_fields(BASE_NUMBERS, StringType()),
        *_make_fields(TIMESTAMPS, TimestampNTZType()),
        *_RIDE_FIELDS,
        *_make_fields(FLAGS, StringType()),
    ]
)
REISSUED_SCHEMA = StructType(
    [*LANDED_SCHEMA, StructField(ISSUED_AT, TimestampNTZType())]
)
CLEANED_SCHEMA = StructType(
    [
        *_ID_FIELDS,
        *_RIDE_FIELDS,
        *_make_fields(CALENDAR_FIELDS, IntegerType()),
        *_make_fields(WEEKEND_FLAGS, DoubleType()),
    ]
)
SCORED_SCHEMA = StructType([*CLEANED_SCHEMA, StructField(PREDICTION, DoubleType())])
WITH_HISTORY_SCHEMA = StructType(
    [
        *CLEANED_SCHEMA,
        *(
            StructField(n, LongType() if n[:2] == "n_" else DoubleType())
            for n in HISTORY_FEATURES
        ),
        StructField(HISTORY_AS_OF, TimestampNTZType()),
    ]
)

# A saved model has one row per term, per known license code, and per feature vector block.
SAVED_MODEL_SCHEMA = StructType(
    [
        StructField(MODEL_TAG, StringType()),
        StructField("feature", StringType()),
        StructField("slot", IntegerType()),
        StructField("weight", DoubleType()),
        StructField(LICENSE, StringType()),
        StructField(LICENSE_INDEX, IntegerType()),
        StructField("position", IntegerType()),
        StructField("width", LongType()),
        StructField("is_category", BooleanType()),
    ]
)
COEFFICIENTS_SCHEMA = StructType(
    [
        StructField("term", StringType()),
        StructField("coefficient", DoubleType()),
        StructField("n_trips", LongType()),
    ]
)
