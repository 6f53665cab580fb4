"""Synthetic trips, zones and models for tests, many of them deliberately corrupted."""

import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tipsmith import layout
from tipsmith.sources.inputs import create_local_df

NAN, INF = math.nan, math.inf

VALUES_AT_CAPS = {"base_passenger_fare": 40.0, "tips": 100.0}
STATIC_TABLES = ("taxi_zones", "model_weights", "model_licenses", "price_index")

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_CODES = ("", " ", "A1 ", "a1", "it's ${x}", "Ａ", "\U0001f695")


def trip(trip_id: int = 1, file_month: str = "2021-05", **changes) -> dict:
    """Build a valid landed trip on Thursday, 6 May 2021, with optional field overrides."""
    pickup = changes.get("pickup_datetime") or datetime(2021, 5, 6, 12, 30, 15)
    return {
        "trip_id": trip_id,
        "file_month": file_month,
        "hvfhs_license_num": "A1",
        **dict.fromkeys(layout.BASE_NUMBERS, "B7"),
        **dict.fromkeys(layout.TIMESTAMPS, pickup),
        "dropoff_datetime": pickup + timedelta(minutes=20),
        "pickup_zone": 1,
        "dropoff_zone": 2,
        **dict.fromkeys(layout.MEASURES, 1.0),
        "trip_time": 1200,
        "base_passenger_fare": 20.0,
        **dict.fromkeys(layout.FLAGS, "N"),
        **changes,
    }


def generate_landed_trips(n: int, months: Iterable[str], seed: int = 0) -> list[dict]:
    """Generate realistic landed trips whose tips depend on fare, hour and license."""
    rng = random.Random(seed)
    months = list(months)
    trips = []
    for i in range(n):
        month = months[i * len(months) // n]
        first_day = datetime.fromisoformat(f"{month}-01")
        pickup = first_day + timedelta(seconds=rng.randrange(2_400_000))
        miles = round(rng.lognormvariate(1, 0.7), 2)
        seconds = int(200 * miles + rng.randrange(600))
        fare = round(3 + 2.5 * miles + rng.random() * 8, 2)
        license_num = rng.choices(["A1", "B2", "C3"], [6, 3, 1])[0]
        tip = 0.2 * fare + (pickup.hour > 17) + (license_num == "B2") + rng.gauss(0, 1)
        trips.append(
            trip(
                seed * 1_000_000 + i,
                month,
                hvfhs_license_num=license_num,
                pickup_datetime=pickup,
                dropoff_datetime=pickup + timedelta(seconds=seconds),
                pickup_zone=rng.choice([1, 1, 2, 3, 4, 9]),
                dropoff_zone=rng.choice([1, 2, 3, 4]),
                trip_miles=miles,
                trip_time=seconds,
                base_passenger_fare=fare,
                tolls=rng.choice([0.0, 0.0, 6.5]),
                bcf=round(0.03 * fare, 2),
                sales_tax=round(0.09 * fare + rng.random(), 2),
                congestion_surcharge=rng.choice([0.0, 2.75]),
                airport_fee=rng.choice([0.0, 0.0, 0.0, 2.5]),
                tips=round(max(tip, 0.0), 2) if rng.random() < 0.6 else 0.0,
                driver_pay=round(0.7 * fare + rng.random() * 3, 2),
            )
        )
    return trips


def as_cleaned(landed: Mapping) -> dict:
    """Convert a landed trip to the cleaned schema without using Spark."""
    row = {name: landed.get(name) for name in layout.CLEANED_SCHEMA.names}
    row["airport_fee"] = 0.0 if row["airport_fee"] is None else row["airport_fee"]
    for endpoint in layout.TRIP_ENDPOINTS:
        ts = landed[f"{endpoint}_datetime"]
        day_of_week = ts and ts.isoweekday() % 7 + 1
        parts = ts and (
            ts.year,
            ts.month,
            ts.day,
            day_of_week,
            ts.hour,
            ts.minute,
            ts.second,
        )
        row |= {
            f"{endpoint}_{name}": part
            for name, part in zip(layout.CALENDAR_PARTS, parts or ())
        }
        row[f"{endpoint}_weekend"] = float(day_of_week in (6, 7))
    return row


def generate_cleaned_trips(
    n: int, months: Iterable[str] = ("2021-05",), seed: int = 0
) -> list[dict]:
    return [as_cleaned(row) for row in generate_landed_trips(n, months, seed)]


def generate_scored_trips(n: int, seed: int = 0) -> list[dict]:
    rng = random.Random(seed)
    return [
        {**row, "prediction": 0.1 * row["base_passenger_fare"] + rng.gauss(0, 0.5)}
        for row in generate_cleaned_trips(n, ("2020-08", "2020-09"), seed)
    ]


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return create_local_df(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def make_arrow_table(rows: Iterable[Mapping], schema: StructType | str) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def write_tables(output_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_reissue_table(rows: Iterable[Mapping]) -> pa.Table:
    """Build reissued trips with the source's schema drift: a missing column and narrower types."""
    table = make_arrow_table(rows, layout.REISSUED_SCHEMA).drop_columns(
        ["access_a_ride_flag"]
    )
    narrow_types = {"trip_time": pa.int32(), "airport_fee": pa.float32()}
    return table.cast(
        pa.schema([(f.name, narrow_types.get(f.name, f.type)) for f in table.schema])
    )


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build all tables with every kind of data fault; a third of the rows duplicate a single row."""
    trips = _inject_faults(
        generate_landed_trips(260, ["2021-12", "2022-01", "2022-03"], 1),
        layout.LANDED_SCHEMA,
        1,
    )
    trips += [
        trip(1, "2022-03", pickup_datetime=datetime(2022, 3, 13, 2, 30, 0, 999_999)),
        trip(2, "2022-03", pickup_datetime=datetime(2001, 1, 1), **VALUES_AT_CAPS),
        trip(
            2,
            "2022-01",
            base_passenger_fare=40.01,
            dropoff_datetime=datetime(2021, 1, 1),
        ),
        trip(
            3,
            "2022-04",
            airport_fee=None,
            tips=None,
            dispatching_base_num="long " * 700,
        ),
    ]
    march = [row for row in trips if row["file_month"] == "2022-03"]
    first_issued_at = datetime(2022, 7, 1, 6, 30)
    second_issued_at = datetime(2022, 8, 1, 6, 30, 0, 1)
    amended = [
        {**march[5], "tips": 9.5},
        march[6],
        march[6],
        *march[7:],
        trip(4, "2022-03"),
    ]
    july = [*generate_landed_trips(20, ["2022-07"], 2), trip(3, "2022-07")]
    reissued = [
        *(
            {**row, "issued_at": first_issued_at}
            for row in [*march[3:], trip(5, "2022-03")]
        ),
        *({**row, "issued_at": second_issued_at} for row in amended),
        *({**row, "issued_at": first_issued_at} for row in july),
    ]

    cleaned = _inject_faults(
        generate_cleaned_trips(400, ["2021-03", "2021-04", "2021-05"], 3),
        layout.CLEANED_SCHEMA,
        3,
    )
    cleaned += [
        {**as_cleaned(trip(-7, "2021-04")), "pickup_hour": -3},
        {**as_cleaned(trip(-8, "2021-04")), "pickup_year": 1900, "pickup_zone": 2**40},
        {**as_cleaned(trip(-9, "2021-06")), "tips": NAN},
    ]
    scored = _inject_faults(generate_scored_trips(400, 4), layout.SCORED_SCHEMA, 4)
    scored += [
        {**as_cleaned(trip(7, "2020-10")), "prediction": 1.0, "dropoff_day_of_week": 9},
        {**as_cleaned(trip(8, "2020-10")), "prediction": 2.0, "pickup_year": 2500},
        {
            **as_cleaned(trip(9, "2020-11", tips=100.01)),
            "prediction": -1.0,
            "pickup_hour": -1,
        },
    ]
    zones = [
        {
            "zone_id": 1,
            "zone_name": "Field, East",
            "district": "Côte",
            "is_airport": True,
        },
        {
            "zone_id": 2,
            "zone_name": "Field, East",
            "district": None,
            "is_airport": False,
        },
        {"zone_id": 3, "zone_name": None, "district": "Hill/Dale", "is_airport": None},
        {"zone_id": 4, "zone_name": "Quay", "district": "Côte", "is_airport": False},
    ]
    licenses = [
        ("21-01", "B2", 0),
        ("21-02", "A1", 0),
        ("21-02", "gone", 1),
        ("21-02", "a1", 2),
    ]
    return {
        "trips": make_arrow_table(trips, layout.LANDED_SCHEMA),
        "reissued_trips": make_reissue_table(reissued),
        "cleaned_trips": make_arrow_table(cleaned, layout.CLEANED_SCHEMA),
        "scored_trips": make_arrow_table(scored, layout.SCORED_SCHEMA),
        "taxi_zones": make_arrow_table(
            zones, "zone_id long, zone_name string, district string, is_airport boolean"
        ),
        "model_weights": make_arrow_table(
            _make_model_weights(), StructType(layout.SAVED_MODEL_SCHEMA.fields[:4])
        ),
        "model_licenses": make_arrow_table(
            (
                dict(zip(["model_tag", "hvfhs_license_num", "license_index"], row))
                for row in licenses
            ),
            "model_tag string, hvfhs_license_num string, license_index int",
        ),
        "price_index": pa.table(
            {
                "month": ["2021-11", "2022-01", "2022-02", "soon"],
                "index_value": [9, 10, None, 0.0],
            }
        ),
    }


def _inject_faults(rows: list[dict], schema: StructType, seed: int) -> list[dict]:
    rng = random.Random(seed)
    faults = {
        "double": [None, NAN, INF, -INF, -4.5, 0.0, 250.0],
        "string": [None, *EDGE_CASE_CODES],
    }
    required_columns = {"trip_id", "file_month", *layout.WEEKEND_FLAGS}
    duplicates = [dict(rows[0]) for _ in range(len(rows) // 2)]
    for field in (field for field in schema if field.name not in required_columns):
        for fault in faults.get(field.dataType.simpleString(), [None, None]):
            if not (
                fault is None
                and field.name == "airport_fee"
                and schema != layout.LANDED_SCHEMA
            ):
                rng.choice(rows)[field.name] = fault
    conflicting = [{**row, "tips": 3.33} for row in rng.sample(rows, 5)]
    return [*rows, *duplicates, *map(dict, rng.sample(rows, 12)), *conflicting]


def _make_model_weights() -> list[dict]:
    """Build weights for three models. Each lacks some calendar values; one has no known licenses."""
    rng, terms = random.Random(5), []
    numeric_features = [
        *(name for name in layout.MEASURES if name != "tips"),
        *layout.WEEKEND_FLAGS,
    ]
    for tag in ("20-12", "21-01", "21-02"):
        slots = [
            (name, None)
            for name in ("intercept", "license_index", "retired", *numeric_features)
        ]
        for name in layout.CALENDAR_FIELDS:
            values = (
                [2020, 2021] if name.endswith("year") else rng.sample(range(60), 40)
            )
            slots += [(name, value) for value in values]
        terms += [
            {
                "model_tag": tag,
                "feature": name,
                "slot": slot,
                "weight": rng.gauss(0, 0.2),
            }
            for name, slot in slots
        ]
    return terms
