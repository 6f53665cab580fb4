"""Create DataFrames from Parquet tables, file streams and small Python collections."""

from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tipsmith.errors import SchemaError
from tipsmith.functions.draws import row_hash
from tipsmith.layout import ISSUED_AT, MONTH, TRIP_ID


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_source_trips(
    spark: SparkSession,
    path: str,
    month: str | None = None,
    issued_at: datetime | None = None,
    number_rows: bool = True,
) -> DataFrame:
    """Read source trips, setting the month if given and generating trip IDs if missing.

    Generated IDs are row hashes, so exact duplicates share an ID and fall on the same side of the
    train/test split. An updated trip gets a different ID, so jobs that track trips over time must
    disable ``number_rows``. ``issued_at`` is the publication time of a reissued file.
    """
    trips = spark.read.parquet(path)
    if month is not None:
        trips = trips.withColumn(MONTH, lit(month))
    elif MONTH not in trips.columns:
        raise SchemaError(f"{path} has no {MONTH} column. Say which month it holds.")
    if number_rows and TRIP_ID not in trips.columns:
        trips = trips.select(row_hash(trips.columns).alias(TRIP_ID), "*")
    if issued_at is not None:
        trips = trips.withColumn(
            ISSUED_AT, lit(issued_at.isoformat()).cast("timestamp_ntz")
        )
    return trips


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, matching columns to ``schema`` by name.

    Narrower numeric types are widened, and missing columns are read as null.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a directory or glob but not a single file, so wrap the name in a glob.
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{name}}}")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
