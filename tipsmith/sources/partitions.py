"""Partitioned Parquet writes with path-safe encoding of arbitrary partition keys."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, when

from tipsmith.errors import SchemaError
from tipsmith.sources.files import FileStore

SAFE_KEY_PATTERN = "[A-Za-z0-9][A-Za-z0-9._-]*"
NULL_PARTITION_LABEL = "__HIVE_DEFAULT_PARTITION__"


def label(key: str | None) -> str:
    """Format a key for use in a directory name, hex-encoding it if it is not path-safe."""
    if key is None:
        return NULL_PARTITION_LABEL
    return (
        key if re.fullmatch(SAFE_KEY_PATTERN, key) else f"_{key.encode().hex().upper()}"
    )


def partition_label_column(key: Column) -> Column:
    """Return ``label`` as a column expression. Spark names the null partition itself."""
    return when(key.rlike(rf"\A{SAFE_KEY_PATTERN}\z"), key).otherwise(
        concat(lit("_"), F.hex(key))
    )


def key_of(folder: str) -> str | None:
    """Decode the key from a partition directory name."""
    encoded = folder.rpartition("=")[2]
    if encoded == NULL_PARTITION_LABEL:
        return None
    return bytes.fromhex(encoded[1:]).decode() if encoded.startswith("_") else encoded


def list_partition_keys(files: FileStore, root: str) -> list[str | None]:
    return [key_of(name) for name in files.names_in(root) if "=" in name]


def write(
    df: DataFrame, key: Column, name: str, root: str, shuffled: bool, files: int | None
) -> None:
    """Append rows to ``<root>/<name>=<key>``, with at most ``files`` files per partition if set.

    Set ``shuffled`` when every task would hold a few rows of every key. The rows are then
    rebalanced to avoid small files, and skewed keys are split across multiple tasks.
    """
    if name in df.columns:
        raise SchemaError(
            f"The column {name} would be lost to the folder names under {root}."
        )
    output_df = df.withColumn(name, partition_label_column(key))
    if files:
        output_df = output_df.repartition(files)
    elif shuffled:
        output_df = output_df.hint("rebalance", name)
    output_df.write.partitionBy(name).mode("append").parquet(root)
