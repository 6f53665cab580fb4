"""Size-aware helpers for collecting, broadcasting and partitioning DataFrames."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    zeroifnull,
)

from tipsmith.errors import TooManyValuesError
from tipsmith.functions.draws import row_hash
from tipsmith.functions.sql_text import build_lookup_expr
from tipsmith.session import get_advisory_partition_bytes, checkpoint

MAX_MONTHS = 12_000
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20
HOT_KEYS = 1000
NUM_SALT_BUCKETS = 256
BLOOM_WORDS = 2**20
MIN_TASK_BYTES = 2**20


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyValuesError(
            f"Expected at most {limit} {description}, but there are more."
        )
    return rows


def distinct_keys(df: DataFrame, key: str | Column) -> list:
    """Return the sorted distinct non-null values of a partition key, such as the month."""
    rows = collect_at_most(
        df.select(key).distinct().dropna(), MAX_MONTHS, f"values of {key}"
    )
    return sorted(row[0] for row in rows)


def assign_partitions_by_group(
    rows: DataFrame, group: str, keys: Sequence[str]
) -> tuple[int, Column]:
    """Return the partition count and partition ID expression for ``repartitionById``.

    Each partition holds one ``group``. Rows with the same group and keys are co-located, so they
    can be joined or ranked and then written by group without another shuffle. The group must have
    low cardinality, like months. Each group gets partitions in proportion to its size, estimated at
    8 bytes per value. Rows with a null group are spread across all partitions.
    """
    spark = rows.sparkSession
    counts_df = rows.groupBy(group).count().dropna()
    group_bytes = {
        value: n_rows * 8 * len(rows.columns)
        for value, n_rows in collect_at_most(
            counts_df, MAX_MONTHS, f"values of {group}"
        )
    }
    bytes_per_core = sum(group_bytes.values()) / spark.sparkContext.defaultParallelism
    target_bytes = min(
        get_advisory_partition_bytes(spark), max(bytes_per_core, MIN_TASK_BYTES)
    )
    partition_counts = {
        value: math.ceil(size / target_bytes)
        for value, size in sorted(group_bytes.items())
    }
    partition_offsets = dict(
        zip(partition_counts, accumulate(partition_counts.values(), initial=0))
    )
    n_partitions = max(sum(partition_counts.values()), 1)
    offset = coalesce(expr(build_lookup_expr(group, partition_offsets)), lit(0))
    n_group_partitions = coalesce(
        expr(build_lookup_expr(group, partition_counts)), lit(n_partitions)
    )
    return n_partitions, offset + pmod(F.hash(*keys), n_group_partitions)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    grouped_by: str | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one row per key, using null-safe equality.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled, and the
    ``HOT_KEYS`` most frequent keys are salted to reduce skew. Only their lookup rows are replicated.

    If the output will be partitioned by one of the keys, pass it as ``grouped_by``. A shuffle is
    then unavoidable, so the broadcast is skipped and one shuffle serves both the join and the
    write. This assumes the lookup table is derived from the keys of ``rows``, so it has the same
    key types and no more rows.
    """
    if grouped_by is None:
        arrow_table = lookup_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
        if (
            arrow_table.num_rows <= MAX_BROADCAST_ROWS
            and arrow_table.nbytes <= MAX_BROADCAST_BYTES
        ):
            broadcast_df = rows.sparkSession.createDataFrame(
                arrow_table, lookup_df.schema.toNullable()
            )
            return join_null_safe(rows, broadcast(broadcast_df), keys, how)

    key_hash = row_hash(keys)
    counts_df = (
        rows.groupBy(key_hash.alias("key")).count().orderBy(desc("count"), "key")
    )
    hot_keys_sql = (
        ", ".join(f"bigint('{row.key}')" for row in counts_df.take(HOT_KEYS)) or "NULL"
    )
    n_salts = expr(f"if(_key IN ({hot_keys_sql}), {NUM_SALT_BUCKETS}, 1)")
    # Salt by partition ID because, unlike a random salt, it is stable across task retries.
    salted_df = rows.withColumn("_key", key_hash).withColumn(
        "_salt", spark_partition_id() % n_salts
    )
    replicated_df = checkpoint(lookup_df).withColumn("_key", key_hash)
    replicated_df = replicated_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    ).drop("_key")
    if grouped_by is None:
        return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop(
            "_key", "_salt"
        )

    # Partition by the same expression the null-safe join compares, or Spark would shuffle again.
    n_partitions, partition_id = assign_partitions_by_group(
        rows, grouped_by, [*keys, "_salt"]
    )
    salted_df, replicated_df = (
        df.withColumn("_task", partition_id).repartitionById(
            n_partitions, zeroifnull("_task")
        )
        for df in (salted_df, replicated_df)
    )
    # Lookup partitions are bounded in size, so use a hash join and leave only the writer's sort.
    joined_df = join_null_safe(
        salted_df, replicated_df.hint("shuffle_hash"), [*keys, "_salt", "_task"], how
    )
    return joined_df.drop("_key", "_salt", "_task")


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows that match ``keys_df``, plus some false positives, without shuffling ``rows``.

    Broadcasts a Bloom filter built from ``keys_df``. The filter is capped at ``BLOOM_WORDS`` words,
    enough for about ten million rows; exceeding that only raises the false positive rate.
    """
    key_hash = row_hash(keys_df.columns)
    word_index = shiftrightunsigned(key_hash, 32) % BLOOM_WORDS
    bit_positions = (
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int") for i in range(4)
    )
    one = lit(1).cast("long")
    bit_masks = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return rows.join(broadcast(bloom_df), might_contain, "left_semi")


def prune_files_by_keys(parquet_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Restrict a single Parquet scan to files containing any key in ``keys_df`` (null-safe).

    Matching files are found by reading only the key columns, and the result opens no other files.
    Only file names are collected to the driver, which has already listed them all for the scan.
    """
    file_name = parquet_df.metadataColumn("_metadata")["file_name"]
    candidates_df = bloom_prefilter(
        parquet_df.select(*keys_df.columns, file_name.alias("_file")), keys_df
    )
    matched_df = join_null_safe(
        candidates_df.distinct(), keys_df.distinct(), keys_df.columns, "left_semi"
    )
    matched_files = [
        name for (name,) in matched_df.select("_file").distinct().collect()
    ]
    return parquet_df.filter(file_name.isin(matched_files))
