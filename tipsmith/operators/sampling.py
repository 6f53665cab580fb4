"""Deterministic train/test splitting and sampling."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, floor, when

from tipsmith.functions.draws import is_sampled, hash_uniform
from tipsmith.layout import TRIP_ID

SPLIT, TRAIN, TEST = "split", "train", "test"
TRAINING_SHARE, SPLIT_SEED = 0.7, 45
SAMPLE_SHARE, SAMPLE_SEED = 0.1, 42

COPIES_PER_CHUNK = 100_000


def train_test_split(
    df: DataFrame,
    fraction: float = TRAINING_SHARE,
    seed: int = SPLIT_SEED,
    key: str | None = TRIP_ID,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and test sets by hashing ``key``.

    Rows with the same key go to the same set, so duplicates cannot leak between the two.
    If ``key`` is None, the whole row is hashed.
    """
    is_train = (
        hash_uniform(df.columns, seed) < fraction
        if key is None
        else is_sampled(key, fraction, seed)
    )
    return df.filter(is_train), df.filter(~is_train)


def split_label(
    fraction: float = TRAINING_SHARE, seed: int = SPLIT_SEED, key: str = TRIP_ID
) -> Column:
    """Return a column labeling each row ``train`` or ``test``, matching ``train_test_split``."""
    return when(is_sampled(key, fraction, seed), TRAIN).otherwise(TEST).alias(SPLIT)


def sample_rows(
    df: DataFrame,
    fraction: float = SAMPLE_SHARE,
    seed: int = SAMPLE_SEED,
    key: str | None = None,
) -> DataFrame:
    """Sample each row with probability ``fraction``, reproducibly under any Spark partitioning.

    With a ``key``, rows with the same key are sampled together. Without one, rows from a single
    Parquet scan are sampled by source file and row index, so duplicates are sampled independently.
    Both cases are filters and need no shuffle. Inputs without a row index fall back to
    ``sample_by_value``.
    """
    if key is not None:
        return df.filter(is_sampled(key, fraction, seed))
    try:
        metadata = df.metadataColumn("_metadata")
        # A single write reuses file names across directories, but the sizes rarely match.
        row_id_cols = [
            metadata[field] for field in ("file_name", "file_size", "row_index")
        ]
        return df.filter(hash_uniform(row_id_cols, seed) < fraction)
    except AnalysisException:
        return sample_by_value(df, fraction, seed)


def sample_by_value(
    df: DataFrame, fraction: float = SAMPLE_SHARE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``, independent of row order and file layout.

    Heavily duplicated rows are sampled proportionally rather than all kept or all dropped.
    Counting the duplicates requires a shuffle, so select only the columns you need first.
    """
    sample_count = floor(col("_copies") * fraction + hash_uniform(df.columns, seed))
    chunks = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_drawn", sample_count)
        .filter("_drawn > 0")
        .withColumn(
            "_start", expr(f"explode(sequence(0L, _drawn - 1, {COPIES_PER_CHUNK}))")
        )
        .repartition(*df.columns, "_start")
    )
    replicate_sql = (
        f"explode(array_repeat(0, int(least(_drawn - _start, {COPIES_PER_CHUNK}))))"
    )
    return chunks.withColumn("_copy", expr(replicate_sql)).select(*df.columns)
