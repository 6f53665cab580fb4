"""Helpers for materializing intermediate tables and joining without shuffling text where possible."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, inline, struct

from tipsmith.operators.lookups import join_null_safe
from tipsmith.session import JIT_METHOD_LIMIT, new_work_dir

MAX_BROADCAST_ENTRIES = 1_000_000
MATERIALIZE_CONF = {
    # Upstream shuffle files are never read again once a table is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": str(JIT_METHOD_LIMIT),
}
# Rows can be several megabytes, so the writer must check its buffer size every few rows.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
# For short-lived tables of hashes and distinct texts, which do not benefit from dictionary encoding.
FAST_PARQUET_OPTIONS = PARQUET_OPTIONS | {
    "compression": "snappy",
    "parquet.enable.dictionary": "false",
}

Materializer = Callable[[DataFrame], DataFrame]


def store(
    df: DataFrame, path: str | None = None, options: dict = PARQUET_OPTIONS
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` defaults to a new shared work directory."""
    spark = df.sparkSession
    path = path or new_work_dir(spark)
    original_conf = {name: spark.conf.get(name) for name in MATERIALIZE_CONF}
    try:
        for name, value in MATERIALIZE_CONF.items():
            spark.conf.set(name, value)
        df.write.options(**options).parquet(path)
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary(df: DataFrame, options: dict = PARQUET_OPTIONS) -> Iterator[DataFrame]:
    """Materialize ``df`` in a temporary directory that is deleted when the context exits."""
    spark = df.sparkSession
    path = new_work_dir(spark)
    try:
        yield store(df, path, options)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)


@contextmanager
def scratch_tables(options: dict = PARQUET_OPTIONS) -> Iterator[Materializer]:
    """Yield a ``store``-like function whose tables are all deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(temporary(df, options))


def join_with_auto_broadcast(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    n_entries: int | None = None,
) -> DataFrame:
    """Join wide rows to a materialized numeric lookup table using null-safe equality.

    The lookup table is counted and broadcast if it is small. Otherwise both sides are shuffled and
    Spark splits the skewed partitions. Pass ``n_entries`` if the lookup rows contain arrays, since
    the row count would understate the size.
    """
    return join_null_safe(rows, broadcast_if_small(lookup_df, n_entries), keys, how)


def broadcast_if_small(lookup_df: DataFrame, n_entries: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table of at most ``MAX_BROADCAST_ENTRIES``."""
    n_entries = lookup_df.count() if n_entries is None else n_entries
    return broadcast(lookup_df) if n_entries <= MAX_BROADCAST_ENTRIES else lookup_df


def row_as_struct(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """Pack the columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    excluded_names = {name.lower() for name in exclude}
    escaped_names = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in excluded_names
    ]
    return struct(*(f"`{name}`" for name in escaped_names)).alias("row")


def select_once(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select columns, evaluating each once per row regardless of downstream operations.

    Spark may otherwise inline an expression into a later filter, or defer its evaluation into the
    loop of a later ``explode``. Either can re-hash or re-tokenize a whole text for each word.
    """
    return df.select(inline(array(struct(*columns))))


def filter_by_doc_ids(
    docs: DataFrame, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose ``doc_id`` is in ``ids``, or drop them if ``how`` is ``left_anti``."""
    keyed_docs = docs.select(row_as_struct(docs), "doc_id")
    return join_with_auto_broadcast(
        keyed_docs, store(ids.select("doc_id")), ["doc_id"], how
    ).select("row.*")
