"""Spark session setup and the shared directory for intermediate job results."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tipsmith.errors import TipsmithError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# The JVM does not JIT-compile methods above this bytecode size; they run about 20 times slower.
JIT_METHOD_LIMIT = 8000

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing and storage credentials are set at deployment."""
    builder = (
        SparkSession.builder.appName("tipsmith")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.hugeMethodLimit", JIT_METHOD_LIMIT)
        .config(map=dict(conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``.

    A cluster must set it. A session in one process may do without, and then uses the folder that
    Spark keeps for the session's files and removes at its end.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise TipsmithError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = SparkFiles.getRootDirectory()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tipsmith-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def memoize(func: Callable[[], Result]) -> Callable[[], Result]:
    """Wrap ``func`` to cache its result on first call. Concurrent callers block until it is set."""
    lock, cached_func = Lock(), cache(func)

    def wrapper() -> Result:
        with lock:
            return cached_func()

    return wrapper


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> Iterator[tuple[Item, Result]]:
    """Run independent Spark actions concurrently and yield ``(item, result)`` as each completes.

    If any action fails, the first exception is raised after all successful results are yielded.
    """
    failures = []
    with ThreadPoolExecutor(max_workers) as pool:
        future_to_item = {
            pool.submit(inheritable_thread_target(spark)(func), item): item
            for item in items
        }
        for future in as_completed(future_to_item):
            if future.exception() is None:
                yield future_to_item[future], future.result()
            else:
                failures.append(future.exception())
    if failures:
        raise failures[0]
