"""SparkSession setup and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# These defaults don't affect results, and values set by the cluster take precedence.
_TUNING_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Hashes, addresses and bytecode are hex strings, which Snappy compresses poorly.
    "spark.sql.parquet.compression.codec": "zstd",
    # A message can be megabytes, so the default read batch of 4,096 rows may not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Outputs have few partitions. Keeping one writer open per partition avoids a sort.
    _MAX_FILE_WRITERS_KEY: "8",
}

_MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")


def build_session(
    name: str = "chainsift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(name).config(
        map=_STARTUP_CONF | dict(settings or {})
    )
    spark = builder.getOrCreate()
    for key, value in _TUNING_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Avoid the sort in partitioned writes, even in a session not created by ``build_session``.

    An existing session value is preserved. The setting is never reverted, since another thread may
    have planned a write that relies on it.
    """
    spark.conf.set(
        _MAX_FILE_WRITERS_KEY,
        spark.conf.get(_MAX_FILE_WRITERS_KEY, _TUNING_CONF[_MAX_FILE_WRITERS_KEY]),
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that straggler tasks don't leave the cluster idle.

    Results keep the order of ``actions``. All actions finish before the first failure is raised.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
