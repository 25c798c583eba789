"""Spark session defaults and helpers for tuning parallelism. None of these settings affect job results."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A batch of the full-width panel holds about 4,800 column vectors.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}

# Broadcast a table only if its measured count of rows and array elements is within this limit.
BROADCAST_ENTRIES = 2_000_000

_MAX_OPEN_FILES = 32


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("quarterbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's default parallelism and its shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def has_low_parallelism(df: DataFrame) -> bool:
    """Return whether ``df`` has fewer partitions than there are cores, as can happen with highly compressed files."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily list files with one task per core instead of one per path."""
    num_tasks = spark.sparkContext.defaultParallelism
    return _override_if_unset(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_tasks
    )


def small_tasks(spark: SparkSession) -> AbstractContextManager:
    """Temporarily lower AQE's minimum partition size so that small writes dominated by file creation use all cores."""
    return _override_if_unset(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Temporarily make Spark delete shuffle files when a job ends instead of waiting for garbage collection."""
    return _override_if_unset(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def unsorted_writes(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable concurrent output writers, so that tasks writing only a few partitions skip the sort."""
    return _override_if_unset(
        spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
    )


def match_scan_parallelism(df: DataFrame) -> AbstractContextManager:
    """Temporarily make filtered scans of a materialized table use as many tasks as a full scan."""
    return _override_if_unset(
        df.sparkSession,
        "spark.sql.files.minPartitionNum",
        max(df.rdd.getNumPartitions(), 1),
    )


_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_override_lock = threading.Lock()


@contextmanager
def _override_if_unset(
    spark: SparkSession, setting: str, value: str | int
) -> Iterator[None]:
    """Temporarily override a setting unless the user set it. Reference-counted: the last thread to exit unsets it."""
    key = spark, setting
    with _override_lock:
        should_override = key in _override_ref_counts or not spark.conf.get(
            setting, None
        )
        if should_override:
            spark.conf.set(setting, value)
            _override_ref_counts[key] += 1
    try:
        yield
    finally:
        if should_override:
            with _override_lock:
                _override_ref_counts[key] -= 1
                if not _override_ref_counts[key]:
                    del _override_ref_counts[key]
                    spark.conf.unset(setting)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark jobs concurrently to make use of idle cores.

    Returns their results in order. If one fails, the others still finish before the error is raised.
    """
    futures = [Future() for _ in actions]

    def run_action(action: Callable, future: Future) -> None:
        try:
            future.set_result(action())
        except BaseException as error:
            future.set_exception(error)

    threads = [
        InheritableThread(copy_context().run, args=(run_action, *job), session=spark)
        for job in zip(actions, futures)
    ]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    return [future.result(timeout=0) for future in futures]
