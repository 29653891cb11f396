"""SparkSession helpers for session creation, temporary configuration and concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 4

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE split skewed join partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs run the same plans on every load. Caching generated code avoids recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every Column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tripmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` under ``spark-submit``, which supplies its own."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


@contextmanager
def default_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily apply a SQL setting, unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core instead of one per directory."""
    parallelism = spark.sparkContext.defaultParallelism
    return default_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )


def parallel_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the minimum coalesced partition size so that small shuffles use all cores.

    AQE would coalesce them into one task, but the cost of a partitioned write depends on file count, not size.
    """
    return default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )


def small_parquet_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the batch size of the vectorized Parquet reader.

    The default of 4,096 rows can use gigabytes per task when each row holds an entire API response.
    """
    return default_setting(spark, "spark.sql.parquet.columnarReaderBatchSize", 64)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle.

    If a job fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
