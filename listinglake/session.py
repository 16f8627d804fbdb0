"""Spark session settings that the jobs rely on."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # Every date, week and month in the warehouse is UTC.
    "spark.sql.session.timeZone": "UTC",
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults, applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even when an aggregation follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listings compress well and are costly to process, so even small batches benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    # Pages and documents vary widely in size, so a row limit does not bound an Arrow batch's size.
    # A batch uses many times its size in off-heap memory, in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1MB",
    # Parquet reader batches have no byte limit, and the default 4,096 rows of long text can exhaust the heap.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # History tables are partitioned by date, and by default Spark runs one listing task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load generates more classes than the default cache size of 100, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to any existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("listinglake")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the number of tasks for ``row_count`` rows, capped at the shuffle partition count."""
    return min(
        row_count // rows_per_task + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module so that its functions are pickled by value instead of by reference.

    Executors then do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one independent Spark action per item concurrently, so that they share the cluster.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
