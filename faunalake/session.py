"""Helpers for building a Spark session and sharing it between concurrent jobs."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

ROWS_PER_FILE = 1_000_000
BYTES_PER_SCAN_TASK = 16 * 2**20

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON bodies compress tenfold, so even a few megabytes of Parquet justify multiple tasks.
    "spark.sql.files.openCostInBytes": str(1024 * 1024),
    # Recording the Python call site of every column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterative jobs reuse more generated classes than the default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("faunalake")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def small_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the rows per output file and the bytes per input partition.

    Narrow rows can compress to two bytes each in Parquet, so a default-sized partition would hold
    tens of millions of rows.
    """
    settings = {
        "spark.sql.files.maxRecordsPerFile": ROWS_PER_FILE,
        "spark.sql.files.maxPartitionBytes": BYTES_PER_SCAN_TASK,
    }
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run a few independent Spark actions concurrently to improve cluster utilization.

    Waits for all actions before raising the first failure. Actions inherit the caller's job group.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(copy_context().run, inherit_properties(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
