"""Spark session setup and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def start_session(
    local_cores: int | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session in local mode if ``local_cores`` is given, otherwise on the master set by ``spark-submit``.

    These settings do not affect results; the library works with any session.
    """
    settings = {
        # When enabled, every column operation makes about a dozen JVM calls to capture its call site.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Lets a task write a quarter's monthly partitions without sorting its rows first.
        "spark.sql.maxConcurrentOutputFileWriters": "4",
        # One build generates several hundred classes.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    if local_cores:
        settings |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            # The driver JVM runs all tasks in local mode, so size and tune it for throughput.
            "spark.driver.memory": f"{local_cores}g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            # Listing local folders on the driver is faster than scheduling a listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    return (
        SparkSession.builder.appName("meterhouse")
        .config(map=settings | dict(config or {}))
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs can use the cores that large jobs leave idle.

    Jobs inherit the caller's job group and scheduler pool. The first failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
