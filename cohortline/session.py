"""Helpers for creating Spark sessions and running independent Spark jobs concurrently."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Session config key for the target number of rows per task when partitioning by row count.
ROWS_PER_TASK_SETTING = "spark.cohortline.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The study's queries share most of their stages, so they benefit from a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # IDs and dates compress so well that window functions take seconds on just 1 MB of shuffle data.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def open_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit.

    Using this helper is optional: every job in the library also accepts a session built by the caller.
    """
    builder = SparkSession.builder.appName("cohortline").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Pass this explicitly when repartitioning identical rows. They compress to almost nothing, so adaptive query
    execution (AQE), which sizes partitions in bytes, would otherwise coalesce them back into one task.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count for `n_rows` that uses every core and limits the rows per task.

    Pass this explicitly when repartitioning before rows are exploded or widened. AQE sees only the compressed
    input size of a stage, and never exceeds the configured number of shuffle partitions.
    """
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle functions from the given modules by value, so that executors do not need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently, so that small jobs can use executors left idle by large ones.

    Waits for all jobs to finish, then returns their results in order or raises the first error.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
