"""Spark session setup and concurrent execution of independent jobs on a shared session."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results. Adaptive execution handles skewed join keys, the larger codegen cache avoids
# recompiling plans across batches, and RocksDB keeps streaming aggregation state off the heap.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}

# This logger prints a harmless stack trace for every glob path, such as those used for partitioned tables.
_GLOB_LOGGER = "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"

_MAX_CONCURRENT_JOBS = 16


def start_session(app_name: str = "tillhouse") -> SparkSession:
    """Return the active session or create one. Master, memory and shuffle partitions are left to ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
    getattr(spark._jvm, "org.apache.logging.log4j.core.config.Configurator").setLevel(
        _GLOB_LOGGER, "ERROR"
    )
    return spark


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently, so that small tables use the cores that large ones leave idle.

    Waits for all jobs to finish before returning or raising the first failure.
    """
    if len(items) <= 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
