"""Spark sessions and the settings that the jobs rely on."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

JOB_SETTINGS = {
    # One game or account may make up a third of a table, so split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON objects with duplicate keys are still valid and must not cause the document to be dropped.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Each Arrow batch sent to Python is held in several off-heap copies, and executors have little off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description after every stage, even if it is never read.
    "spark.sql.ui.explainMode": "simple",
    # Incremental jobs rerun the same plans for every batch, more than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Output folders are committed by rename, so _SUCCESS markers are unnecessary.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

MAX_CONCURRENT_JOBS = 8

_setting_locks: dict[str, RLock] = {}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def switched_on(spark: SparkSession, name: str) -> Iterator[None]:
    """Temporarily enable a setting. A lock serializes threads that use the same setting."""
    with _setting_locks.setdefault(name, RLock()):
        previous_value = spark.conf.get(name)
        spark.conf.set(name, "true")
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session without overriding explicitly set values."""
    set_defaults(spark, JOB_SETTINGS)
    if is_local(spark):
        # Spark's default would create 200 state stores for a streaming query on a single machine.
        set_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session configured for the jobs. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("playshelf")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for work that Spark would underestimate from its input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
