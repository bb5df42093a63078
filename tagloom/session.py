"""Spark session configuration and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

ROWS_PER_TASK_KEY = "spark.tagloom.rowsPerTask"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A micro-batch reuses more generated classes than fit in the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "tagloom") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, none of which affect results."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per task for a single key, above which the skewed key is split."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def submit_async(
    spark: SparkSession, action: Callable[..., T], *args: Any
) -> Future[T]:
    """Run a Spark action in a background thread and return its future."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(
        copy_context().run, inheritable_thread_target(spark)(action), *args
    )
    pool.shutdown(wait=False)
    return future


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    If an action fails, its exception is raised only after all the others have finished.
    """
    futures = [submit_async(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]
