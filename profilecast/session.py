"""Spark session configuration and concurrent execution of actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def create_session_builder(app_name: str = "profilecast") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The settings do not affect query results.

    The master and resources are configured through ``spark-submit``.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Speculative execution of an upload task would post duplicate batches.
        .config("spark.speculation", "false")
        # Waves and micro-batches rerun the same plans, whose generated code exceeds the default cache.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Recording the Python call site of every column costs more than planning the query.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
