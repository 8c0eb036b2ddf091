"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Target partition size, small enough for one task to sort or hash efficiently.
ROWS_PER_TASK = 250_000

# Performance tuning only; these settings don't affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM doesn't JIT-compile larger methods, so avoid generating them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Fact tables have one partition per month, too few to justify a distributed listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings and any ``overrides``."""
    config = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("starsmith").config(map=config).getOrCreate()


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently, so small jobs can use cores left idle by large ones.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in actions]
    return [future.result() for future in futures]


@contextmanager
def in_background(
    spark: SparkSession, action: Callable[[], T]
) -> Iterator[Callable[[], T]]:
    """Run an action in a background thread and yield a callable that awaits its result or error."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        ).result


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core and caps tasks at about ``ROWS_PER_TASK`` rows."""
    return max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK + 1)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_values.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
