"""SparkSession configuration and helpers for running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if doing so adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each bucket is a single sorted file, so bucketed joins can skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Micro-batches repeat the same plans, which need more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_THREADS = 6


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` to let ``spark-submit`` set it."""
    builder = SparkSession.builder.appName("basketcast")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def derived_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the current config plus ``overrides``, isolated from other threads."""
    session = spark.newSession()
    runtime_settings = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in (*runtime_settings, *overrides.items()):
        session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run independent tasks in a thread pool and return their results in submission order.

    Each task inherits the caller's Spark job group, tags and scratch scope.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
