"""SparkSession setup for the CLI, and helpers for scoped configuration, caching and concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The same plans recur across loads and batches; these two settings let Spark reuse their compiled code.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("playmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Return a new session with the same runtime config plus `overrides`, leaving other jobs unaffected."""
    new_session = spark.newSession()
    inherited_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    for name, value in {**inherited_conf, **overrides}.items():
        new_session.conf.set(name, value)
    return new_session


def file_isolated_session(spark: SparkSession) -> SparkSession:
    """Return a session where each task reads at most one file, keeping disjoint ranges in separate partitions."""
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    overrides = {
        "spark.sql.files.openCostInBytes": max_partition_bytes,
        "spark.sql.files.maxPartitionNum": 2**31 - 1,
    }
    return with_settings(spark, overrides)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def in_background(
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Submit independent Spark jobs concurrently and yield their futures. Wait for all jobs on exit."""
    jobs = list(jobs)
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        yield [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently to use idle cores, and return their results in input order."""
    with in_background(spark, jobs) as futures:
        return [future.result() for future in futures]
