"""Helpers for creating Spark sessions and running concurrent jobs within a session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")
R = TypeVar("R")


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the CLI. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("tabulark").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def child_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the SQL config of `spark` plus `overrides`, without modifying `spark`."""
    child = spark.newSession()
    inherited_conf = child.conf.getAll
    for key, value in spark.conf.getAll.items() - inherited_conf.items():
        # The config may include application-level settings that cannot be changed per session.
        with suppress(AnalysisException):
            child.conf.set(key, value)
    for key, value in overrides.items():
        child.conf.set(key, value)
    return child


def iter_job_results(
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> Iterator[R]:
    """Run `job` on every item as concurrent Spark jobs and yield the results in input order.

    Iterative fits and small writes leave executors idle between stages, so concurrent jobs improve utilization.
    Each job inherits the caller's job group and scheduler pool. A failure cancels the jobs that have not started.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        for future in [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def map_jobs(spark: SparkSession, job: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """Run `job` on every item concurrently and return the results in input order."""
    return list(iter_job_results(spark, job, items))


def run_jobs(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return the results in input order."""
    return map_jobs(spark, lambda job: job(), jobs)
