"""Spark session setup, configuration and utilities shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from datetime import UTC, datetime
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Duplicate keys are valid JSON (the last value is used), but Spark rejects them by default.
ALLOW_DUPLICATE_JSON_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so whole-stage codegen is slower past this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each load or batch reuses the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes the rules slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    ALLOW_DUPLICATE_JSON_KEYS_CONF: "true",
}

# Sequence and graph operators count their input first, and use multiple tasks above this row count.
SINGLE_TASK_ROWS_CONF = "spark.ticketmill.oneTaskRows"
_DEFAULT_SINGLE_TASK_ROWS = 50_000


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("ticketmill")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting, restoring its previous value when the block exits."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_single_task_rows(spark: SparkSession) -> int:
    """Return the session's ``SINGLE_TASK_ROWS_CONF`` setting."""
    return int(spark.conf.get(SINGLE_TASK_ROWS_CONF, str(_DEFAULT_SINGLE_TASK_ROWS)))


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``(FileSystem, Path)`` for ``path``, using the session's credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def run_in_parallel(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], max_workers: int = 4
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        wrapped_jobs = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        return [future.result() for future in futures]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
