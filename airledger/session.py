"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, with `settings` overriding the default config."""
    builder = SparkSession.builder.appName("airledger")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Split skewed join partitions even if that adds a downstream shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Capturing the call site of a column expression costs more than building the expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A batch or streaming micro-batch runs more distinct stages than the default cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return builder.config(map=defaults | (settings or {})).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value that has no per-call option in Spark."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def concurrent_partition_writers(
    spark: SparkSession, folders: int
) -> AbstractContextManager[None]:
    """Make partitioned writes keep a file open per partition instead of sorting each task's rows.

    A task that sees more than `folders` output partitions falls back to sorting its remaining rows.
    """
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", folders + 1)
