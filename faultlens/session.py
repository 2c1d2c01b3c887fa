"""Spark session creation and default configuration for faultlens jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every micro-batch runs the same stages; the default codegen cache is too small to hold them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, every streaming query recompiles its code and starts new Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The settings affect performance only, not query results."""
    builder = SparkSession.builder.appName("faultlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_conf_default(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Set a performance-only config for the duration of the context, unless it is already set."""
    with _conf_lock:
        was_unset = spark.conf.get(key, None) is None
        if was_unset:
            spark.conf.set(key, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)
