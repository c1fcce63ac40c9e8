"""SparkSession setup with defaults tuned for these jobs. Every job can also run in a caller-provided session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single feature build generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # HotSpot does not JIT-compile methods above this size, which a projection of 70 to 100 feature columns can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Avoid sort-based writes and aggregation: a task writes only a few verdict or period partitions
    # and holds only a few thousand small sketches.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. ``master`` defaults to the one passed to ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("wattloom").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. They apply to all threads of the session, so must not affect results."""
    original_settings = {
        key: original
        for key, value in settings.items()
        if (original := spark.conf.get(key)) != value
    }
    try:
        for key in original_settings:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, original in original_settings.items():
            spark.conf.set(key, original)
