"""SparkSession setup with this library's default configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Large writes have two output partitions, such as train and test. Concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # Training reruns more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with externally created sessions."""
    builder = SparkSession.builder.appName("ledgersift").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
