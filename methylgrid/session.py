"""Spark session builders configured for methylation jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master passed to ``spark-submit``."""
    merged_settings = {**COMMON_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("methylgrid")
        .config(map=merged_settings)
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(256 << 10),
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_settings, **(settings or {})})
