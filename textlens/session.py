"""Recommended Spark session settings. None of them affects query results."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Adaptive query execution sizes shuffle partitions and handles skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text processing is expensive per byte, so small shuffles should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Micro-batches and training loops reuse a few hundred generated classes; cache them to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running applications.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unattended jobs do not need to open a UI port; an event log holds the same information.
    "spark.ui.enabled": "false",
}


def session_builder(name: str = "textlens") -> SparkSession.Builder:
    """Return a session builder with :data:`RECOMMENDED_SETTINGS`, which callers can configure further."""
    return SparkSession.builder.appName(name).config(map=RECOMMENDED_SETTINGS)
