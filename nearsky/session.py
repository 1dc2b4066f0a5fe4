"""SparkSession factory for the CLI and scripts. The jobs themselves can run in any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    # Split skewed partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Observations compress well and are costly to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job overflows the default codegen cache, and streams reuse the generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``config``."""
    builder = SparkSession.builder.appName("nearsky").config(
        map={**RECOMMENDED_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
