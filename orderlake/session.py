"""SparkSession setup for the CLI and tests. The library works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Target size for rebalanced writes. Spark's default produces small files that need compaction.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and micro-batches reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Share one class loader so a streaming query's session doesn't recompile those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every sort and aggregation zeroes an initial page (up to 64 MB by default), even for few rows.
    "spark.buffer.pageSize": "4m",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("orderlake").config(
        map=_DEFAULTS | dict(conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
