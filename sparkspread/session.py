"""SparkSession factory with the recommended settings for these jobs.

Results do not depend on these settings, so every function also works with a caller-provided session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One benchmark grade can account for a third of a table, so split skewed join partitions even
    # at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sorted prices take only a few shuffle bytes per row, so Spark's default 1 MB minimum leaves cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Without this, a cached batch keeps every shuffle partition regardless of its row count.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike legacy INT96, this encoding has statistics that allow predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("sparkspread").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
