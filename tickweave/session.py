"""SparkSession factory with defaults tuned for these jobs.

Results do not depend on these settings: every job also runs in an externally created session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 timestamps have no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Writes to many small partitions are dominated by file-open overhead, so spread them across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing a directory is much faster than launching a task for it.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep the state of watermarked streams off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One cycle of the live job generates more classes than the default cache size of 100; the next cycle reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "tickweave", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. The master and resources are configured through ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**DEFAULT_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )
