"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    # Read nanosecond timestamps in trip files as longs; the trip reader converts them.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Each task writes only a few request month partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Keep streaming state on disk, since the counts per zone and hour are never evicted.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit.

    ``settings`` and any cluster or spark-submit config take precedence over ``SQL_DEFAULTS``.
    """
    builder = SparkSession.builder.appName("hailscope")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    existing_conf = spark.conf.getAll
    defaults = {
        **SQL_DEFAULTS,
        "spark.sql.shuffle.partitions": str(_shuffle_partitions(spark)),
    }
    for name, value in defaults.items():
        if name not in existing_conf:
            spark.conf.set(name, value)
    return spark


def _shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count: one per core locally, more on a cluster for AQE to coalesce."""
    sc = spark.sparkContext
    cores = sc.defaultParallelism
    return cores if sc.master.startswith("local") else max(200, 4 * cores)
