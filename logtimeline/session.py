"""Spark session setup and tuning for this package's jobs. The settings do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, these timestamps carry statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single ingest run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Spark renders the plan for listeners after every AQE update, and the default mode is verbose.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "256k",
    # Listing local folders on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # No job adds classes to its session, so class loader isolation is unnecessary.
    "spark.sql.artifact.isolation.enabled": "false",
    # The default writes a checksum file beside each file, which doubles the cost of small files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("logtimeline").config(map=SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults without overriding the user's settings."""
    sc = spark.sparkContext
    # Otherwise the file source launches one listing task per file in a micro-batch.
    defaults = {"sources.parallelPartitionDiscovery.parallelism": sc.defaultParallelism}
    if sc.master.startswith("local"):
        # Every state partition is checkpointed in each micro-batch, and Spark never coalesces them.
        defaults["shuffle.partitions"] = sc.defaultParallelism
        # On a local disk, the default manager spawns several processes for each file it writes.
        defaults["streaming.checkpointFileManagerClass"] = (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        )
    with sql_defaults(spark, defaults):
        yield


@contextmanager
def sql_defaults(spark: SparkSession, wanted: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply the given `spark.sql.*` settings, skipping any that are already set."""
    with ExitStack() as stack:
        for suffix, value in wanted.items():
            key = f"spark.sql.{suffix}"
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield
