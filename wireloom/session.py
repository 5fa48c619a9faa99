"""Spark session configuration tuned for JSON-heavy telemetry.

These settings only affect performance; the library gives the same results in any session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Payloads compress more than 10x and parsing is the main cost, so input partitions must be
# smaller than Spark's default, or most cores stay idle.
SCAN_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
}
SETTINGS = {
    **SCAN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Concurrent jobs reuse the same few hundred generated classes in every batch.
    # With isolated class loaders, each stream would have to compile them separately.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Batches are only cached for seconds, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every Column call and rendering full plans for listeners
    # both slow down micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}
# Parsing allocates many short-lived objects, which parallel GC with a large heap collects fastest.
_PARALLEL_GC_OPTIONS = (
    "-XX:+UseParallelGC -XX:InitialRAMPercentage=12 -XX:MetaspaceSize=512m"
)
# Without its native library, Hadoop spawns several processes for each local file it creates or
# renames. These settings reduce the number and cost of those processes.
_LOCAL_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.driver.defaultJavaOptions": (
        f"-Djdk.lang.Process.launchMechanism=vfork {_PARALLEL_GC_OPTIONS}"
    ),
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "wireloom", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the default settings and any ``overrides``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(
        overrides={**_LOCAL_SETTINGS, **parallelism_settings, **(overrides or {})}
    )


def apply_scan_defaults(spark: SparkSession) -> None:
    """Apply any :data:`SCAN_SETTINGS` not already set on an externally created session."""
    for name, value in SCAN_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
