"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a file or a directory."""

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from wireloom.session import apply_scan_defaults

# Stored timestamps are timezone-naive UTC. Reading them as timestamp_ltz preserves their epoch
# value regardless of the session time zone.
MESSAGE_SCHEMA = (
    "msg_offset bigint, topic string, msg_partition int, arrived_at timestamp_ltz, "
    "msg_key string, payload string"
)

SCHEMAS = {
    "traffic_messages": MESSAGE_SCHEMA,
    "alert_messages": MESSAGE_SCHEMA,
    "job_logs": "job string, logged_at string, log_level string, func string, message string",
    "health_checks": (
        "watch_id bigint, job string, checked_at timestamp_ltz, listing string, sink_max_id bigint"
    ),
    "host_labels": "host string, host_label string, labelled_at timestamp_ltz",
    "stored_offsets": "reader_name string, next_offset bigint",
    "stored_class_counts": "engine string, day_start bigint, alert_class string, alerts bigint",
    "stored_flow_counters": (
        "counter_id bigint, minute_start bigint, direction string, sip string, proto string, "
        "flow bigint, sessions bigint"
    ),
    "stored_scan_alerts": (
        "scan_id bigint, bucket_start bigint, conntype string, host string, scantype string, "
        "hits bigint"
    ),
    "stored_alerts": (
        "alert_id bigint, target_table string, alert_time bigint, alert_class string, "
        "severity int, src_ip string, dest_ip string, dest_port int, detail string, verdict string"
    ),
    "alert_edits": (
        "edit_id bigint, alert_id bigint, edit_kind string, target_table string, "
        "alert_time bigint, alert_class string, severity int"
    ),
}

# Jobs cache each micro-batch while writing it, so batch size is bounded even with no message limit.
_BATCH_BYTES_PER_CORE = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_scan_defaults(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files from a directory as they arrive, or replay a single file."""
    apply_scan_defaults(spark)
    max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    # Spark can only stream a single file if its path is a glob pattern.
    return reader.parquet(re.sub(r"[.]parquet\Z", "[.]parquet", path))


def read_lines(spark: SparkSession, base_dir: str, **partition_types: str) -> DataFrame:
    """Read each ``line`` and its ``file_name`` from Hive-style partitioned text files.

    ``partition_types`` maps partition columns to their types. These columns are present even if
    the directory is empty.
    """
    lines = spark.read.text(base_dir, lineSep="\n")
    partition_exprs = [
        f"CAST({name if name in lines.columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in partition_types.items()
    ]
    return lines.selectExpr(
        *partition_exprs, "_metadata.file_path AS file_name", "value AS line"
    )


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Inline a few rows in the query plan; ``createDataFrame`` would start Python workers."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.sql("SELECT 1").select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )
