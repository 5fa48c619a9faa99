"""Publishing, collecting and archiving of job log entries.

The streams use Spark's built-in file sink, whose metadata log guarantees exactly-once output
across restarts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    octet_length,
    regexp_extract,
    sha1,
    substring,
    to_json,
    upper,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wireloom.functions.columns import coalesce_zero, translate
from wireloom.functions.logs import LEVELS, level_number, format_log_line
from wireloom.functions.times import parse_clock_text
from wireloom.operators.skew import row_salt
from wireloom.session import get_shuffle_partitions
from wireloom.sources.feeds import MessageSource, Subscription
from wireloom.sources.tables import SCHEMAS, read_lines, stream_table
from wireloom.workspace import new_scratch_path

DEFAULT_LEVELS = dict.fromkeys(("IDS", "VDS", "WAF", "FLOW", "SCAN"), "WARNING")
# Timestamp, log level, function name and message, separated by single spaces.
_LOG_LINE_PATTERN = r"(?s)\A(.{19}) ([^ ]*) ([^ ]*) (.*)\z"
_COLLECTED_SCHEMA = (
    "log_topic string, log_date string, log_hour int, log_time bigint, log_level string, "
    "func string, message string, line string"
)


def format_log_messages(
    entries: DataFrame, levels: Mapping[str, str] = DEFAULT_LEVELS
) -> DataFrame:
    """Format entries at or above their job's log level as JSON strings in ``value``."""
    min_levels = {job.upper(): LEVELS[level.upper()] for job, level in levels.items()}
    json_array = to_json(
        array(format_log_line("logged_at", "log_level", "func", "message"))
    )
    return (
        entries.withColumns(
            {"level_no": level_number("log_level"), "listed": json_array}
        )
        .where(col("level_no") >= translate(upper("job"), min_levels))
        .selectExpr(
            "concat(lower(upper(job)), '-log') AS log_topic",
            "level_no",
            "substring(listed, 2, length(listed) - 2) AS value",
        )
    )


def publish_to_folders(messages: DataFrame, base_dir: str) -> DataStreamWriter:
    """Build a text writer for :func:`format_log_messages` output, with one directory per topic."""
    writer = messages.writeStream.format("text").partitionBy("log_topic", "level_no")
    return writer.options(
        path=f"{base_dir}/topics", checkpointLocation=f"{base_dir}/checkpoint"
    )


def build_kafka_log_writer(
    messages: DataFrame, brokers: str, base_dir: str, connector: str = "kafka"
) -> DataStreamWriter:
    """Build a Kafka writer for :func:`format_log_messages` output.

    Delivery is at-least-once: a batch may be resent after a failure.
    """
    keyed = messages.selectExpr(
        "log_topic AS topic", "CAST(level_no AS string) AS key", "value"
    )
    writer = keyed.writeStream.format(connector).option(
        "kafka.bootstrap.servers", brokers
    )
    return writer.option("checkpointLocation", f"{base_dir}/checkpoint")


def read_published_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    published = read_lines(
        spark, f"{base_dir}/topics", log_topic="string", level_no="int"
    )
    return published.select(
        "log_topic", "level_no", _decode_json_string("line").alias("line")
    )


def read_log_stream_from_folders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``log_topic`` and ``value`` from the output of :func:`publish_to_folders`."""
    reader = spark.readStream.schema("value string, log_topic string, level_no int")
    return reader.text(f"{base_dir}/topics", lineSep="\n").select("log_topic", "value")


def read_log_stream_from_topics(
    spark: SparkSession, source: MessageSource
) -> DataFrame:
    """Stream ``log_topic`` and ``value`` from a broker's five log topics."""
    topics = [f"{job.lower()}-log" for job in DEFAULT_LEVELS]
    messages = source.stream(spark, Subscription("log", topics, "log_collector"))
    return messages.selectExpr("topic AS log_topic", "payload AS value")


def build_log_collector_writer(messages: DataFrame, base_dir: str) -> DataStreamWriter:
    """Build a writer that parses published lines and partitions them by topic, date and hour.

    Malformed lines are kept with null fields. Messages that are not JSON strings are also kept.
    """
    timestamp_str = regexp_extract("line", _LOG_LINE_PATTERN, 1)
    fields = {
        "log_date": substring("line", 1, 10),
        "log_hour": substring("line", 12, 2).try_cast("int"),
        **{
            name: regexp_extract("line", _LOG_LINE_PATTERN, group)
            for group, name in enumerate(("log_level", "func", "message"), 2)
        },
    }
    lines = (
        messages.select(
            "log_topic", coalesce(_decode_json_string("value"), "value").alias("line")
        )
        .withColumn("log_time", parse_clock_text(timestamp_str))
        .withColumns(
            {name: when(isnotnull("log_time"), expr) for name, expr in fields.items()}
        )
    )
    return _build_archive_writer(lines, ["log_topic", "log_date", "log_hour"], base_dir)


def read_collected_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the collector's archive. Filters on topic, date or hour use partition pruning."""
    lines = spark.read.schema(_COLLECTED_SCHEMA).parquet(f"{base_dir}/entries")
    return lines.select(*StructType.fromDDL(_COLLECTED_SCHEMA).names)


def _decode_json_string(column: str) -> Column:
    return F.expr(f"get(from_json(concat('[', {column}, ']'), 'array<string>'), 0)")


def _build_archive_writer(
    entries: DataFrame, partition_cols: Sequence[str], base_dir: str
) -> DataStreamWriter:
    # Salted range partitioning keeps a low-volume hour in a single file while spreading a
    # high-volume hour across many tasks.
    salted = entries.withColumn("scatter", row_salt(entries))
    num_partitions = get_shuffle_partitions(entries.sparkSession)
    repartitioned = salted.repartitionByRange(
        num_partitions, *partition_cols, "scatter"
    ).drop("scatter")
    writer = repartitioned.writeStream.format("parquet").partitionBy(*partition_cols)
    return writer.options(
        path=f"{base_dir}/entries", checkpointLocation=f"{base_dir}/checkpoint"
    )


def _normalize_job_name() -> Column:
    return F.expr("coalesce(nullif(lower(job), ''), 'unknown')")


def build_log_archive_writer(entries: DataFrame, base_dir: str) -> DataStreamWriter:
    """Build a writer that archives all entries, partitioned by job and event date and hour."""
    valid_timestamp = when(parse_clock_text("logged_at").isNotNull(), col("logged_at"))
    # The job name comes from the log entry, so it may not be a valid directory name.
    is_path_safe = _normalize_job_name().rlike(r"\A[a-z0-9_-]{1,64}\z")
    partition_cols = {
        "job_folder": when(is_path_safe, _normalize_job_name()).otherwise(
            sha1(_normalize_job_name())
        ),
        "log_date": substring(valid_timestamp, 1, 10),
        "log_hour": substring(valid_timestamp, 12, 2).cast("int"),
    }
    return _build_archive_writer(
        entries.withColumns(partition_cols), list(partition_cols), base_dir
    )


def summarize_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return the archive's entry count, message bytes and time range per job and hour."""
    schema = f"{SCHEMAS['job_logs']}, job_folder string, log_date string, log_hour int"
    entries = spark.read.schema(schema).parquet(f"{base_dir}/entries")
    return entries.groupBy(
        _normalize_job_name().alias("job_name"), "log_date", "log_hour"
    ).agg(
        count("*").alias("entries"),
        F.sum(coalesce_zero(octet_length("message"))).alias("message_bytes"),
        F.min(parse_clock_text("logged_at")).alias("first_time"),
        F.max(parse_clock_text("logged_at")).alias("last_time"),
    )


def job_log_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored log entries of level WARNING and above; return the published lines."""
    base_dir = new_scratch_path(spark, "log_topics")
    writer = publish_to_folders(
        format_log_messages(stream_table(spark, data_dir, "job_logs")), base_dir
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_published_logs(spark, base_dir)


def job_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored log entries and return a summary of each archive partition."""
    base_dir = new_scratch_path(spark, "log_archive")
    writer = build_log_archive_writer(
        stream_table(spark, data_dir, "job_logs"), base_dir
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return summarize_archive(spark, base_dir)
