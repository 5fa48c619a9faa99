"""Job health reports: ingestion rates, high-water marks and error summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    regexp_replace,
    split,
    substring_index,
    unix_seconds,
    upper,
    when,
)

from wireloom.domain.engines import ALERT_TABLE_NAMES
from wireloom.functions.columns import sum_columns
from wireloom.functions.logs import LEVELS, level_number
from wireloom.functions.times import HOUR, MICROS_PER_SECOND, floor_to, parse_clock_text
from wireloom.operators.sequences import Sequences
from wireloom.operators.skew import find_hot_keys
from wireloom.operators.unions import union_all
from wireloom.sources.tables import literal_dataframe, read_table

_OFFSET_ENTRY_PATTERN = r"\A[^:]+:[0-9]{1,9}:[0-9]{1,18}\z"
_WATCH_PARTITION_KEY = ("watch_id", "topic", "msg_partition")


def parse_offset_listings(checks: DataFrame) -> DataFrame:
    """Explode each check's offset listing into one row per line, or one row if it has no listing.

    Valid entries have the form ``topic:partition:offset``. For other lines, those columns are null.
    """
    passthrough_cols = [name for name in checks.columns if name != "listing"]
    lines = checks.selectExpr(
        *passthrough_cols, r"posexplode_outer(split(listing, '\n')) AS (pos, line)"
    )
    entry = when(col("line").rlike(_OFFSET_ENTRY_PATTERN), split("line", ":"))
    return lines.withColumn("entry", entry).selectExpr(
        *passthrough_cols,
        "pos + 1 AS line_no",
        "entry[0] AS topic",
        "CAST(entry[1] AS int) AS msg_partition",
        "CAST(entry[2] AS bigint) AS newest_offset",
    )


def partition_by_watch(checks: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checks and whether ``watch_id`` has hot keys.

    Without hot keys, repartition by ``watch_id`` so that all later steps reuse one shuffle.
    """
    has_hot_keys = bool(find_hot_keys(checks, ["watch_id"]))
    return checks if has_hot_keys else checks.repartition("watch_id"), has_hot_keys


def compute_offset_deltas(checks: DataFrame, has_hot_keys: bool) -> DataFrame:
    """Compute the offset delta (``rise``) and ``seconds`` since each partition's previous entry.

    Every check keeps at least one row. Both values are null where there is nothing to compare.
    """
    group_cols = [
        *(name for name in checks.columns if name != "listing"),
        "topic",
        "msg_partition",
    ]
    entries = (
        parse_offset_listings(checks)
        .groupBy(group_cols)
        .agg(F.max("newest_offset").alias("newest_offset"))
    )
    lagged = Sequences.of(
        entries, _WATCH_PARTITION_KEY, ["checked_at"], has_hot_keys
    ).with_previous(earlier_offset="newest_offset", earlier_at="checked_at")
    return lagged.rows.selectExpr(
        *group_cols,
        "newest_offset - earlier_offset AS rise",
        f"(unix_micros(checked_at) - unix_micros(earlier_at)) / {MICROS_PER_SECOND} AS seconds",
    )


def measure_intake(checks: DataFrame) -> DataFrame:
    """Compute the message count and peak rate per monitored partition and hour.

    A decrease in the offset counts as a reset.
    """
    hour_start = floor_to(unix_seconds("checked_at"), HOUR).alias("hour_start")
    listings, has_hot_keys = partition_by_watch(
        checks.select("watch_id", "checked_at", "listing")
    )
    return (
        compute_offset_deltas(listings, has_hot_keys)
        .where("rise IS NOT NULL")
        .groupBy(*_WATCH_PARTITION_KEY, hour_start)
        .agg(
            count("*").alias("steps"),
            expr("count_if(rise < 0) AS resets"),
            expr("sum(greatest(rise, 0)) AS messages"),
            expr("max(rise / seconds) FILTER (WHERE rise >= 0) AS peak_rate"),
        )
    )


def compute_high_water_marks(ids: DataFrame, table_names: Sequence[str]) -> DataFrame:
    """Return the maximum ``id`` and row count per ``table_name``; both are 0 for an empty table."""
    placeholders = literal_dataframe(
        ids.sparkSession,
        [(name, None) for name in table_names],
        "table_name string, id bigint",
    )
    padded_ids = ids.where(col("table_name").isin(*table_names)).unionByName(
        placeholders
    )
    return padded_ids.groupBy("table_name").agg(
        expr("coalesce(max(id), 0) AS max_id"), count("id").alias("row_count")
    )


def summarise_errors(logs: DataFrame) -> DataFrame:
    """Aggregate errors by job, function and the first line of the message with numbers masked."""
    group_cols = ["job_name", "func", "pattern"]
    errors = logs.where(level_number("log_level") >= LEVELS["ERROR"]).select(
        upper("job").alias("job_name"),
        "func",
        regexp_replace(substring_index("message", "\n", 1), "[0-9]+", "#").alias(
            "pattern"
        ),
        parse_clock_text("logged_at").alias("time"),
    )
    hourly_errors = errors.groupBy(*group_cols, floor_to("time", HOUR)).agg(
        count("*").alias("entries"),
        count("time").alias("dated"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return hourly_errors.groupBy(group_cols).agg(
        *sum_columns("entries"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.max("dated").alias("peak_hour_entries"),
    )


def offset_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the broker's offset listings in the health checks into typed rows."""
    checks = read_table(spark, data_dir, "health_checks").drop("sink_max_id").distinct()
    entries = parse_offset_listings(checks).where("topic IS NOT NULL")
    with_epoch_seconds = entries.withColumn("checked_at", unix_seconds("checked_at"))
    return with_epoch_seconds.withColumnRenamed("checked_at", "check_time")


def topic_intake_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive message rates from the health checks, to size the jobs' ingestion rate limits."""
    return measure_intake(read_table(spark, data_dir, "health_checks"))


def table_max_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum id and row count of each output table, for the watchdogs to compare."""
    columns_by_table = {
        "stored_alerts": ("target_table", "alert_id"),
        "stored_flow_counters": (lit("netflow"), "counter_id"),
        "stored_scan_alerts": (lit("alert_portscan"), "scan_id"),
    }
    ids = union_all(
        read_table(spark, data_dir, table).select(*columns).toDF("table_name", "id")
        for table, columns in columns_by_table.items()
    )
    return compute_high_water_marks(
        ids, [*ALERT_TABLE_NAMES, "netflow", "alert_portscan"]
    )


def job_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the errors in the stored job logs, with their time range and peak hourly count."""
    return summarise_errors(read_table(spark, data_dir, "job_logs"))
