"""Starting offsets and consumer lag per reader, and offset progress per partition."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    unix_seconds,
    when,
)

from wireloom.domain.offsets import (
    UNKNOWN_OFFSET,
    end_offset,
    get_reader_partitions,
    get_latest_saved_offsets,
    with_readers,
)
from wireloom.functions.columns import coalesce_zero
from wireloom.functions.times import HOUR, floor_to
from wireloom.operators.sequences import Sequences
from wireloom.operators.skew import lookup_join
from wireloom.operators.unions import union_all
from wireloom.sinks.store import Store
from wireloom.sources.feeds import ALERT, TRAFFIC
from wireloom.sources.tables import read_table
from wireloom.streaming.intake import READER_OFFSETS
from wireloom.workspace import checkpoint

# Offsets are unique within a partition, so this width also bounds the message count per range.
OFFSET_RANGE = 32_768


def plan_start_offsets(partitions: DataFrame, stored_offsets: DataFrame) -> DataFrame:
    """Choose each reader's starting offset from its saved offset and its partition's end offset.

    A saved offset past the end offset is clamped to it, an unknown one is initialised to the end
    offset (or 0 if that is also unknown), and any other is kept.
    """
    end_offsets = partitions.selectExpr("reader_name", "end_offset AS newest_offset")
    decision_expr = f"""CASE WHEN saved_offset > newest_offset THEN 'clamp'
        WHEN saved_offset = {UNKNOWN_OFFSET} THEN 'insert' ELSE 'keep' END AS decision"""
    start_offset_expr = f"""CASE WHEN decision = 'keep' THEN saved_offset
        WHEN decision = 'insert' AND newest_offset = {UNKNOWN_OFFSET} THEN 0
        ELSE newest_offset END AS start_offset"""
    joined = (
        get_latest_saved_offsets(stored_offsets)
        .join(end_offsets, "reader_name", "full")
        .fillna(UNKNOWN_OFFSET)
    )
    return joined.selectExpr("*", decision_expr).selectExpr("*", start_offset_expr)


def measure_lag(reader_messages: DataFrame, stored_offsets: DataFrame) -> DataFrame:
    """Compute each reader's lag from ``reader_messages``, the output of :func:`with_readers`.

    Messages are counted rather than offsets subtracted, since offsets have gaps. ``lag_seconds``
    is the time from the oldest unread arrival to the latest. A saved offset has ``expired`` if it
    is below the partition's earliest retained offset.
    """
    is_unread = expr("saved_offset IS NULL OR msg_offset >= saved_offset")
    arrival = unix_seconds("arrived_at")
    is_expired = col("saved_offset").between(0, F.min("msg_offset") - 1)
    message_offsets = reader_messages.select("reader_name", "msg_offset", "arrived_at")
    return (
        lookup_join(
            message_offsets,
            get_latest_saved_offsets(stored_offsets),
            ["reader_name"],
            "left",
        )
        .groupBy("reader_name", "saved_offset")
        .agg(
            end_offset(),
            count_if(is_unread).alias("unread_messages"),
            coalesce_zero(F.max(arrival) - F.min(when(is_unread, arrival))).alias(
                "lag_seconds"
            ),
            is_expired.eqNullSafe(True).alias("expired"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Summarise offsets and the gaps preceding them per ``feed``, partition and arrival hour.

    To avoid sorting a whole partition, gaps are detected within each offset range, and then
    between ranges using their hourly summaries.
    """
    partition_key = ["feed", "topic", "msg_partition"]
    range_window = Window.partitionBy(*partition_key, "range").orderBy("msg_offset")
    summaries = (
        messages.withColumn("range", floor_to("msg_offset", OFFSET_RANGE))
        .withColumn("gap", col("msg_offset") - lag("msg_offset").over(range_window) - 1)
        .withColumn("arrival_hour", floor_to(unix_seconds("arrived_at"), HOUR))
        .groupBy(*partition_key, "range", "arrival_hour")
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            end_offset(),
            expr("count_if(gap > 0) AS gaps"),
            coalesce_zero(F.sum("gap")).alias("missing_offsets"),
            expr("bool_or(gap IS NULL) AS opens_range"),
        )
    )
    block = floor_to("first_offset", OFFSET_RANGE**2)
    boundary_gap = coalesce_zero(
        when(col("opens_range"), col("first_offset") - col("reached"))
    )
    return (
        Sequences.in_blocks(summaries, partition_key, ["first_offset"], block)
        .with_running_max("furthest", "end_offset")
        .with_previous(reached="furthest")
        .rows.withColumn("gap", boundary_gap)
        .groupBy(*partition_key, "arrival_hour")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("end_offset").alias("end_offset"),
            expr("sum(gaps) + count_if(gap > 0) AS gaps"),
            expr("sum(missing_offsets + gap) AS missing_offsets"),
        )
    )


def offset_start_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine each reader's starting offset and write the corrected offset table."""
    partitions = union_all(
        get_reader_partitions(read_table(spark, data_dir, f"{feed}_messages"), feed)
        for feed in (TRAFFIC, ALERT)
    )
    stored_offsets = read_table(spark, data_dir, "stored_offsets")
    plan = checkpoint(plan_start_offsets(partitions, stored_offsets))
    with Store.scratch(spark, "offsets").transaction() as txn:
        txn.replace(
            READER_OFFSETS, plan.withColumnRenamed("start_offset", "next_offset")
        )
    return plan


def reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each job's saved offsets lag behind the stored messages."""
    reader_messages = union_all(
        with_readers(read_table(spark, data_dir, f"{feed}_messages"), feed)
        for feed in (TRAFFIC, ALERT)
    )
    return measure_lag(reader_messages, read_table(spark, data_dir, "stored_offsets"))


def offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly offset progress and offset gaps for each partition."""
    messages = union_all(
        read_table(spark, data_dir, f"{feed}_messages").withColumn("feed", lit(feed))
        for feed in (TRAFFIC, ALERT)
    )
    return find_offset_gaps(messages)
