"""Offsets that the jobs save in the database, one row per job and topic partition."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, when

from wireloom.domain.engines import ENGINES
from wireloom.domain.flows import FLOW_TOPICS
from wireloom.domain.scans import SCAN_TOPICS
from wireloom.sources.feeds import ALERT, TRAFFIC, Offsets

UNKNOWN_OFFSET = -1

# Topics consumed by each job, keyed by feed and then by the job's name in the offset table.
READERS = {
    ALERT: {engine.name.lower(): engine.topics for engine in ENGINES},
    TRAFFIC: {"netflow": FLOW_TOPICS, "portscan": SCAN_TOPICS},
}


def with_readers(df: DataFrame, feed: str) -> DataFrame:
    """Explode to one row per ``reader`` of the topic and add the per-partition ``reader_name``."""
    readers = [
        when(col("topic").isin(*topics), reader)
        for reader, topics in READERS[feed].items()
    ]
    exploded_df = df.withColumn("reader", explode(array(*readers))).where(
        "reader IS NOT NULL"
    )
    return exploded_df.withColumn(
        "reader_name", concat("reader", "topic", "msg_partition")
    )


def get_reader_partitions(messages: DataFrame, feed: str) -> DataFrame:
    """Return the ``reader_name`` and offset range for each ``reader`` and non-empty partition."""
    offset_range = F.min("msg_offset").alias("first_offset"), end_offset()
    return with_readers(
        messages.groupBy("topic", "msg_partition").agg(*offset_range), feed
    )


def end_offset() -> Column:
    """Return an aggregate for the offset to commit: the last message's offset plus one."""
    return (F.max("msg_offset") + 1).alias("end_offset")


def get_latest_saved_offsets(stored_offsets: DataFrame) -> DataFrame:
    """Deduplicate by ``reader_name``, keeping the highest offset as ``saved_offset``."""
    return stored_offsets.groupBy("reader_name").agg(
        F.max("next_offset").alias("saved_offset")
    )


def collect_offsets(partitions: Iterable[tuple], column: str) -> Offsets:
    """Return the offsets in ``column`` keyed by topic and partition, as sources expect them."""
    offsets: Offsets = {}
    for row in partitions:
        offsets.setdefault(row.topic, {})[str(row.msg_partition)] = getattr(row, column)
    return offsets


def flatten_offsets(offsets: Offsets) -> list[tuple[str, int, int]]:
    """Return sorted ``(topic, partition, offset)`` tuples."""
    return sorted(
        (topic, int(partition), offset)
        for topic, partitions in offsets.items()
        for partition, offset in partitions.items()
    )


def furthest(*offset_maps: Offsets) -> Offsets:
    """Merge ``offset_maps``, keeping the highest offset for each topic partition."""
    merged: Offsets = {}
    for offsets in offset_maps:
        for topic, partitions in offsets.items():
            topic_offsets = merged.setdefault(topic, {})
            for partition, offset in partitions.items():
                topic_offsets[partition] = max(
                    offset, topic_offsets.get(partition, offset)
                )
    return merged
