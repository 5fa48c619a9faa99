"""Resolves a job's starting offset in each partition and splits its input into batches."""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from wireloom.domain.offsets import (
    UNKNOWN_OFFSET,
    collect_offsets,
    end_offset,
    get_latest_saved_offsets,
)
from wireloom.operators.sequences import Sequences
from wireloom.sinks.tables import Table, combine_by_key
from wireloom.sources.feeds import (
    BatchLimit,
    Offsets,
    PartitionBounds,
    start_offset_filter,
)
from wireloom.sources.records import POSITION_COLUMNS
from wireloom.sources.tables import SCHEMAS

PARTITION_KEY = ("topic", "msg_partition")
START_POINT_SCHEMA = (
    "reader string, topic string, msg_partition int, saved_offset bigint, resumed boolean, "
    "start_offset bigint, end_offset bigint"
)

INTAKE = Table(
    "intake",
    "batch_id bigint, topic string, msg_partition int, messages bigint, first_offset bigint, "
    "end_offset bigint, lines bigint, quarantined bigint",
)
READER_OFFSETS = Table(
    "reader_offsets",
    SCHEMAS["stored_offsets"],
    combine_by_key("reader_name", next_offset="max"),
)
# Records failed resumes. Messages between the saved offset and the start offset were never read.
SKIPPED_OFFSETS = Table("skipped_offsets", f"{START_POINT_SCHEMA}, skipped_at bigint")


class StartPoint(NamedTuple):
    reader: str
    topic: str
    msg_partition: int
    saved_offset: int | None
    resumed: bool
    start_offset: int
    end_offset: int


def start_points(
    reader: str,
    partitions: Sequence[PartitionBounds],
    committed_offsets: Offsets,
    offset_table: DataFrame | None,
    fall_back_to: str,
) -> list[StartPoint]:
    """Resolve start offsets for previously read partitions, or for all if given an offset table.

    ``committed_offsets`` are committed with the job's tables, so they take precedence over
    ``offset_table``. An unknown, expired or out-of-range offset is reset to the partition's
    "newest" or "oldest" offset, according to ``fall_back_to``.
    """
    bounds_by_name = {f"{reader}{p.topic}{p.msg_partition}": p for p in partitions}
    table_offsets = {}
    if offset_table is not None:
        reader_offsets = offset_table.where(col("reader_name").isin(*bounds_by_name))
        table_offsets = dict(get_latest_saved_offsets(reader_offsets).collect())
    points = []
    for name, (topic, partition, first, end, _) in bounds_by_name.items():
        saved_offset = committed_offsets.get(topic, {}).get(
            str(partition), table_offsets.get(name)
        )
        if saved_offset is not None or offset_table is not None:
            resumed = (
                saved_offset not in (None, UNKNOWN_OFFSET)
                and first <= saved_offset <= end
            )
            start = (
                saved_offset
                if resumed
                else {"newest": end, "oldest": first}[fall_back_to]
            )
            points.append(
                StartPoint(reader, topic, partition, saved_offset, resumed, start, end)
            )
    return points


def cut_into_batches(lines: DataFrame, cap: BatchLimit | None) -> list[list[Row]]:
    """Split ``lines`` into batches within ``cap``; return their offset ranges as ``INTAKE`` rows.

    Batches are sized by message count, so offset gaps have no effect. Messages are numbered in
    blocks to avoid sorting a hot partition in a single task.
    """
    full_ranges = _collect_offset_ranges(lines.withColumn("batch_id", lit(0)))
    if not cap or cap.admits([partition.messages for partition in full_ranges]):
        return [full_ranges]
    keys = PARTITION_KEY if cap.per_partition else ()
    numbered = (
        Sequences.of(
            lines.select(*POSITION_COLUMNS, "reason"),
            keys,
            POSITION_COLUMNS[len(keys) :],
            hot=True,
        )
        .with_running_sum("message_no", expr("if(line_no <= 1, 1, 0)"))
        .rows.withColumn("batch_id", expr(f"(message_no - 1) div {cap.messages:d}"))
    )
    batches = itertools.groupby(
        _collect_offset_ranges(numbered), key=lambda row: row.batch_id
    )
    return [list(ranges) for _, ranges in batches]


def in_offset_ranges(ranges: Sequence[Row]) -> Column:
    """Return a predicate matching messages within a batch's offset ranges."""
    starts, ends = (
        collect_offsets(ranges, column) for column in ("first_offset", "end_offset")
    )
    return start_offset_filter(starts) & ~start_offset_filter(ends)


def _collect_offset_ranges(lines: DataFrame) -> list[Row]:
    ranges = lines.groupBy("batch_id", *PARTITION_KEY).agg(
        expr("count_if(line_no <= 1) AS messages"),
        F.min("msg_offset").alias("first_offset"),
        end_offset(),
        count("*").alias("lines"),
        count("reason").alias("quarantined"),
    )
    return sorted(ranges.collect())
