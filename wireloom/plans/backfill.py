"""Backfill a typed flow table from archived JSON Lines files.

The archive is partitioned by topic and hour: ``topic=<name>/arrival_hour=<epoch seconds>``.
"""

import logging

from pyspark.sql.functions import col

from wireloom.domain.flows import FLOW_TOPICS, filter_finished_flows
from wireloom.functions.times import HOUR
from wireloom.sinks.store import Store
from wireloom.sinks.tables import TimePartitioner, Table
from wireloom.sources.fields import connection_fields
from wireloom.sources.records import (
    parse_lines,
    prune_raw_lines,
    count_total_and_invalid,
    filter_invalid_lines,
    filter_valid_lines,
)
from wireloom.sources.tables import read_lines

log = logging.getLogger(__name__)

_BY_HOUR = TimePartitioner("arrival_hour", HOUR, trusted=True)
BACKFILLED_FLOWS = Table(
    "flows",
    "topic string, arrival_hour bigint, proto string, sip string, dip string, flow_up bigint, "
    "flow_down bigint, end_time bigint",
    division=_BY_HOUR,
)
FILE_QUARANTINE = Table(
    "file_quarantine",
    "topic string, arrival_hour bigint, file_name string, reason string, line string",
    division=_BY_HOUR,
)


def backfill(store: Store, archive_path: str, start_hour: int, end_hour: int) -> None:
    """Load the hourly partitions from ``start_hour`` to ``end_hour`` inclusive, in epoch seconds.

    Overwrites those partitions in the flow and quarantine tables; other partitions are unchanged.
    """
    if start_hour % HOUR or end_hour < start_hour:
        raise ValueError("the range must begin at a full hour and not end before it")
    hours = range(start_hour, end_hour + 1, HOUR)
    fields = connection_fields(
        "proto",
        "sip",
        "dip",
        "end_time",
        flow_up="ConnSt.FlowUp",
        flow_down="ConnSt.FlowDown",
    )
    raw_lines = (
        read_lines(store.spark, archive_path, topic="string", arrival_hour="bigint")
        .where(col("topic").isin(*FLOW_TOPICS))
        .where(col("arrival_hour").between(start_hour, end_hour))
    )
    with store.transaction() as txn:
        parsed_lines = txn.cache(prune_raw_lines(parse_lines(raw_lines, fields)))
        log.info(
            "backfilling %d lines, of which %d are quarantined",
            *count_total_and_invalid(parsed_lines)
        )
        txn.replace(
            BACKFILLED_FLOWS,
            filter_finished_flows(filter_valid_lines(parsed_lines)),
            hours,
        )
        txn.replace(FILE_QUARANTINE, filter_invalid_lines(parsed_lines), hours)
