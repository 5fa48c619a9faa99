"""Upsert traffic batches into existing counter and alert tables.

Upserts are idempotent: the store records the ID of each applied batch and skips repeats. Only
the daily partitions affected by a batch are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, isnull, lit

from wireloom.domain.flows import flows, aggregate_minute_counters
from wireloom.domain.scans import (
    ALERT_KEY,
    ALERT_KEY_SCHEMA,
    DEFAULT_RULES,
    GROUP_KEY,
    ScanRules,
    count_groups,
    explode_scan_groups,
    parse_scan_records,
)
from wireloom.functions.columns import sum_columns
from wireloom.functions.times import DAY
from wireloom.operators.sequences import Sequences
from wireloom.operators.skew import null_safe_join, lookup_join
from wireloom.sinks.store import Store, Transaction
from wireloom.sinks.tables import TimePartitioner, Table, combine_by_key
from wireloom.sources.records import POSITION_COLUMNS, POSITION_SCHEMA
from wireloom.sources.tables import read_table, table_path
from wireloom.workspace import checkpoint, measure

FLOW_COUNTERS = Table(
    "netflow",
    "minute_start bigint, direction string, sip string, proto string, flow bigint, "
    "sessions bigint, stored_id bigint, raised boolean",
    combine_by_key(
        *("minute_start", "direction", "sip", "proto"),
        flow="sum",
        sessions="sum",
        stored_id="min",
        raised="bool_or",
    ),
    TimePartitioner("minute_start", DAY),
)
NUMBERED_SCANS = Table(
    "alert_portscan",
    f"{ALERT_KEY_SCHEMA}, scan_id bigint, stored_id bigint, hits bigint, added bigint",
    combine_by_key(*ALERT_KEY, scan_id="min", stored_id="min", hits="sum", added="sum"),
    TimePartitioner("bucket_start", DAY),
)
EVIDENCE_POSITIONS = Table(
    "scan_evidence_positions", f"scan_id bigint, {POSITION_SCHEMA}"
)


def load_flow_counters(store: Store, existing: DataFrame) -> bool:
    """Import an existing counter table, merging rows with the same key."""
    counters = existing.fillna(0, ["flow", "sessions"]).selectExpr(
        "*", "counter_id AS stored_id", "false AS raised"
    )
    return store.apply_once(
        "stored counters", lambda txn: txn.merge(FLOW_COUNTERS, counters)
    )


def upsert_flow_counters(store: Store, messages: DataFrame, batch_id: str) -> bool:
    """Increment existing counters and insert new ones. Return False if already applied."""

    def apply_batch(txn: Transaction) -> None:
        counters = checkpoint(aggregate_minute_counters(flows(messages)))
        increments = counters.selectExpr("*", "NULL AS stored_id", "true AS raised")
        txn.merge(FLOW_COUNTERS, increments)

    return store.apply_once(f"counters of {batch_id}", apply_batch)


def load_scan_alerts(store: Store, existing: DataFrame) -> bool:
    """Import an existing scan alert table, merging rows with the same key under the lowest ID."""

    def import_alerts(txn: Transaction) -> None:
        txn.merge(
            NUMBERED_SCANS,
            existing.selectExpr("*", "scan_id AS stored_id", "0 AS added"),
        )
        # Evidence may still reference the IDs of merged duplicates, so those are never reused.
        txn.notes["last_scan_id"] = existing.agg(F.max("scan_id")).first()[0] or 0

    return store.apply_once("stored scan alerts", import_alerts)


def upsert_scan_alerts(
    store: Store, messages: DataFrame, batch_id: str, rules: ScanRules = DEFAULT_RULES
) -> bool:
    """Upsert an alert for each scan in ``messages`` and append evidence linked by ``scan_id``."""

    def apply_batch(txn: Transaction) -> None:
        members = explode_scan_groups(parse_scan_records(messages, rules))
        members = checkpoint(members.select(*POSITION_COLUMNS, *GROUP_KEY))
        firing_groups = checkpoint(count_groups(members).where(rules.fires("hits")))
        alerts = _with_scan_ids(
            firing_groups.groupBy(*ALERT_KEY).agg(*sum_columns("hits")), txn
        )
        txn.merge(
            NUMBERED_SCANS, alerts.selectExpr("*", "NULL AS stored_id", "hits AS added")
        )
        scan_ids = null_safe_join(
            firing_groups.drop("hits"), alerts.drop("hits"), ALERT_KEY, "inner"
        )
        txn.add(EVIDENCE_POSITIONS, lookup_join(members, scan_ids, GROUP_KEY))

    return store.apply_once(f"scans of {batch_id}", apply_batch)


def _with_scan_ids(alerts: DataFrame, txn: Transaction) -> DataFrame:
    """Add ``scan_id``, reusing the stored ID for each alert key or assigning the next one."""
    store = txn.store
    last_id = txn.notes.get("last_scan_id", 0)
    existing = store.read(NUMBERED_SCANS, NUMBERED_SCANS.parts_of(alerts))
    joined = null_safe_join(
        alerts, existing.select(*ALERT_KEY, "scan_id"), ALERT_KEY, "left"
    )
    numbered = measure(
        Sequences.of(joined, [], ALERT_KEY, hot=True)
        .with_running_sum("new_no", isnull("scan_id").cast("int"))
        .with_columns(scan_id=coalesce("scan_id", col("new_no") + last_id))
        .rows.drop("new_no"),
        last_id=F.max(greatest("scan_id", lit(last_id))),
    )
    txn.notes["last_scan_id"] = numbered.metrics["last_id"] or last_id
    return numbered.rows


def netflow_counter_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored traffic into the existing minute counters and return the merged table."""
    store = Store.scratch(spark, "flow_counters")
    load_flow_counters(store, read_table(spark, data_dir, "stored_flow_counters"))
    messages = read_table(spark, data_dir, "traffic_messages")
    upsert_flow_counters(store, messages, table_path(data_dir, "traffic_messages"))
    outcome = "if(stored_id IS NULL, 'inserted', if(raised, 'updated', 'kept'))"
    return store.read(FLOW_COUNTERS).withColumn("outcome", expr(outcome)).drop("raised")


def scan_alert_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scans from the stored traffic into the existing alerts and return the merged table."""
    store = Store.scratch(spark, "scan_alerts")
    load_scan_alerts(store, read_table(spark, data_dir, "stored_scan_alerts"))
    messages = read_table(spark, data_dir, "traffic_messages")
    upsert_scan_alerts(store, messages, table_path(data_dir, "traffic_messages"))
    return store.read(NUMBERED_SCANS)
