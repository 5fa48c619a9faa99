"""Joins intrusion alerts to their connections, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from wireloom.domain.engines import IDS
from wireloom.functions.times import floor_to
from wireloom.operators.skew import two_sided_skew_join
from wireloom.sinks.recall import read_rows_by_time
from wireloom.sinks.store import Transaction
from wireloom.sinks.tables import CyclicHourPartitioner, Table
from wireloom.sources.feeds import ALERT, TRAFFIC
from wireloom.sources.fields import connection_fields
from wireloom.sources.records import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    parse_lines,
    split_lines,
)
from wireloom.streaming.runner import StreamJob, run_job_on_stored_messages

MATCH_TOLERANCE_SECONDS = 60
# An alert's tolerance window overlaps exactly two time slots, which allows an equi-join on slot.
_SLOT_SECONDS = 2 * MATCH_TOLERANCE_SECONDS

_KEY = ("sip", "dip", "sport", "dport", "proto", "slot")
_JOIN_KEY_SCHEMA = (
    "sip string, dip string, sport bigint, dport bigint, proto string, slot bigint"
)
_ALERT_FIELDS = {
    "sip": "src_ip",
    "dip": "dest_ip",
    "sport": "src_port",
    "dport": "dest_port",
    "proto": "proto",
    "sent_class": "sent_class",
}
_CONNECTION_POSITION_SCHEMA = (
    "conn_topic string, conn_partition int, conn_offset bigint, conn_line_no int"
)

SEEN_ALERTS = Table(
    "seen_alerts",
    f"{_JOIN_KEY_SCHEMA}, {POSITION_SCHEMA}, alert_class string, alert_time bigint",
    division=CyclicHourPartitioner("slot"),
)
SEEN_CONNECTIONS = Table(
    "seen_connections",
    f"{_JOIN_KEY_SCHEMA}, {_CONNECTION_POSITION_SCHEMA}, time bigint, flow_up bigint, flow_down bigint",
    division=CyclicHourPartitioner("slot"),
)
ALERT_CONNECTIONS = Table(
    "alert_connections",
    f"{POSITION_SCHEMA}, {_CONNECTION_POSITION_SCHEMA}, alert_class string, alert_time bigint, "
    "time_gap bigint, flow_up bigint, flow_down bigint",
)


class AlertConnectionJob(StreamJob):
    """Joins alerts to connections on addresses, ports and protocol, at most a minute apart.

    Each match is written exactly once, by the batch in which its later record arrives.
    """

    name = "alert_connections"
    topics = {ALERT: IDS.topics, TRAFFIC: ()}
    memory_tables = (SEEN_ALERTS, SEEN_CONNECTIONS)
    tables = (ALERT_CONNECTIONS, *memory_tables)

    def parse(self, messages: DataFrame) -> DataFrame:
        fields = connection_fields(*_KEY[:-1], "time", "flow_up", "flow_down")
        fields |= {
            f"alert_{name}": IDS.fields[field] for name, field in _ALERT_FIELDS.items()
        }
        missing_time_reason = f"if(feed = '{ALERT}' AND time IS NULL, 'no_time', NULL)"
        lines = parse_lines(split_lines(messages), fields)
        return lines.withColumn(
            "reason", expr(f"coalesce(reason, {missing_time_reason})")
        )

    def apply(self, records: DataFrame, txn: Transaction) -> None:
        store = txn.store
        alerts = _alerts(records)
        connections = _extract_connections(records)
        txn.add(SEEN_ALERTS, alerts)
        txn.add(SEEN_CONNECTIONS, connections)

        prior_connections = read_rows_by_time(store, SEEN_CONNECTIONS, alerts)
        joined = two_sided_skew_join(
            connections.unionByName(prior_connections), alerts, _KEY
        )
        if not store.is_new(SEEN_ALERTS):
            prior_alerts = read_rows_by_time(store, SEEN_ALERTS, connections)
            joined = joined.unionByName(
                two_sided_skew_join(connections, prior_alerts, _KEY)
            )
        candidates = joined.withColumn("time_gap", expr("alert_time - time"))
        txn.add(
            ALERT_CONNECTIONS,
            candidates.where(F.abs("time_gap") <= MATCH_TOLERANCE_SECONDS),
        )


def _alerts(records: DataFrame) -> DataFrame:
    slots = array(
        *(
            floor_to(col("time") + shift, _SLOT_SECONDS)
            for shift in (-MATCH_TOLERANCE_SECONDS, MATCH_TOLERANCE_SECONDS)
        )
    )
    alerts = records.where(col("feed") == ALERT).select(
        *(col(f"alert_{name}").alias(name) for name in _KEY[:-1]),
        explode(slots).alias("slot"),
        *POSITION_COLUMNS,
        IDS.classify("alert_sent_class").alias("alert_class"),
        col("time").alias("alert_time"),
    )
    return alerts.dropna(subset=_KEY)


def _extract_connections(records: DataFrame) -> DataFrame:
    traffic = records.where(col("feed") == TRAFFIC).withColumn(
        "slot", floor_to("time", _SLOT_SECONDS)
    )
    return traffic.dropna(subset=[*_KEY, "time"]).selectExpr(
        *_KEY,
        "topic AS conn_topic",
        "msg_partition AS conn_partition",
        "msg_offset AS conn_offset",
        "line_no AS conn_line_no",
        "time",
        "flow_up",
        "flow_down",
    )


def stream_alert_connection_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both stored message tables and return all matching alert-connection pairs."""
    return run_job_on_stored_messages(AlertConnectionJob(), spark, data_dir).read(
        ALERT_CONNECTIONS
    )
