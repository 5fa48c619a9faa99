"""Streaming jobs that maintain per-host state: activity sessions and threat summaries.

Both tables are hash-partitioned by host, and each batch rewrites the affected partitions. Their
current files therefore contain exactly one row per host or session.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, concat_ws, struct

from wireloom.domain.alerts import parse_alerts
from wireloom.domain.engines import ENGINES
from wireloom.domain.flows import filter_finished_flows
from wireloom.functions.columns import sum_columns, translate
from wireloom.functions.network import is_private
from wireloom.operators.sessions import merge_sessions
from wireloom.sinks.store import Transaction
from wireloom.sinks.tables import HashPartitioner, Table
from wireloom.sources.feeds import ALERT, FEED_TOPICS
from wireloom.streaming.netflow import FlowJob
from wireloom.streaming.runner import StreamJob, run_job_on_stored_messages

SESSION_GAP_SECONDS = 300

_ENGINE_COUNTS = {f"{engine.name.lower()}_alerts": engine.name for engine in ENGINES}
# A host's alert classes are stored as a bitmask with one bit per engine and class. Each engine
# has a reserved bit range, so adding classes does not shift the other engines' stored bits.
_BITS_PER_ENGINE = 20
_CLASS_BITS = {
    f"{engine.name} {name}": 1 << (engine_index * _BITS_PER_ENGINE + class_index)
    for engine_index, engine in enumerate(ENGINES)
    for class_index, name in enumerate(engine.classify.classes)
}


def _merge_source_sessions(spans: DataFrame) -> DataFrame:
    totals = sum_columns("connections", "tcp_connections", "flow_up", "flow_down")
    return merge_sessions(
        spans, ["sip"], "first_end", "last_end", SESSION_GAP_SECONDS, totals
    )


def _merge_host_threats(threats: DataFrame) -> DataFrame:
    latest = F.min(struct(-col("last_time"), "last_engine", "last_class"))
    return threats.groupBy("host").agg(
        *sum_columns(*_ENGINE_COUNTS),
        bit_count(bit_or("class_bits")).cast("bigint").alias("classes"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        latest["last_engine"].alias("last_engine"),
        latest["last_class"].alias("last_class"),
        bit_or("class_bits").alias("class_bits"),
    )


SOURCE_SESSIONS = Table(
    "source_sessions",
    "sip string, first_end bigint, last_end bigint, connections bigint, tcp_connections bigint, "
    "flow_up bigint, flow_down bigint",
    _merge_source_sessions,
    HashPartitioner("sip"),
)
HOST_THREATS = Table(
    "host_threats",
    "host string, ids_alerts bigint, vds_alerts bigint, waf_alerts bigint, classes bigint, "
    "first_time bigint, last_time bigint, last_engine string, last_class string, class_bits bigint",
    _merge_host_threats,
    HashPartitioner("host"),
)


class SourceSessionJob(FlowJob):
    """Sessionizes flows by source IP. Late records extend or merge existing sessions."""

    name = "source_sessions"
    tables = (SOURCE_SESSIONS,)

    def apply(self, records: DataFrame, txn: Transaction) -> None:
        sessions = filter_finished_flows(
            records.dropna(subset=["sip", "end_time"])
        ).selectExpr(
            "sip",
            "end_time AS first_end",
            "end_time AS last_end",
            "1 AS connections",
            "if(proto = 'tcp', 1, 0) AS tcp_connections",
            "flow_up",
            "flow_down",
        )
        txn.merge(SOURCE_SESSIONS, sessions)


class HostThreatJob(StreamJob):
    """Maintains one threat record per internal host, upserting the hosts in each batch.

    The affected host is the source (which downloaded the file) for virus alerts, and the
    destination (the attack target) otherwise.
    """

    name = "host_threats"
    topics = {ALERT: FEED_TOPICS[ALERT]}
    tables = (HOST_THREATS,)

    def parse(self, messages: DataFrame) -> DataFrame:
        return parse_alerts(messages, "src_ip", "dest_ip")

    def apply(self, records: DataFrame, txn: Transaction) -> None:
        threats = records.where("live").selectExpr(
            "if(engine = 'VDS', src_ip, dest_ip) AS host",
            *(
                f"if(engine = '{name}', 1, 0) AS {alias}"
                for alias, name in _ENGINE_COUNTS.items()
            ),
            "alert_time AS first_time",
            "alert_time AS last_time",
            "engine AS last_engine",
            "alert_class AS last_class",
        )
        bitmask = translate(concat_ws(" ", "last_engine", "last_class"), _CLASS_BITS)
        txn.merge(
            HOST_THREATS,
            threats.where(is_private("host")).withColumn("class_bits", bitmask),
        )


def stream_source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored traffic and return the sessions for each source IP."""
    return run_job_on_stored_messages(SourceSessionJob(), spark, data_dir).read(
        SOURCE_SESSIONS
    )


def stream_host_threat_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored alerts and return the final threat record for each internal host."""
    return (
        run_job_on_stored_messages(HostThreatJob(), spark, data_dir)
        .read(HOST_THREATS)
        .drop("class_bits")
    )
