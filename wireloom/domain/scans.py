"""Port scan detection.

Connections to internal hosts are evaluated per 30-second bucket and port class, grouped three ways:

* ``allconn``/``source``: probes by source host,
* ``allconn``/``direct``: probes by destination host,
* ``semiconn``/``source``: half-open connections by source host.

A probe group *fires* an alert when it exceeds a threshold; a half-open group always fires.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, expr, when

from wireloom.functions.columns import ColumnOrName, as_column
from wireloom.functions.network import INTERNAL_PORTS, is_private, port_class
from wireloom.functions.times import BUCKET_SECONDS, scan_bucket
from wireloom.sources.records import connections

SCAN_TOPICS = ("xdr",)
SCAN_FIELDS = (
    "time",
    "sip",
    "dip",
    "dport",
    "start_time",
    "end_time",
    "server_flow_up",
    "server_flow_down",
    "server_packets_up",
    "syn_answered",
    "answer_acknowledged",
)
ALERT_KEY = ("bucket_start", "conntype", "host", "scantype")
ALERT_KEY_SCHEMA = "bucket_start bigint, conntype string, host string, scantype string"
GROUP_KEY = (*ALERT_KEY, "port_class")

# A probe is a connection that ends immediately or transfers very few bytes or packets.
PROBE_SIGNALS = {
    "over_at_once": "coalesce(end_time - start_time < 1, false)",
    "few_bytes": "coalesce(server_flow_up, 0) < 200 AND coalesce(server_flow_down, 0) < 200",
    "few_packets": "coalesce(server_packets_up, 0) < 5",
}
PROBE = " OR ".join(f"({signal})" for signal in PROBE_SIGNALS.values())
HALF_OPEN = "syn_answered <=> 1 AND coalesce(answer_acknowledged, 0) = 0"
ESTABLISHED = "syn_answered <=> 1 AND answer_acknowledged <=> 1"


@dataclass(frozen=True)
class ScanRules:
    """Detection thresholds. Rates are a group's maximum probes per second, by port class."""

    internal_ports: Sequence[int] = INTERNAL_PORTS
    internal_rate: float = 20
    external_rate: float = 5

    def threshold(self) -> Column:
        """Return the maximum probes allowed per 30-second bucket for the row's ``port_class``."""
        rate = when(col("port_class") == "internal", self.internal_rate)
        return rate.otherwise(self.external_rate) * BUCKET_SECONDS

    def fires(self, hits: ColumnOrName) -> Column:
        """Return whether the record count ``hits`` exceeds the threshold for the row's group."""
        max_hits = when(col("conntype") == "semiconn", 0).otherwise(self.threshold())
        return as_column(hits) > max_hits


DEFAULT_RULES = ScanRules()


def classify_scan_records(records: DataFrame, rules: ScanRules) -> DataFrame:
    """Filter to private destination IPs and add the bucket, port class and scan indicators."""
    return records.where(is_private("dip")).withColumns(
        {
            "bucket_start": scan_bucket("time"),
            "port_class": port_class("dport", rules.internal_ports),
            "probe": expr(PROBE),
            "half_open": expr(HALF_OPEN),
        }
    )


def parse_scan_records(
    messages: DataFrame, rules: ScanRules, *extra_fields: str
) -> DataFrame:
    """Parse and classify traffic records, with any common fields in ``extra_fields``."""
    scan_messages = messages.where(col("topic").isin(*SCAN_TOPICS))
    return classify_scan_records(
        connections(scan_messages, *SCAN_FIELDS, *extra_fields), rules
    )


def explode_scan_groups(classified_df: DataFrame) -> DataFrame:
    """Explode each classified record into one row per scan group that it belongs to."""
    stack_expr = """stack(3,
        'allconn', 'source', sip, probe,
        'allconn', 'direct', dip, probe,
        'semiconn', 'source', sip, half_open) AS (conntype, scantype, host, belongs)"""
    candidates_df = classified_df.where("probe OR half_open")
    return candidates_df.selectExpr("*", stack_expr).where("belongs").drop("belongs")


def count_groups(group_records: DataFrame) -> DataFrame:
    return group_records.groupBy(*GROUP_KEY).agg(count("*").alias("hits"))


def find_firing_groups(messages: DataFrame, rules: ScanRules) -> DataFrame:
    """Return the scan groups that trigger an alert, with their record count as ``hits``."""
    return count_groups(explode_scan_groups(parse_scan_records(messages, rules))).where(
        rules.fires("hits")
    )


def scan_alert_id(
    conntype: ColumnOrName = "conntype",
    scantype: ColumnOrName = "scantype",
    host: ColumnOrName = "host",
) -> Column:
    """Build a deterministic ID from the alert key, so any batch can derive it without a lookup."""
    return concat_ws(":", "bucket_start", conntype, scantype, host)
