"""Threat hunting: detections that require correlating multiple records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
)

from wireloom.domain.alerts import alerts, live_alerts
from wireloom.domain.engines import IDS, VDS, WAF
from wireloom.domain.scans import DEFAULT_RULES, ScanRules, find_firing_groups
from wireloom.functions.columns import sum_columns
from wireloom.functions.network import is_private
from wireloom.operators.lookback import with_recent_events
from wireloom.operators.ranking import most_frequent
from wireloom.operators.sequences import Sequences
from wireloom.operators.skew import lookup_join
from wireloom.sources.records import POSITION_COLUMNS, connections
from wireloom.sources.tables import read_table
from wireloom.workspace import checkpoint


def resolve_domains(messages: DataFrame, max_age: int = 300) -> DataFrame:
    """As-of join each outbound connection to its source's latest DNS answer for the destination."""
    records = checkpoint(
        connections(
            messages,
            *("sip", "dip", "time"),
            required=["sip", "time"],
            domain="Dns.Domain",
            addresses="Dns.Ips",
        )
        .where(isnotnull("domain") | (isnotnull("dip") & ~is_private("dip")))
        .select(*POSITION_COLUMNS, "sip", "dip", "time", "domain", "addresses")
    )
    dns_answers = (
        records.where("domain IS NOT NULL")
        .withColumn("dip", explode("addresses"))
        .groupBy("sip", "dip", "time")
        .agg(F.min(lower("domain")).alias("domain"))
    )
    outbound = records.where("domain IS NULL").drop("domain", "addresses")
    return with_recent_events(
        outbound, dns_answers, ["sip", "dip"], "time", max_age
    ).selectExpr(
        *POSITION_COLUMNS,
        "sip",
        "dip",
        "time AS conn_time",
        "array_max(recent).domain AS domain",
        "time - array_max(recent).time AS answer_age",
    )


def find_beacons(
    messages: DataFrame, min_contacts: int = 10, min_period: int = 30
) -> DataFrame:
    """Find internal hosts and the external services they contact at regular intervals.

    The period is the median interval between contacts. A host-service pair is regular if at least
    80% of its intervals are within 10% of the period.
    """
    pair_key = ["sip", "dip", "dport"]
    records = connections(messages, *pair_key, "time", required=[*pair_key, "time"])
    outbound = records.where(is_private("sip") & ~is_private("dip"))
    contacts = checkpoint(outbound.select(*pair_key, "time").distinct())
    interval_counts = (
        Sequences.of(contacts, pair_key, ["time"])
        .with_previous(previous="time")
        .rows.where("previous IS NOT NULL")
        .groupBy(*pair_key, expr("time - previous AS gap"))
        .agg(
            count("*").alias("gaps"),
            F.min("previous").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )
    # Window partitions stay small: a pair's intervals sum to its time span, so even a year of data
    # has fewer than 8,000 distinct interval lengths.
    window = Window.partitionBy(*pair_key)
    is_upper_half = 2 * F.sum("gaps").over(window.orderBy("gap")) >= F.sum("gaps").over(
        window
    )
    pair_stats = (
        interval_counts.withColumn("upper_half", is_upper_half)
        .withColumn("period", F.min(expr("if(upper_half, gap, NULL)")).over(window))
        .groupBy(*pair_key)
        .agg(
            expr("sum(gaps) + 1 AS contacts"),
            F.min("period").alias("period"),
            expr("sum(if(10 * abs(gap - period) <= period, gaps, 0)) AS regular_gaps"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    meets_thresholds = (col("contacts") >= min_contacts) & (col("period") >= min_period)
    return pair_stats.where(meets_thresholds).where(
        "5 * regular_gaps >= 4 * (contacts - 1)"
    )


def find_attacks_after_scans(
    alert_messages: DataFrame,
    traffic_messages: DataFrame,
    lookback_seconds: int = 3_600,
    rules: ScanRules = DEFAULT_RULES,
) -> DataFrame:
    """Find live IDS and WAF alerts whose source was scanning within the lookback window."""
    columns = [
        *POSITION_COLUMNS,
        "engine",
        "alert_class",
        "src_ip",
        "dest_ip",
        "alert_time",
    ]
    attacks = live_alerts(alert_messages, "src_ip", "dest_ip", engines=[IDS, WAF])
    attacks = checkpoint(attacks.where("src_ip IS NOT NULL").select(columns))
    scans = (
        find_firing_groups(traffic_messages, rules)
        .where("scantype = 'source'")
        .groupBy(col("host").alias("src_ip"), col("bucket_start").alias("time"))
        .agg(count("*").alias("groups"), *sum_columns("hits"))
    )

    def sum_recent(field: str) -> Column:
        return expr(
            f"aggregate(recent.{field}, 0L, (so_far, amount) -> so_far + amount)"
        )

    return (
        with_recent_events(attacks, scans, ["src_ip"], "alert_time", lookback_seconds)
        .where("array_size(recent) > 0")
        .select(
            *columns,
            sum_recent("groups").alias("scan_groups"),
            sum_recent("hits").alias("scan_hits"),
            array_max("recent.time").alias("last_bucket"),
        )
    )


def hunt_flagged_files(
    alert_messages: DataFrame, traffic_messages: DataFrame
) -> DataFrame:
    """Find hosts that downloaded a file flagged by the virus engine on any host, at any time."""
    detections = checkpoint(
        alerts(alert_messages, "signature", "threatname", "src_ip", engines=[VDS])
        .where("signature IS NOT NULL")
        .groupBy("signature", "threatname", col("src_ip").alias("sip"))
        .agg(
            count("*").alias("occurrences"), F.min("alert_time").alias("first_flagged")
        )
    )
    first_flagged = F.min("first_flagged").alias("first_flagged")
    flagged_files = (
        detections.groupBy("signature", "threatname")
        .agg(*sum_columns("occurrences"), first_flagged)
        .groupBy("signature")
        .agg(most_frequent("threatname").alias("threatname"), first_flagged)
    )
    join_key = ["signature", "sip"]
    downloads = checkpoint(
        connections(
            traffic_messages,
            "sip",
            "time",
            required=join_key,
            signature="App.FileLocation.Signature",
        )
        .groupBy(join_key)
        .agg(count("*").alias("transfers"), F.min("time").alias("first_transfer"))
    )
    alerted = detections.select(join_key).distinct().withColumn("alerted", lit(True))
    return (
        lookup_join(downloads, flagged_files, ["signature"])
        .join(alerted, join_key, "left")
        .fillna(False)
    )


def dns_resolved_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each outbound connection in the stored traffic with its resolved domain."""
    return resolve_domains(read_table(spark, data_dir, "traffic_messages"))


def beacon_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts whose periodic outbound connections suggest command-and-control beaconing."""
    return find_beacons(read_table(spark, data_dir, "traffic_messages"))


def scan_then_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored attacks whose source was detected scanning in the preceding hour."""
    return find_attacks_after_scans(
        read_table(spark, data_dir, "alert_messages"),
        read_table(spark, data_dir, "traffic_messages"),
    )


def malware_retro_hunt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the stored traffic for flagged files, including on hosts that raised no alert."""
    return hunt_flagged_files(
        read_table(spark, data_dir, "alert_messages"),
        read_table(spark, data_dir, "traffic_messages"),
    )
