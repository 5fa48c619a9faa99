"""Scan detection over stored traffic, with diagnostic and threshold tuning reports."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
)

from wireloom.domain.scans import (
    DEFAULT_RULES,
    ESTABLISHED,
    GROUP_KEY,
    PROBE_SIGNALS,
    ScanRules,
    count_groups,
    find_firing_groups,
    explode_scan_groups,
    parse_scan_records,
)
from wireloom.functions.columns import sum_columns
from wireloom.functions.times import BUCKET_SECONDS
from wireloom.operators.ranking import most_frequent, value_counts
from wireloom.operators.sessions import merge_sessions
from wireloom.operators.skew import lookup_join
from wireloom.sources.records import POSITION_COLUMNS
from wireloom.sources.tables import literal_dataframe, read_table
from wireloom.workspace import checkpoint

SWEPT_RATES = (1, 2, 5, 10, 20, 40)

# Fields that determine a record's scan groups, keyed by their column names in the flat record.
_EVIDENCE_COLUMNS = {
    "conn_sip": "sip",
    "conn_dip": "dip",
    "conn_sport": "sport",
    "conn_dport": "dport",
    "conn_proto": "proto",
    "ctime_start": "start_time",
    "ctime_end": "end_time",
    "sst_flup": "server_flow_up",
    "sst_fld": "server_flow_down",
    "sst_pktup": "server_packets_up",
    "tcp_hndshk12": "syn_answered",
    "tcp_hndshk23": "answer_acknowledged",
}
_PROFILE_KEY = ("bucket_start", "host", "port_class")


def explain_signals(messages: DataFrame, rules: ScanRules = DEFAULT_RULES) -> DataFrame:
    """Return each connection to an internal host, with a flag for each scan signal."""
    return parse_scan_records(messages, rules).selectExpr(
        *POSITION_COLUMNS,
        *("bucket_start", "port_class", "sip", "dip", "dport"),
        "end_time - start_time AS seconds",
        *(f"{signal} AS {name}" for name, signal in PROBE_SIGNALS.items()),
        "probe",
        "half_open",
    )


def collect_evidence(
    messages: DataFrame, rules: ScanRules = DEFAULT_RULES
) -> DataFrame:
    """Return all records in firing groups, using counts and a semi join to avoid collecting."""
    suspect_records = parse_scan_records(messages, rules, "sport", "proto").drop(
        "arrived_at", "msg_key", "line"
    )
    members = explode_scan_groups(
        checkpoint(suspect_records.where("probe OR half_open"))
    )
    firing_groups = count_groups(members).where(rules.fires("hits")).select(*GROUP_KEY)
    return lookup_join(members, firing_groups, GROUP_KEY, "semi").selectExpr(
        *POSITION_COLUMNS,
        *("conntype", "scantype", "bucket_start", "host", "port_class"),
        "coalesce(time, 0) AS time",
        *(f"{field} AS {column}" for column, field in _EVIDENCE_COLUMNS.items()),
    )


def profile_sources(messages: DataFrame, rules: ScanRules = DEFAULT_RULES) -> DataFrame:
    """Count targets and ports for each scan from a host, and label it a host or port sweep."""
    probes = (
        parse_scan_records(messages, rules)
        .where("probe")
        .withColumnRenamed("sip", "host")
    )
    counts = value_counts(
        probes,
        _PROFILE_KEY,
        ["dip", "dport"],
        probes=count("*"),
        answered=expr("count_if(syn_answered = 1)"),
    )
    groups = counts.groupBy(*_PROFILE_KEY).agg(
        *sum_columns("probes"),
        count("dip").alias("targets"),
        count("dport").alias("ports"),
        *sum_columns("answered"),
    )
    return groups.where(col("probes") > rules.threshold()).selectExpr(
        "*", "if(targets > ports, 'host_sweep', 'port_sweep') AS shape"
    )


def profile_targets(messages: DataFrame, rules: ScanRules = DEFAULT_RULES) -> DataFrame:
    """Summarize the sources of each scan against a host.

    A scan is distributed if it has multiple sources and none exceeds the threshold on its own.
    """
    probes = (
        parse_scan_records(messages, rules)
        .where("probe")
        .withColumnRenamed("dip", "host")
    )
    counts = value_counts(probes, _PROFILE_KEY, ["sip", "dport"], probes=count("*"))
    groups = counts.groupBy(*_PROFILE_KEY).agg(
        *sum_columns("probes"),
        count("sip").alias("sources"),
        count("dport").alias("ports"),
        most_frequent("sip").alias("top_source"),
        expr("max(if(sip IS NULL, 0, occurrences)) AS top_source_probes"),
    )
    is_distributed = (col("sources") >= 2) & (
        col("top_source_probes") <= rules.threshold()
    )
    return groups.where(col("probes") > rules.threshold()).withColumn(
        "distributed", is_distributed
    )


def list_exposed_services(messages: DataFrame) -> DataFrame:
    """List services that answered half-open probes, counting the sources that later connected."""
    records = parse_scan_records(messages, DEFAULT_RULES).fillna({"time": 0})
    source_stats = (
        records.where("dport IS NOT NULL AND syn_answered = 1")
        .groupBy("dip", "dport", "sip")
        .agg(
            count_if("half_open").alias("half_open"),
            expr("min(time) FILTER (WHERE half_open) AS first_seen"),
            expr("max(time) FILTER (WHERE half_open) AS last_seen"),
            expr(f"max(time) FILTER (WHERE {ESTABLISHED}) AS last_connected"),
        )
    )
    return (
        source_stats.where("half_open > 0")
        .groupBy("dip", "dport")
        .agg(
            *sum_columns("half_open"),
            count("sip").alias("sources"),
            expr(
                "count(sip) FILTER (WHERE last_connected > first_seen) AS returned_sources"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def sweep_thresholds(
    messages: DataFrame,
    rates: Sequence[int] = SWEPT_RATES,
    rules: ScanRules = DEFAULT_RULES,
) -> DataFrame:
    """Count alerts and evidence rows at each threshold in ``rates`` (probes per second)."""
    probes = explode_scan_groups(parse_scan_records(messages, rules)).where(
        "conntype = 'allconn'"
    )
    alert_counts = (
        count_groups(probes)
        .withColumn("rate", explode(lit(list(rates))))
        .where(col("hits") > col("rate") * BUCKET_SECONDS)
        .groupBy("scantype", "port_class", "rate")
        .agg(
            count("*").alias("alerts"),
            count_distinct("host").alias("hosts"),
            F.sum("hits").alias("evidence_rows"),
        )
    )
    param_grid = literal_dataframe(
        messages.sparkSession,
        itertools.product(("source", "direct"), ("internal", "external"), rates),
        "scantype string, port_class string, rate int",
    )
    return param_grid.join(alert_counts, param_grid.columns, "left").fillna(0)


def merge_campaigns(groups: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Sessionize each host's firing ``groups`` into campaigns.

    Consecutive buckets share a campaign if they start at most ``max_gap_seconds`` apart.
    """
    key = ["conntype", "scantype", "host"]
    buckets = groups.groupBy(*key, "bucket_start").agg(*sum_columns("hits"))
    intervals = buckets.selectExpr(
        *key,
        "bucket_start AS first_bucket",
        "bucket_start AS last_bucket",
        "1 AS buckets",
        "hits",
        "struct(-hits AS rank, bucket_start, hits) AS peak",
    )
    aggs = [*sum_columns("buckets", "hits"), F.min("peak").alias("peak")]
    campaigns = merge_sessions(
        intervals, key, "first_bucket", "last_bucket", max_gap_seconds + 1, aggs
    )
    peak_columns = {
        "peak_bucket": col("peak.bucket_start"),
        "peak_hits": col("peak.hits"),
    }
    return campaigns.withColumns(peak_columns).drop("peak")


def find_slow_scans(
    messages: DataFrame, min_services: int = 100, rules: ScanRules = DEFAULT_RULES
) -> DataFrame:
    """Find sources that probed at least ``min_services`` services without firing in any bucket."""
    probes = parse_scan_records(messages, rules).where("probe AND sip IS NOT NULL")
    counts = value_counts(
        probes.withColumn("service", expr("concat(dip, ':', dport)")),
        ["sip"],
        ["bucket_start", "dip", "service"],
        internal=expr("count_if(port_class = 'internal')"),
        external=expr("count_if(port_class = 'external')"),
    )
    within_thresholds = (F.max("internal") <= rules.internal_rate * BUCKET_SECONDS) & (
        F.max("external") <= rules.external_rate * BUCKET_SECONDS
    )
    sources = counts.groupBy("sip").agg(
        expr("sum(internal + external) AS probes"),
        count("service").alias("services"),
        count("dip").alias("targets"),
        count("bucket_start").alias("buckets"),
        F.min("bucket_start").alias("first_bucket"),
        F.max("bucket_start").alias("last_bucket"),
        expr("max(internal + external) AS peak_probes"),
        within_thresholds.alias("quiet"),
    )
    return sources.where(col("quiet") & (col("services") >= min_services)).drop("quiet")


def scan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect all three scan types in the stored traffic, separately for each port class."""
    return find_firing_groups(
        read_table(spark, data_dir, "traffic_messages"), DEFAULT_RULES
    )


def scan_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scan signals for each stored connection, to help debug false positives."""
    return explain_signals(read_table(spark, data_dir, "traffic_messages"))


def scan_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the connection records behind each scan alert in the stored traffic."""
    return collect_evidence(read_table(spark, data_dir, "traffic_messages"))


def scan_source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile scans in the stored traffic by source host."""
    return profile_sources(read_table(spark, data_dir, "traffic_messages"))


def scan_target_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile scans in the stored traffic by target host."""
    return profile_targets(read_table(spark, data_dir, "traffic_messages"))


def half_open_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the internal services discovered by half-open scans."""
    return list_exposed_services(read_table(spark, data_dir, "traffic_messages"))


def scan_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate candidate thresholds against the stored traffic to tune detection."""
    return sweep_thresholds(read_table(spark, data_dir, "traffic_messages"))


def scan_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge 30-second scan alerts into campaigns, so that a long scan is reported once."""
    return merge_campaigns(scan_alerts(spark, data_dir))


def slow_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources in the stored traffic that scan too slowly to trigger an alert."""
    return find_slow_scans(read_table(spark, data_dir, "traffic_messages"))
