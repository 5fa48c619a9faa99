"""Train on analyst labels to detect scanners, including those below the fixed thresholds."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from wireloom.domain.scans import ESTABLISHED, HALF_OPEN, PROBE, SCAN_FIELDS
from wireloom.functions.columns import sum_columns
from wireloom.functions.network import is_private
from wireloom.functions.times import scan_bucket
from wireloom.models.training import SEED, feature_vector, fit_and_score_binary
from wireloom.operators.ranking import value_counts
from wireloom.sources.records import connections
from wireloom.sources.tables import read_table
from wireloom.workspace import new_scratch_path

_FEATURES = (
    "records",
    "targets",
    "ports",
    "targets / records",
    "ports / records",
    "records / buckets",
    "inward / records",
    "probes / records",
    "half_open / records",
    "established / records",
    "unanswered / records",
    "flow_up / records",
    "flow_down / records",
)


def build_source_features(messages: DataFrame) -> DataFrame:
    """Aggregate fan-out, connection outcome and traffic volume features per source host."""
    records = connections(
        messages, *SCAN_FIELDS, "proto", "flow_up", "flow_down", required=["sip"]
    )
    aggregates = {
        "records": count("*"),
        "inward": count_if("inward"),
        "probes": expr(f"count_if(inward AND ({PROBE}))"),
        "half_open": expr(f"count_if({HALF_OPEN})"),
        "established": expr(f"count_if({ESTABLISHED})"),
        "unanswered": expr("count_if(proto = 'tcp' AND NOT syn_answered <=> 1)"),
        "flow_up": F.sum("flow_up"),
        "flow_down": F.sum("flow_down"),
    }
    enriched = records.withColumns(
        {"inward": is_private("dip"), "bucket": scan_bucket("time")}
    )
    counts = value_counts(enriched, ["sip"], ["dport", "dip", "bucket"], **aggregates)
    return counts.groupBy(col("sip").alias("host")).agg(
        *sum_columns(*aggregates),
        count("dip").alias("targets"),
        count("dport").alias("ports"),
        count("bucket").alias("buckets"),
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest label for each host, breaking timestamp ties in favour of ``scanner``."""
    labels_by_host = labels.where("host_label IN ('scanner', 'benign')").groupBy("host")
    return labels_by_host.agg(
        expr("max(struct(labelled_at, host_label)).host_label AS host_label")
    )


def score_sources(messages: DataFrame, labels: DataFrame, output_dir: str) -> DataFrame:
    """Score every source. A quarter of the labelled hosts, chosen by hash, is held out."""
    split_expr = """CASE WHEN host_label IS NULL THEN 'unlabelled'
        WHEN md5(host) < '4' THEN 'test' ELSE 'train' END"""
    hosts = build_source_features(messages).join(
        get_latest_labels(labels), "host", "left"
    )
    examples = hosts.select(
        *("host", "records", "host_label"),
        expr(split_expr).alias("data_split"),
        expr("CAST(host_label = 'scanner' AS double) AS label"),
        feature_vector(_FEATURES).alias("features"),
    )
    # The random forest samples rows by position, so fix partitioning and order for reproducibility.
    examples = examples.repartition(
        messages.sparkSession.sparkContext.defaultParallelism, "host"
    )
    forest = RandomForestClassifier(
        numTrees=40, maxDepth=5, minInstancesPerNode=3, seed=SEED
    )
    scored = fit_and_score_binary(
        examples.sortWithinPartitions("host"), forest, output_dir
    )
    return scored.select("host", "records", "host_label", "data_split", "score")


def scanner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the scanner model on the stored traffic and labels, and score every source."""
    return score_sources(
        read_table(spark, data_dir, "traffic_messages"),
        read_table(spark, data_dir, "host_labels"),
        new_scratch_path(spark, "scanner_model"),
    )
