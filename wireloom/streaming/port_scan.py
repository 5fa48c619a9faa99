"""The port scan detection job and its sliding-window variant."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
)

from wireloom.domain.flat_records import LINKED_FIELDS, LINKED_RECORD_SCHEMA, flatten
from wireloom.domain.scans import (
    ALERT_KEY,
    ALERT_KEY_SCHEMA,
    DEFAULT_RULES,
    GROUP_KEY,
    HALF_OPEN,
    PROBE,
    SCAN_FIELDS,
    SCAN_TOPICS,
    ScanRules,
    count_groups,
    explode_scan_groups,
    classify_scan_records,
    scan_alert_id,
)
from wireloom.functions.columns import coalesce_zero, sum_columns
from wireloom.functions.network import is_private
from wireloom.functions.times import BUCKET_SECONDS, DAY, floor_to
from wireloom.operators.skew import lookup_join
from wireloom.operators.unions import union_all
from wireloom.sinks.recall import read_rows_by_time, read_rows_by_key
from wireloom.sinks.store import Store, Transaction
from wireloom.sinks.tables import (
    CyclicHourPartitioner,
    TimePartitioner,
    Table,
    combine_by_key,
)
from wireloom.sources.feeds import TRAFFIC
from wireloom.sources.fields import connection_fields
from wireloom.sources.records import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    parse_lines,
    split_lines,
)
from wireloom.streaming.runner import StreamJob, run_job_on_stored_messages
from wireloom.workspace import CheckpointResult, checkpoint, measure, estimate_row_bytes

WINDOW_SLIDE_SECONDS = 10

SCAN_ALERTS = Table(
    "alert_portscan",
    f"{ALERT_KEY_SCHEMA}, alert_id string, hits bigint",
    combine_by_key(*ALERT_KEY, "alert_id", hits="sum"),
    TimePartitioner("bucket_start", DAY),
)
SCAN_EVIDENCE = Table(
    "portscan_xdr", LINKED_RECORD_SCHEMA, division=TimePartitioner("time", DAY)
)
GROUP_COUNTS = Table(
    "scan_groups",
    f"{ALERT_KEY_SCHEMA}, port_class string, hits bigint",
    combine_by_key(*GROUP_KEY, hits="sum"),
    CyclicHourPartitioner("bucket_start"),
)
BUFFERED_PROBES = Table(
    "held_probes",
    f"{POSITION_SCHEMA}, bucket_start bigint, port_class string, sip string, dip string, "
    "line string",
    division=CyclicHourPartitioner("bucket_start"),
)

_SLIDING_WINDOW_KEY = ("span_start", "sip", "port_class")
_SLIDING_WINDOW_SCHEMA = (
    "span_start bigint, sip string, port_class string, probes bigint, first_time bigint, "
    "last_time bigint"
)
SLIDING_WINDOW_COUNTS = Table(
    "span_counts",
    _SLIDING_WINDOW_SCHEMA,
    combine_by_key(
        *_SLIDING_WINDOW_KEY, probes="sum", first_time="min", last_time="max"
    ),
    CyclicHourPartitioner("span_start"),
)
SLIDING_WINDOW_ALERTS = Table(
    "span_alerts",
    _SLIDING_WINDOW_SCHEMA,
    combine_by_key(
        *_SLIDING_WINDOW_KEY, probes="max", first_time="min", last_time="max"
    ),
    TimePartitioner("span_start", DAY),
)


class ScanJob(StreamJob):
    """Base class for scan detection jobs."""

    def __init__(
        self, rules: ScanRules = DEFAULT_RULES, topics: Sequence[str] = SCAN_TOPICS
    ):
        self.rules = rules
        self.topics = {TRAFFIC: topics}

    def parse(self, messages: DataFrame) -> DataFrame:
        return parse_lines(split_lines(messages), connection_fields(*SCAN_FIELDS))

    def count_and_judge(self, batch_counts: DataFrame, txn: Transaction) -> DataFrame:
        """Add ``batch_counts`` to the stored counts and return the updated groups that alert.

        ``hits`` counts the new records; ``waiting`` counts earlier records not yet reported.
        """
        txn.add(GROUP_COUNTS, batch_counts)
        prior_counts = read_rows_by_key(
            txn.store, GROUP_COUNTS, batch_counts.select(*GROUP_KEY)
        )
        unreported_hits = when(self.rules.fires("earlier"), 0).otherwise(col("earlier"))
        return (
            union_all([batch_counts, prior_counts.withColumnRenamed("hits", "earlier")])
            .groupBy(*GROUP_KEY)
            .agg(*sum_columns("hits"), coalesce_zero(F.sum("earlier")).alias("earlier"))
            .where(self.rules.fires(expr("hits + earlier")))
            .withColumn("waiting", unreported_hits)
        )


class PortScanJob(ScanJob):
    """Writes an alert for each group that triggers a rule, with its records as evidence.

    Groups are evaluated cumulatively across batches. Only counts are aggregated; a group's records
    are never collected in one place. A probe is buffered as a raw line if any of its groups is not
    alerting yet, because a later batch may push that group over the threshold.
    """

    name = "portscan"
    label = "SCAN"
    memory_tables = (GROUP_COUNTS, BUFFERED_PROBES)
    tables = (SCAN_ALERTS, SCAN_EVIDENCE, *memory_tables)

    def needs_text(self) -> Column:
        return expr(f"({PROBE}) OR ({HALF_OPEN})") & is_private("dip")

    def apply(self, records: DataFrame, txn: Transaction) -> None:
        candidates = classify_scan_records(records, self.rules).where(
            "probe OR half_open"
        )
        batch_counts = checkpoint(count_groups(explode_scan_groups(candidates)))
        groups = self.count_and_judge(batch_counts, txn)
        is_probe_group = col("conntype") == "allconn"
        alerting = measure(
            groups,
            waiting=expr("count_if(waiting > 0)"),
            lookup_size=coalesce_zero(
                F.sum(when(is_probe_group, estimate_row_bytes(groups)))
            ),
        )
        alert_columns = {"alert_id": scan_alert_id(), "hits": expr("hits + waiting")}
        txn.add(SCAN_ALERTS, alerting.rows.withColumns(alert_columns))

        # Half-open groups are never looked up and can be as numerous as their records. Including
        # them in the size estimate would prevent a broadcast join and shuffle every raw line.
        lookup = replace(alerting, size=alerting.metrics["lookup_size"])
        flagged = _flag_alerting_probes(candidates, lookup)
        txn.add(
            BUFFERED_PROBES,
            flagged.where("probe AND NOT (source_fires AND direct_fires)"),
        )
        if alerting.metrics["waiting"]:
            newly_alerting = replace(lookup, rows=lookup.rows.where("waiting > 0"))
            buffered = read_rows_by_time(
                txn.store, BUFFERED_PROBES, newly_alerting.rows
            )
            probes = buffered.selectExpr("*", "true AS probe", "false AS half_open")
            flagged = flagged.union(_flag_alerting_probes(probes, newly_alerting))
        txn.add(SCAN_EVIDENCE, _build_evidence_records(flagged))

    def alerts_with_evidence_counts(self, store: Store) -> DataFrame:
        """Return the alert table with the number of evidence records for each alert."""
        store = store.snapshot()
        links = store.read(Table(SCAN_EVIDENCE.name, "alert_id string"))
        counts = links.groupBy("alert_id").agg(count("*").alias("evidence_rows"))
        joined = store.read(SCAN_ALERTS).join(counts, "alert_id", "left")
        return joined.fillna({"evidence_rows": 0}).select(
            *ALERT_KEY, "alert_id", "hits", "evidence_rows"
        )


def _flag_alerting_probes(candidates: DataFrame, groups: CheckpointResult) -> DataFrame:
    """Flag probes that belong to one of ``groups``, separately by source and by destination."""
    flagged = candidates.select(
        *POSITION_COLUMNS,
        "bucket_start",
        "port_class",
        "sip",
        "dip",
        "probe",
        "half_open",
        "line",
    )
    for scantype, host_col in (("source", "sip"), ("direct", "dip")):
        probe_groups = groups.rows.where(
            f"conntype = 'allconn' AND scantype = '{scantype}'"
        )
        hosts = probe_groups.selectExpr(
            "bucket_start", "port_class", f"host AS {host_col}", "true AS listed"
        )
        join_key = ["bucket_start", "port_class", host_col]
        joined = lookup_join(flagged, replace(groups, rows=hosts), join_key, "left")
        is_alerting = expr("probe AND listed IS NOT NULL")
        flagged = joined.withColumn(f"{scantype}_fires", is_alerting).drop("listed")
    return flagged


def _build_evidence_records(flagged: DataFrame) -> DataFrame:
    """Return one flattened row per record and linked alert, parsing each raw line only once."""

    def build_link(
        flag_col: str, conntype: str, scantype: str, host_col: str
    ) -> Column:
        alert_id = scan_alert_id(lit(conntype), lit(scantype), host_col).alias(
            "alert_id"
        )
        return when(col(flag_col), struct(alert_id, lit(conntype).alias("alert_type")))

    links = array(
        build_link("source_fires", "allconn", "source", "sip"),
        build_link("direct_fires", "allconn", "direct", "dip"),
        build_link("half_open", "semiconn", "source", "sip"),
    )
    lines = flagged.where("source_fires OR direct_fires OR half_open").select(
        *POSITION_COLUMNS, "line", array_compact(links).alias("links")
    )
    return flatten(lines, LINKED_FIELDS).selectExpr("*", "inline_outer(links)")


class SlidingScanJob(ScanJob):
    """Detects scans by counting probes per source in 30-second windows with a 10-second slide.

    This catches scans that straddle two fixed buckets. An alert is written by the batch in which
    its window exceeds the threshold, and updated by each later batch that adds to the window.
    """

    name = "sliding_scans"
    memory_tables = (SLIDING_WINDOW_COUNTS,)
    tables = (SLIDING_WINDOW_ALERTS, *memory_tables)

    def apply(self, records: DataFrame, txn: Transaction) -> None:
        probes = (
            classify_scan_records(records, self.rules)
            .where("probe")
            .dropna(subset=["sip", "time"])
        )
        step_counts = probes.groupBy(
            floor_to("time", WINDOW_SLIDE_SECONDS).alias("step"), "sip", "port_class"
        ).agg(
            count("*").alias("probes"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        window_starts = expr(
            f"sequence(step - {BUCKET_SECONDS - WINDOW_SLIDE_SECONDS}, step, {WINDOW_SLIDE_SECONDS})"
        )
        windows = step_counts.withColumn("span_start", explode(window_starts))
        batch_counts = checkpoint(SLIDING_WINDOW_COUNTS.combined(windows))
        txn.add(SLIDING_WINDOW_COUNTS, batch_counts)
        prior_counts = read_rows_by_key(
            txn.store, SLIDING_WINDOW_COUNTS, batch_counts.select(*_SLIDING_WINDOW_KEY)
        )
        totals = SLIDING_WINDOW_COUNTS.combined(batch_counts.unionByName(prior_counts))
        txn.add(
            SLIDING_WINDOW_ALERTS, totals.where(col("probes") > self.rules.threshold())
        )


def port_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the port scan job over the stored messages and return its alert table."""
    job = PortScanJob()
    return job.alerts_with_evidence_counts(
        run_job_on_stored_messages(job, spark, data_dir)
    )


def stream_sliding_scan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored traffic and return the sliding windows that exceed the threshold."""
    return run_job_on_stored_messages(SlidingScanJob(), spark, data_dir).read(
        SLIDING_WINDOW_ALERTS
    )
