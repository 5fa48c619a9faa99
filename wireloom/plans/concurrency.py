"""Peak concurrent connections per internal service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, struct

from wireloom.functions.columns import sum_columns
from wireloom.functions.network import is_private
from wireloom.operators.sequences import Sequences
from wireloom.operators.skew import lookup_join
from wireloom.sources.records import connections
from wireloom.sources.tables import read_table
from wireloom.workspace import checkpoint

_SERVICE_KEY = ("dip", "dport", "proto")


def find_peak_concurrency(messages: DataFrame) -> DataFrame:
    """Return each service's peak concurrency, peak time, distinct sources at peak and busy time.

    A connection is open from its start second to its end second, inclusive. A sweep line visits
    only the seconds in which the count changes, so cost is independent of connection duration.
    """
    required_cols = ["dip", "dport", "start_time", "end_time"]
    records = connections(
        messages, *required_cols, "proto", "sip", required=required_cols
    )
    completed = records.where(
        is_private("dip") & expr("end_time != 0 AND end_time >= start_time")
    )
    intervals = checkpoint(
        completed.select(*_SERVICE_KEY, "sip", "start_time", "end_time")
    )
    deltas = checkpoint(
        intervals.selectExpr(
            *_SERVICE_KEY, "stack(2, start_time, 1, end_time + 1, -1) AS (time, change)"
        )
        .groupBy(*_SERVICE_KEY, "time")
        .agg(*sum_columns("change"), expr("count_if(change > 0) AS connections"))
    )
    earliest_peak = F.min(struct(-col("open"), "time"))
    peaks = (
        Sequences.of(deltas, _SERVICE_KEY, ["time"])
        .with_running_sum("open", "change")
        .with_previous(since="time")
        .rows.groupBy(*_SERVICE_KEY)
        .agg(
            *sum_columns("connections"),
            F.max("open").alias("peak_open"),
            earliest_peak["time"].alias("peak_time"),
            expr("sum(if(open - change > 0, time - since, 0)) AS busy_seconds"),
        )
    )
    open_at_peak = lookup_join(intervals, peaks, _SERVICE_KEY).where(
        "peak_time BETWEEN start_time AND end_time"
    )
    peak_stats = open_at_peak.groupBy(*peaks.columns).agg(
        count_distinct("sip").alias("peak_sources")
    )
    return peak_stats.select(*peaks.columns[:-1], "peak_sources", "busy_seconds")


def service_peak_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each internal service's peak concurrency, for flood detection and capacity planning."""
    return find_peak_concurrency(read_table(spark, data_dir, "traffic_messages"))
