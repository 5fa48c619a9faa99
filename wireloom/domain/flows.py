"""Flows: finished connections, aggregated by the minute in which they ended."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, grouping, when

from wireloom.functions.columns import sum_columns, translate
from wireloom.functions.times import MINUTE, floor_to
from wireloom.sources.records import connections

FLOW_TOPICS = ("xdr", "xdrHttp", "xdrFile")
FLOW_FIELDS = ("end_time", "proto", "sip", "flow_up", "flow_down")

# Grouping keys for each counter table, in addition to the minute.
COUNTER_KEYS = {
    "netflowd": ("direction",),
    "netflowp": ("proto",),
    "netflowdp": ("direction", "proto"),
    "netflowip": ("sip",),
    "netflowipd": ("direction", "sip"),
    "netflowipp": ("sip", "proto"),
    "netflow": ("direction", "sip", "proto"),
}


def filter_finished_flows(records: DataFrame) -> DataFrame:
    """Drop open connections, which sensors report with End = 0, and add ``minute_start``."""
    finished_df = records.where("NOT end_time <=> 0")
    return finished_df.withColumn("minute_start", floor_to("end_time", MINUTE))


def flows(
    messages: DataFrame, *extra_fields: str, required: Sequence[str] = ()
) -> DataFrame:
    """Parse traffic messages into flow records, with any common fields in ``extra_fields``."""
    flow_messages = messages.where(col("topic").isin(*FLOW_TOPICS))
    return filter_finished_flows(
        connections(flow_messages, *FLOW_FIELDS, *extra_fields, required=required)
    )


def flow_totals() -> list[Column]:
    """Return aggregate expressions for the bytes in each direction and the ``sessions`` count."""
    return [*sum_columns("flow_up", "flow_down"), count("*").alias("sessions")]


def aggregate_minute_counters(flow_records: DataFrame) -> DataFrame:
    """Aggregate to the finest grain: an up and a down row per minute, source IP and protocol.

    Both rows have the same ``sessions`` count. Every other counter table is a rollup of these.
    """
    totals = flow_records.groupBy("minute_start", "sip", "proto").agg(*flow_totals())
    return totals.selectExpr(
        "minute_start",
        "sip",
        "proto",
        "stack(2, 'up', flow_up, 'down', flow_down) AS (direction, flow)",
        "sessions",
    )


def rollup_counters(minute_counters: DataFrame) -> DataFrame:
    """Compute all counter tables in one aggregation, labeling rows with ``counter_table``."""
    dimensions = COUNTER_KEYS["netflow"]
    grouping_sets = [["minute_start", *keys] for keys in COUNTER_KEYS.values()]
    grouped_by = concat_ws(
        " ", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    table = translate(
        grouped_by, {" ".join(keys): name for name, keys in COUNTER_KEYS.items()}
    )
    return minute_counters.groupingSets(grouping_sets, "minute_start", *dimensions).agg(
        *sum_columns("flow", "sessions"), table.alias("counter_table")
    )
