"""Approximate aggregations using bounded-size sketches, for metrics too costly to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
    xxhash64,
)

from wireloom.domain.flows import flows
from wireloom.functions.times import DAY, HOUR, floor_to
from wireloom.operators.skew import lookup_join
from wireloom.sinks.store import Store
from wireloom.sinks.tables import TimePartitioner, Table, combine_by_key
from wireloom.sources.records import connections
from wireloom.sources.tables import read_table, table_path
from wireloom.workspace import measure

# 2^13 HyperLogLog registers: at most 8 KB per sketch, with a standard error near 1%.
SKETCH_PRECISION = 13
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_MERGE_AGGREGATES = {"records": "sum", "sketch": "hll_union_agg"}
PEER_SKETCHES = Table(
    "peer_sketches",
    "sip string, hour_start bigint, records bigint, sketch binary",
    combine_by_key("sip", "hour_start", **_MERGE_AGGREGATES),
    TimePartitioner("hour_start", DAY),
)


def sketch_peers(messages: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the services contacted per source and hour."""
    required_cols = ["sip", "dip", "dport", "time"]
    return (
        connections(messages, *required_cols, required=required_cols)
        .groupBy("sip", floor_to("time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("records"),
            hll_sketch_agg(xxhash64("dip", "dport"), SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_peers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct services per source and hour. Per-source totals have a null hour."""
    source_totals = combine_by_key("sip", **_MERGE_AGGREGATES)(sketches)
    return sketches.unionByName(source_totals, allowMissingColumns=True).select(
        "sip", "hour_start", "records", hll_sketch_estimate("sketch").alias("services")
    )


def estimate_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of flow size (bytes) and duration (seconds) per topic and protocol."""
    metrics = flows(messages, "start_time").selectExpr(
        "topic",
        "proto",
        """stack(2, 'bytes', flow_up + flow_down, 'seconds', end_time - start_time)
            AS (measure, value)""",
    )
    estimates = percentile_approx(
        "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    grouped = metrics.dropna().groupBy("topic", "proto", "measure")
    return (
        grouped.agg(
            count("*").alias("records"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .selectExpr("*", "explode(estimates) AS (percent, estimate)")
        .select("topic", "proto", "measure", "percent", "records", "estimate")
    )


def find_heavy_services(messages: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return the services whose fraction of all connections is at least ``min_support``.

    A frequent-items sketch with ``2 / min_support`` counters selects candidates with no false
    negatives. Only the candidates are then counted, so the long tail is never shuffled.
    """
    service_key = ["dip", "dport"]
    measured = measure(
        connections(messages, *service_key, required=service_key).select(service_key)
    )
    items = measured.rows.withColumn("item", xxhash64(*service_key))
    candidates = items.freqItems(["item"], min_support / 2).selectExpr(
        "explode(item_freqItems) AS item"
    )
    return (
        lookup_join(items, candidates, ["item"], "semi")
        .groupBy(service_key)
        .agg(count("*").alias("connections"))
        .withColumn("total", lit(measured.count).cast("bigint"))
        .where(try_divide("connections", "total") >= min_support)
    )


def approx_distinct_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly traffic sketches and use them to estimate distinct services per source."""
    store = Store.scratch(spark, "peer_sketches")
    sketches = sketch_peers(read_table(spark, data_dir, "traffic_messages"))
    batch_id = table_path(data_dir, "traffic_messages")
    store.apply_once(batch_id, lambda txn: txn.add(PEER_SKETCHES, sketches))
    return estimate_peers(store.read(PEER_SKETCHES))


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate size and duration quantiles for the stored connections."""
    return estimate_quantiles(read_table(spark, data_dir, "traffic_messages"))


def approx_heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the services that receive a large share of all connections, such as flood targets."""
    return find_heavy_services(read_table(spark, data_dir, "traffic_messages"))
