"""Traffic volume reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    first,
    grouping,
    lit,
    stack,
    try_divide,
    unix_seconds,
    when,
)

from wireloom.domain.flows import flow_totals, flows, aggregate_minute_counters
from wireloom.functions.columns import sum_columns
from wireloom.functions.network import address_zone
from wireloom.functions.times import DAY, HOUR, MINUTE, floor_to
from wireloom.operators.ranking import top_n_per_group
from wireloom.sinks.store import Store
from wireloom.sinks.tables import Table
from wireloom.sources.records import POSITION_COLUMNS
from wireloom.sources.tables import read_table
from wireloom.workspace import checkpoint

_ROLLUP_SCHEMA = (
    "period string, period_start bigint, scope string, sip string, flow_up bigint, "
    "flow_down bigint, tcp_flow bigint, sessions bigint, active_minutes bigint"
)
HOURLY_FLOWS = Table("flow_hourly", _ROLLUP_SCHEMA)
DAILY_FLOWS = Table("flow_daily", _ROLLUP_SCHEMA)


def aggregate_grouping_sets(flow_records: DataFrame) -> DataFrame:
    """Compute per-minute totals overall, by protocol, by source, and by both."""
    base_totals = flow_records.groupBy("minute_start", "sip", "proto").agg(
        *flow_totals()
    )
    grouping_sets = [
        ["minute_start", *keys] for keys in ([], ["proto"], ["sip"], ["sip", "proto"])
    ]
    key_labels = (when(grouping(key) == 0, key) for key in ("sip", "proto"))
    totals = base_totals.groupingSets(
        grouping_sets, "minute_start", "sip", "proto"
    ).agg(
        concat_ws("_", lit("minute"), *key_labels).alias("key_set"),
        *sum_columns("flow_up", "flow_down", "sessions"),
    )
    return totals.selectExpr(
        *("key_set", "minute_start", "sip", "proto", "flow_up", "flow_down"),
        "flow_up + flow_down AS flow_all",
        "sessions",
    )


def measure_lateness(flow_records: DataFrame) -> DataFrame:
    """Count records and affected minute buckets by topic, arrival hour and delay band."""
    band_expr = """CASE WHEN delay < 0 THEN 'early' WHEN delay < 60 THEN 'prompt'
        WHEN delay < 600 THEN 'late' ELSE 'very_late' END AS band"""
    arrival_time = unix_seconds("arrived_at")
    return (
        flow_records.where("end_time IS NOT NULL")
        .withColumn("delay", arrival_time - col("end_time"))
        .groupBy(
            "topic", floor_to(arrival_time, HOUR).alias("arrival_hour"), expr(band_expr)
        )
        .agg(
            count("*").alias("records"),
            expr("sum(flow_up + flow_down) AS flow_all"),
            count_distinct("minute_start").alias("minutes_touched"),
            F.max("delay").alias("max_delay"),
        )
    )


def rank_talkers(flow_records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's ``top_n`` sources by bytes, with their share of the hourly total."""
    hourly = flow_records.withColumn("hour_start", floor_to("end_time", HOUR))
    totals = hourly.groupingSets(
        [["hour_start", "sip"], ["hour_start"]], "hour_start", "sip"
    ).agg((grouping("sip") == 1).alias("whole_hour"), *flow_totals())
    # Rank the hourly total first so the top sources can read it through a window, avoiding a join.
    candidates = totals.where("whole_hour OR sip IS NOT NULL").selectExpr(
        "*", "flow_up + flow_down AS bytes"
    )
    order_by = [desc("whole_hour"), desc("bytes"), "sip"]
    hour_bytes = first("bytes").over(
        Window.partitionBy("hour_start").orderBy(*order_by)
    )
    return (
        top_n_per_group(candidates, ["hour_start"], order_by, top_n + 1)
        .withColumns(
            {"share": try_divide("bytes", hour_bytes), "place": col("place") - 1}
        )
        .where("NOT whole_hour")
        .select(
            "hour_start", "place", "sip", "flow_up", "flow_down", "sessions", "share"
        )
    )


def aggregate_zone_traffic(flow_records: DataFrame) -> DataFrame:
    """Aggregate traffic between each pair of subnets or external zones. Requires ``dip``."""
    host_pairs = flow_records.groupBy("sip", "dip", "proto").agg(*flow_totals())
    zones = address_zone("sip").alias("src_zone"), address_zone("dip").alias(
        "dest_zone"
    )
    return host_pairs.groupBy(*zones, "proto").agg(
        *sum_columns("flow_up", "flow_down", "sessions"),
        expr("count(sip, dip) AS host_pairs"),
    )


def find_spikes(
    flow_records: DataFrame,
    factor: int = 10,
    lookback_minutes: int = 30,
    min_periods: int = 3,
) -> DataFrame:
    """Find minutes in which a source sent more than ``factor`` times its rolling mean.

    The mean covers only active minutes in the lookback window and needs at least ``min_periods``.
    """
    lookback_seconds = lookback_minutes * MINUTE
    valid_flows = flow_records.dropna(subset=["sip", "end_time"])
    minute_totals = valid_flows.groupBy("sip", "minute_start").agg(
        *sum_columns("flow_up")
    )
    # Split each source's history into time chunks to bound the window partition size. The last
    # minutes of each chunk are replicated into the next to provide its baseline.
    chunk_seconds = 16 * lookback_seconds
    own_chunk = floor_to("minute_start", chunk_seconds)
    overlap_chunk = floor_to(col("minute_start") + lookback_seconds, chunk_seconds)
    chunk_window = Window.partitionBy("sip", "stretch").orderBy("minute_start")
    baseline_window = chunk_window.rangeBetween(-lookback_seconds, -1)
    return (
        minute_totals.withColumn(
            "stretch", explode(array_distinct(array(own_chunk, overlap_chunk)))
        )
        .withColumns(
            {
                "baseline_minutes": count("*").over(baseline_window),
                "sent": F.sum("flow_up").over(baseline_window),
            }
        )
        .where((col("stretch") == own_chunk) & (col("baseline_minutes") >= min_periods))
        .where(col("flow_up") * col("baseline_minutes") > factor * col("sent"))
        .withColumn("baseline_mean", try_divide("sent", "baseline_minutes"))
        .drop("stretch", "sent")
    )


def roll_up_counters(counters: DataFrame, store: Store) -> None:
    """Overwrite the hourly and daily tables with rollups of the per-minute ``counters``.

    Up and down rows count the same connections, so sessions are summed from up rows only.
    """
    sum_exprs = sum_columns("flow_up", "flow_down", "tcp_flow", "sessions")
    minute_totals = (
        counters.where("direction IN ('up', 'down')")
        .fillna(0, ["flow", "sessions"])
        .selectExpr(
            "minute_start",
            "sip",
            "if(direction = 'up', flow, 0) AS flow_up",
            "if(direction = 'down', flow, 0) AS flow_down",
            "if(proto = 'tcp', flow, 0) AS tcp_flow",
            "if(direction = 'up', sessions, 0) AS sessions",
        )
        .groupingSets(
            [["minute_start", "sip"], ["minute_start"]], "minute_start", "sip"
        )
        .agg(expr("if(grouping(sip) = 1, 'all', 'source') AS scope"), *sum_exprs)
    )
    hour = floor_to("minute_start", HOUR)
    day = floor_to("minute_start", DAY)
    periods = stack(lit(2), lit("hour"), hour, lit("day"), day)
    totals = checkpoint(
        minute_totals.select("*", periods.alias("period", "period_start"))
        .groupBy("period", "period_start", "scope", "sip")
        .agg(*sum_exprs, count("*").alias("active_minutes"))
    )
    with store.transaction() as txn:
        txn.replace(HOURLY_FLOWS, totals.where("period = 'hour'"))
        txn.replace(DAILY_FLOWS, totals.where("period = 'day'"))


def _read_flows(spark: SparkSession, data_dir: str, *extra_fields: str) -> DataFrame:
    return flows(read_table(spark, data_dir, "traffic_messages"), *extra_fields)


def flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the completed connections behind the counters, to help debug unexpected totals."""
    return _read_flows(spark, data_dir, "dip").select(
        *POSITION_COLUMNS,
        "minute_start",
        "end_time",
        "proto",
        "sip",
        "dip",
        "flow_up",
        "flow_down",
    )


def flow_minute_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the finest-grained counter table, by minute, direction, source and protocol."""
    return aggregate_minute_counters(_read_flows(spark, data_dir))


def flow_key_set_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute per-minute totals of the stored traffic for all four grouping sets."""
    return aggregate_grouping_sets(_read_flows(spark, data_dir))


def late_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flow record arrival delays, to estimate when a minute's counters are complete."""
    return measure_lateness(_read_flows(spark, data_dir))


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten sources with the most traffic in each hour."""
    return rank_talkers(_read_flows(spark, data_dir))


def subnet_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the traffic between internal subnets, and to and from external zones."""
    return aggregate_zone_traffic(_read_flows(spark, data_dir, "dip"))


def source_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a source sends far more than its trailing 30-minute baseline."""
    return find_spikes(_read_flows(spark, data_dir))


def flow_counter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored minute counters into hourly and daily tables for long-term charts."""
    store = Store.scratch(spark, "flow_rollup")
    roll_up_counters(read_table(spark, data_dir, "stored_flow_counters"), store)
    return store.read(HOURLY_FLOWS).union(store.read(DAILY_FLOWS))
