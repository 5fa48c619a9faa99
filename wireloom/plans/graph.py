"""Network graph analysis: connected components, infection reachability and host ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from wireloom.domain.alerts import alerts, live_alerts
from wireloom.domain.engines import VDS
from wireloom.domain.flows import flows
from wireloom.domain.scans import ESTABLISHED
from wireloom.functions.columns import sum_columns
from wireloom.functions.network import is_private
from wireloom.operators.graphs import (
    symmetrise_edges,
    connected_components,
    page_rank,
    propagate_min_labels,
)
from wireloom.operators.skew import lookup_join
from wireloom.sources.records import connections
from wireloom.sources.tables import read_table
from wireloom.workspace import checkpoint

# SSH, SMB and RDP.
LATERAL_PORTS = (22, 445, 3389)


def group_campaigns(messages: DataFrame) -> DataFrame:
    """Assign each address to its connected component in the graph of live alerts."""
    edges = checkpoint(
        live_alerts(messages, "src_ip", "dest_ip")
        .where("src_ip != dest_ip")
        .selectExpr("least(src_ip, dest_ip) AS src", "greatest(src_ip, dest_ip) AS dst")
        .groupBy("src", "dst")
        .agg(count("*").alias("alerts"))
    )
    edges_by_vertex = symmetrise_edges(edges).groupBy(col("src").alias("vertex"))
    vertices = edges_by_vertex.agg(
        count("*").alias("neighbours"), *sum_columns("alerts")
    )
    members = checkpoint(vertices.join(connected_components(edges), "vertex"))
    components = members.groupBy("leader").agg(
        F.min("vertex").alias("component"),
        count("*").alias("component_size"),
        expr("sum(alerts) div 2 AS component_alerts"),
    )
    return lookup_join(members, components, ["leader"]).selectExpr(
        "vertex AS address",
        "component",
        "component_size",
        "component_alerts",
        "neighbours",
    )


def build_lateral_edges(
    messages: DataFrame, ports: Sequence[int] = LATERAL_PORTS
) -> DataFrame:
    """Build edges from established login and file share connections between internal hosts."""
    columns = ["sip", "dip", "dport", "time", "syn_answered", "answer_acknowledged"]
    return (
        connections(messages, *columns, among={"dport": ports})
        .where(f"sip != dip AND {ESTABLISHED}")
        .where(is_private("sip") & is_private("dip"))
        .selectExpr("sip AS src", "dip AS dst", "time")
    )


def extract_infections(messages: DataFrame) -> DataFrame:
    """Return the ``host`` and ``alert_time`` of every virus alert with an internal source."""
    virus_alerts = alerts(messages, "src_ip", engines=[VDS]).where(is_private("src_ip"))
    return virus_alerts.selectExpr("src_ip AS host", "alert_time")


def compute_reachability(infections: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable host with its hop count from the nearest infected host."""
    seeds = infections.selectExpr(
        "host AS vertex", "struct(0 AS hops, host AS origin) AS label"
    )
    reachable = propagate_min_labels(
        seeds.distinct(),
        edges.selectExpr("src", "dst", "1 AS way").distinct(),
        offer="struct(label.hops + way AS hops, label.origin AS origin)",
        chained="earlier + way",
    )
    return reachable.selectExpr("vertex AS host", "label.*")


def compute_exposure_times(infections: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each host's earliest exposure time, from its own alert or a time-respecting path."""
    alerts_by_host = infections.where("alert_time > 0").groupBy(
        col("host").alias("vertex")
    )
    seeds = alerts_by_host.agg(
        expr("struct(min(alert_time) AS exposed_at, 'alert' AS cause) AS label")
    )
    exposed = propagate_min_labels(
        seeds,
        edges.dropna()
        .distinct()
        .selectExpr("*", "struct(time AS leaves, time AS arrives) AS way"),
        offer="""if(way.leaves >= label.exposed_at,
            struct(way.arrives AS exposed_at, 'link' AS cause), NULL)""",
        chained="""if(way.leaves >= earlier.arrives,
            struct(earlier.leaves AS leaves, way.arrives AS arrives), NULL)""",
    )
    return exposed.selectExpr("vertex AS host", "label.*")


def rank_hosts(
    messages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the unweighted, directed connection graph."""
    edges = (
        flows(messages, "dip")
        .where("sip != dip")
        .selectExpr("sip AS src", "dip AS dst")
    )
    return page_rank(edges.distinct(), iterations, damping).withColumnRenamed(
        "vertex", "address"
    )


def attack_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the addresses in the stored alerts into campaigns (connected components)."""
    return group_campaigns(read_table(spark, data_dir, "alert_messages"))


def lateral_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the internal hosts reachable from infected hosts through logins and file shares."""
    return compute_reachability(
        extract_infections(read_table(spark, data_dir, "alert_messages")),
        build_lateral_edges(read_table(spark, data_dir, "traffic_messages")),
    )


def infection_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest time each internal host could have been infected."""
    return compute_exposure_times(
        extract_infections(read_table(spark, data_dir, "alert_messages")),
        build_lateral_edges(read_table(spark, data_dir, "traffic_messages")),
    )


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the addresses in the stored traffic by PageRank centrality."""
    return rank_hosts(read_table(spark, data_dir, "traffic_messages"))
