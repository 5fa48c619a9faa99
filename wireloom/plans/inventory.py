"""Inventories of the addresses, services, web hosts and certificates observed in the traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    lower,
    map_from_arrays,
    stack,
    struct,
)

from wireloom.domain.scans import ESTABLISHED
from wireloom.functions.columns import coalesce_zero, sum_columns
from wireloom.functions.network import address_number, is_private
from wireloom.operators.ranking import lower_medians, most_frequent, value_counts
from wireloom.sources.fields import GEO
from wireloom.sources.records import connections
from wireloom.sources.tables import read_table
from wireloom.workspace import checkpoint


def list_addresses(messages: DataFrame) -> DataFrame:
    """Aggregate connection and byte counts per address, as both source and destination."""
    endpoints = connections(
        messages, "sip", "dip", "time", "flow_up", "flow_down"
    ).selectExpr(
        "time",
        """stack(2, sip, 1, 0, flow_up, flow_down, dip, 0, 1, flow_down, flow_up)
            AS (address, as_source, as_destination, bytes_sent, bytes_received)""",
    )
    totals = (
        endpoints.where("address IS NOT NULL")
        .groupBy("address")
        .agg(
            *sum_columns("as_source", "as_destination", "bytes_sent", "bytes_received"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )
    return totals.select(
        "address",
        address_number("address").alias("address_number"),
        is_private("address").alias("is_private"),
        *totals.columns[1:],
    )


def merge_geo(messages: DataFrame) -> DataFrame:
    """Return the latest non-null value of each geo attribute per address."""
    sides = {"sip": "Conn.SipInfo", "dip": "Conn.DipInfo"}
    geo_paths = {
        f"{side}_{key}": f"{path}.{key}" for side, path in sides.items() for key in GEO
    }
    stack_cols = []
    for side in sides:
        values = array(*(f"{side}_{key}" for key in GEO))
        stack_cols += [col(side), map_from_arrays(lit(list(GEO)), values)]
    observations = (
        connections(messages, *sides, "time", **geo_paths)
        .select("time", stack(lit(len(sides)), *stack_cols).alias("address", "geo"))
        .selectExpr("time", "address", "explode(geo) AS (geo_key, geo_value)")
        .dropna(subset=["address", "geo_value"])
    )
    versions = observations.groupBy("address", "geo_key", "geo_value").agg(
        F.max(coalesce_zero("time")).alias("as_of")
    )
    return versions.groupBy("address", "geo_key").agg(
        F.max(struct("as_of", "geo_value"))["geo_value"].alias("geo_value"),
        F.max("as_of").alias("as_of"),
        count("*").alias("versions"),
    )


def profile_tcp_services(messages: DataFrame) -> DataFrame:
    """Aggregate clients, retransmissions and handshake delay per internal TCP service.

    Only established connections are included.
    """
    service_key = ["dip", "dport"]
    records = connections(
        messages,
        *("sip", "dip", "dport", "proto", "packets_up", "packets_down"),
        *("syn_answered", "answer_acknowledged"),
        required=service_key,
        resent_up="Tcp.RetranUp",
        resent_down="Tcp.RetranDown",
        delay="Tcp.SynAckDelay",
    )
    counts = checkpoint(
        value_counts(
            records.where(f"proto = 'tcp' AND {ESTABLISHED}").where(is_private("dip")),
            service_key,
            ["sip", "delay"],
            connections=count("*"),
            packets=expr("sum(packets_up + packets_down)"),
            retransmits=F.sum(
                coalesce_zero("resent_up") + coalesce_zero("resent_down")
            ),
        )
    )
    totals = counts.groupBy(service_key).agg(
        *sum_columns("connections", "packets", "retransmits"),
        count("sip").alias("clients"),
        F.max("delay").alias("max_delay"),
    )
    return totals.join(
        lower_medians(counts, service_key, "delay"), service_key, "left"
    ).selectExpr(
        *service_key,
        *("connections", "clients", "packets", "retransmits"),
        "try_divide(retransmits, packets) AS retransmit_rate",
        "median AS median_delay",
        "max_delay",
    )


def profile_web_hosts(messages: DataFrame) -> DataFrame:
    """Aggregate requests, clients, errors and content bytes per web host (case-insensitive)."""
    requests = connections(
        messages,
        "sip",
        required=["host"],
        host="Http.Host",
        url="Http.Url",
        agent="Http.UserAgent",
        status="Http.StateCode",
        content_length="Http.ContentLen",
    )
    counts = value_counts(
        requests.withColumn("host", lower("host")),
        ["host"],
        ["agent", "sip", "url"],
        requests=count("*"),
        client_errors=count_if(col("status").between(400, 499)),
        server_errors=count_if(col("status").between(500, 599)),
        content_bytes=F.sum(coalesce_zero("content_length")),
    )
    return counts.groupBy("host").agg(
        *sum_columns("requests"),
        count("sip").alias("clients"),
        count("url").alias("urls"),
        *sum_columns("client_errors", "server_errors", "content_bytes"),
        most_frequent("agent").alias("top_user_agent"),
    )


def list_certificates(messages: DataFrame) -> DataFrame:
    """Aggregate usage, verification failures and uses after expiry per server certificate."""
    handshakes = connections(
        messages,
        *("sip", "dip", "time"),
        required=["signature"],
        signature="Ssl.Server.Cert.FileLocation.Signature",
        common_name="Ssl.Server.Cert.CommonName",
        not_after="Ssl.Server.Cert.NotAfter",
        verified="Ssl.Server.Verfy",
    )
    return handshakes.groupBy("signature").agg(
        F.min("common_name").alias("common_name"),
        F.min("not_after").alias("not_after"),
        count("*").alias("connections"),
        count_distinct("dip").alias("servers"),
        count_distinct("sip").alias("clients"),
        expr("count_if(verified = 0) AS failed_checks"),
        expr("count_if(time > not_after) AS expired_uses"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
    )


def address_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every address in the stored traffic with its volume and first and last seen times."""
    return list_addresses(read_table(spark, data_dir, "traffic_messages"))


def address_geo_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the partial geo objects of each address into its current attributes."""
    return merge_geo(read_table(spark, data_dir, "traffic_messages"))


def service_tcp_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report connection quality metrics for the internal TCP services in the stored traffic."""
    return profile_tcp_services(read_table(spark, data_dir, "traffic_messages"))


def http_host_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each web host in the stored traffic."""
    return profile_web_hosts(read_table(spark, data_dir, "traffic_messages"))


def tls_certificate_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the server certificates in the stored traffic."""
    return list_certificates(read_table(spark, data_dir, "traffic_messages"))
