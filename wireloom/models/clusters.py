"""Cluster source hosts by behaviour to separate workstations, visitors, gateways and scanners."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from wireloom.domain.flows import flow_totals, flows
from wireloom.models.training import SEED, feature_vector
from wireloom.sources.tables import read_table
from wireloom.workspace import measure, new_scratch_path

# Log-scale the features because hosts differ by orders of magnitude.
_LOG_FEATURES = {
    name: f"ln(1 + greatest({name}, 0))"
    for name in ("sessions", "flow_up", "flow_down", "peers", "ports")
}


def cluster_sources(
    messages: DataFrame, output_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Return each source host's totals and ``cluster_no``.

    Cluster centroids and sizes are written to ``output_dir``/centres.
    """
    records = flows(messages, "dip", "dport", required=["sip"])
    hosts = measure(
        records.groupBy(col("sip").alias("host"))
        .agg(
            *flow_totals(),
            count_distinct("dip").alias("peers"),
            count_distinct("dport").alias("ports"),
        )
        .select("host", *_LOG_FEATURES),
        varied=F.expr(
            " OR ".join(f"min({expr}) < max({expr})" for expr in _LOG_FEATURES.values())
        ),
    )
    clustered = hosts.rows.withColumn("cluster_no", lit(0))
    if hosts.metrics["varied"]:
        features_df = hosts.rows.withColumn(
            "features", feature_vector(_LOG_FEATURES.values())
        )
        kmeans = KMeans(
            k=num_clusters, maxIter=50, tol=1e-2, seed=SEED, predictionCol="cluster_no"
        )
        clustered = kmeans.fit(features_df).transform(features_df).drop("features")
    centroid_cols = [
        F.expr(f"avg({expr}) AS log_{name}") for name, expr in _LOG_FEATURES.items()
    ]
    centroids = clustered.groupBy("cluster_no").agg(
        count("*").alias("hosts"), *centroid_cols
    )
    centroids.write.parquet(f"{output_dir}/centres")
    return clustered


def host_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the source hosts in the stored traffic into five clusters by behaviour."""
    messages = read_table(spark, data_dir, "traffic_messages")
    return cluster_sources(messages, new_scratch_path(spark, "host_clusters"))
