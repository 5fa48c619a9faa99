"""Unsupervised anomaly scoring of hourly traffic against a per-host baseline.

Each hour's log-scaled features are compared with the same host's *other* hours (leave-one-out),
so an attack cannot inflate its own baseline. For hosts with little history, the baseline is
shrunk towards the global baseline across all hosts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
)

from wireloom.domain.scans import ESTABLISHED
from wireloom.functions.times import HOUR, floor_to
from wireloom.operators.skew import lookup_join
from wireloom.sources.records import connections
from wireloom.sources.tables import read_table
from wireloom.workspace import measure

# Weight of the global prior, in hours of a host's own history.
PRIOR_HOURS = 1
# Added to the variance so tiny deviations don't score high on a perfectly regular host.
MIN_VARIANCE = 0.1

HOST_FEATURES = {
    "sessions": "count(*)",
    "flow_up": "sum(flow_up)",
    "flow_down": "sum(flow_down)",
    "peers": "count(DISTINCT dip)",
    "ports": "count(DISTINCT dport)",
    "failed": f"count_if(proto = 'tcp' AND NOT ({ESTABLISHED}))",
}


def score_host_hours(messages: DataFrame) -> DataFrame:
    """Return the features, ``score`` and ``main_trait`` for each source host and active hour.

    The score is the L2 norm of the positive feature z-scores; values up to about 3 are normal.
    ``main_trait`` is the feature with the highest z-score, or null if none exceeds its baseline.
    """
    records = connections(
        messages,
        *("sip", "dip", "dport", "time", "proto", "flow_up", "flow_down"),
        *("syn_answered", "answer_acknowledged"),
        required=["sip", "time"],
    )
    log_features = {name: log1p(greatest(name, lit(0))) for name in HOST_FEATURES}
    moments = {f"mean_{name}": log_value for name, log_value in log_features.items()}
    moments |= {
        f"square_{name}": log_value * log_value
        for name, log_value in log_features.items()
    }
    host_hours = measure(
        records.groupBy(
            col("sip").alias("host"), floor_to("time", HOUR).alias("hour_start")
        ).agg(
            *(
                expr(f"{aggregate} AS {name}")
                for name, aggregate in HOST_FEATURES.items()
            )
        ),
        **{moment: avg(value) for moment, value in moments.items()},
    )
    host_totals = host_hours.rows.groupBy("host").agg(
        (count("*") - 1).alias("other_hours"),
        *(F.sum(value).alias(moment) for moment, value in moments.items()),
    )

    def estimate_baseline(moment: str) -> Column:
        other_hours_sum = col(moment) - moments[moment]
        prior = host_hours.metrics[moment] or 0
        return (other_hours_sum + PRIOR_HOURS * prior) / (
            col("other_hours") + PRIOR_HOURS
        )

    z_scores = []
    for name, log_value in log_features.items():
        mean = estimate_baseline(f"mean_{name}")
        variance = estimate_baseline(f"square_{name}") - mean * mean
        z_score = greatest((log_value - mean) / sqrt(variance + MIN_VARIANCE), lit(0.0))
        z_scores.append(struct(z_score.alias("excess"), lit(name).alias("trait")))
    scored = lookup_join(host_hours.rows, host_totals, ["host"]).withColumn(
        "traits", array(*z_scores)
    )
    return scored.selectExpr(
        *host_hours.rows.columns,
        "other_hours",
        "sqrt(aggregate(traits.excess, 0D, (so_far, excess) -> so_far + excess * excess)) AS score",
        "if(array_max(traits).excess > 0, array_max(traits).trait, NULL) AS main_trait",
    )


def host_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every host and hour in the stored traffic to surface anomalies that no rule covers."""
    return score_host_hours(read_table(spark, data_dir, "traffic_messages"))
