"""Train on analyst verdicts to predict true positives and prioritise unreviewed alerts."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, expr, substring_index

from wireloom.functions.network import is_private
from wireloom.functions.times import DAY, HOUR
from wireloom.models.training import fit_and_score_binary
from wireloom.sources.tables import read_table
from wireloom.workspace import new_scratch_path

_NUM_HASH_FEATURES = 4_096
# Ports at or above this value are mostly ephemeral, so they share one category.
_HIGH_PORTS = 10_000


def with_alert_features(alerts: DataFrame) -> DataFrame:
    """Add ``features``. Hashing needs no vocabulary, so it handles null and unseen values."""
    feature_cols = {
        "table_trait": F.col("target_table"),
        "class_trait": F.col("alert_class"),
        "engine_class_trait": concat(
            substring_index("target_table", "_", 2), "alert_class"
        ),
        "severity_trait": F.col("severity"),
        "port_trait": expr(
            f"if(dest_port >= {_HIGH_PORTS}, 'high', string(dest_port))"
        ),
        "direction_trait": concat_ws(" ", is_private("src_ip"), is_private("dest_ip")),
        "daytime_trait": expr(f"pmod(alert_time, {DAY}) div {3 * HOUR}"),
    }
    enriched = alerts.withColumns(
        {name: col.cast("string") for name, col in feature_cols.items()}
    )
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=list(feature_cols),
        outputCol="features",
    )
    return hasher.transform(enriched).drop(*feature_cols)


def score_alerts(alerts: DataFrame, output_dir: str) -> DataFrame:
    """Score each alert's probability of being confirmed. Ids divisible by 5 are held out."""
    split_expr = """CASE WHEN NOT coalesce(verdict IN ('confirmed', 'false_alarm'), false)
        THEN 'unlabelled' WHEN alert_id % 5 = 0 THEN 'test' ELSE 'train' END"""
    examples = with_alert_features(alerts).selectExpr(
        "alert_id",
        "verdict",
        f"{split_expr} AS data_split",
        "CAST(verdict = 'confirmed' AS double) AS label",
        "features",
    )
    classifier = LogisticRegression(
        regParam=0.01, maxIter=25, tol=1e-4, family="binomial"
    )
    scored = fit_and_score_binary(examples, classifier, output_dir)
    return scored.select("alert_id", "verdict", "data_split", "score")


def alert_triage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the triage model on the stored alerts that have a verdict, and score every alert."""
    alerts = read_table(spark, data_dir, "stored_alerts")
    return score_alerts(alerts, new_scratch_path(spark, "triage_model"))
