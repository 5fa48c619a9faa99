"""Shared helpers for supervised models: feature vectors, persistence and test set evaluation.

Input rows have a ``data_split`` (``train``, ``test`` or ``unlabelled``) and a numeric ``label``.
"""

import json
import logging
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wireloom.sinks.files import HadoopDirectory
from wireloom.workspace import measure

log = logging.getLogger(__name__)

SEED = 7


def feature_vector(expressions: Iterable[str]) -> Column:
    """Build a feature vector from SQL expressions, imputing nulls as -1 (never a valid count)."""
    values = ", ".join(f"coalesce(CAST({expr} AS double), -1D)" for expr in expressions)
    return array_to_vector(F.expr(f"array({values})"))


def fit_and_reload(estimator: Estimator, train_df: DataFrame, output_dir: str) -> Model:
    """Fit, save and reload a model, so results match later predictions from the saved copy."""
    model = estimator.fit(train_df)
    model.save(f"{output_dir}/model")
    return type(model).load(f"{output_dir}/model")


def write_model_metrics(
    spark: SparkSession, output_dir: str, metrics: Mapping[str, Any]
) -> None:
    """Keep the figures beside the model, in ``quality.json``."""
    log.info("quality of the model in %s: %s", output_dir, metrics)
    HadoopDirectory(spark, output_dir).create_text(
        "quality.json", json.dumps(metrics, indent=2)
    )


def fit_and_score_binary(
    examples: DataFrame, estimator: Estimator, output_dir: str
) -> DataFrame:
    """Fit a classifier, add ``score`` (the probability of label 1) and write test set metrics.

    Unless the training set contains both classes, no model is fitted and every score is 0.5.
    """
    label_counts = {
        f"{split}_{name}": F.expr(
            f"count_if(data_split = '{split}' AND label = {label})"
        )
        for split in ("train", "test")
        for label, name in enumerate(("negatives", "positives"))
    }
    measured = measure(examples, **label_counts)
    metrics = dict(measured.metrics)
    scored = measured.rows.withColumn("score", lit(0.5))
    if metrics["train_negatives"] and metrics["train_positives"]:
        model = fit_and_reload(
            estimator, measured.rows.where("data_split = 'train'"), output_dir
        )
        predictions = model.transform(measured.rows)
        scored = predictions.withColumn("score", vector_to_array("probability")[1])
    if metrics["test_negatives"] and metrics["test_positives"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        metrics["area_under_roc"] = evaluator.evaluate(
            scored.where("data_split = 'test'")
        )
    write_model_metrics(examples.sparkSession, output_dir, metrics)
    return scored
