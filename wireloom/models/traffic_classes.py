"""Predict a connection's application class from size and timing features alone.

Ports and application sections are deliberately excluded: they are missing or misleading in
exactly the connections that the sensors fail to classify.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from wireloom.models.training import SEED, feature_vector, fit_and_reload
from wireloom.sources.records import POSITION_COLUMNS, connections
from wireloom.sources.tables import read_table
from wireloom.workspace import measure, new_scratch_path

_SIZE_COLUMNS = (
    "flow_up",
    "flow_down",
    "packets_up",
    "packets_down",
    "server_flow_up",
    "server_flow_down",
    "server_packets_up",
)
_FEATURES = (
    *_SIZE_COLUMNS,
    "proto = 'tcp'",
    "end_time - start_time",
    "try_divide(flow_up, flow_down)",
    "try_divide(flow_up, packets_up)",
    "try_divide(flow_down, packets_down)",
)


def classify_connections(
    messages: DataFrame, output_dir: str, sample_size: int = 1_000_000
) -> DataFrame:
    """Predict every record's class and write per-class test accuracy to ``output_dir``/accuracy.

    The train/test split is by source port, so resent records cannot leak between the two sets.
    Larger training sets are randomly downsampled to about ``sample_size`` rows.
    """
    split_expr = """CASE WHEN nullif(sent_class, 0) IS NULL THEN 'unlabelled'
        WHEN sport % 5 = 0 THEN 'test' ELSE 'train' END"""
    records = connections(
        messages,
        *_SIZE_COLUMNS,
        "proto",
        "sport",
        "start_time",
        "end_time",
        sent_class="Class",
    )
    examples = measure(
        records.select(
            *POSITION_COLUMNS,
            expr("nullif(sent_class, 0) AS known_class"),
            expr(split_expr).alias("data_split"),
            feature_vector(_FEATURES).alias("features"),
        ),
        training=expr("count_if(data_split = 'train')"),
    )
    if not examples.metrics["training"]:
        return examples.rows.drop("features").selectExpr(
            "*", "bigint(NULL) AS predicted_class"
        )

    indexer = StringIndexer(inputCol="known_class", outputCol="label")
    tree = DecisionTreeClassifier(
        maxDepth=10, maxBins=48, minInstancesPerNode=3, seed=SEED
    )
    fraction = min(1.0, sample_size / examples.metrics["training"])
    train_df = examples.rows.where("data_split = 'train'").sample(fraction, seed=SEED)
    indexer_model, tree_model = fit_and_reload(
        Pipeline(stages=[indexer, tree]), train_df, output_dir
    ).stages
    predicted_class = lit(indexer_model.labels)[col("prediction").cast("int")].cast(
        "bigint"
    )
    predictions = tree_model.transform(examples.rows).select(
        *POSITION_COLUMNS,
        "known_class",
        "data_split",
        predicted_class.alias("predicted_class"),
    )
    accuracy_per_class(predictions).write.parquet(f"{output_dir}/accuracy")
    return predictions


def accuracy_per_class(predictions: DataFrame) -> DataFrame:
    test_by_class = predictions.where("data_split = 'test'").groupBy("known_class")
    return test_by_class.agg(
        count("*").alias("records"),
        expr("count_if(predicted_class = known_class) / count(*) AS accuracy"),
    )


def traffic_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the stored traffic and predict a class for every connection."""
    messages = read_table(spark, data_dir, "traffic_messages")
    return classify_connections(
        messages, new_scratch_path(spark, "traffic_class_model")
    )
