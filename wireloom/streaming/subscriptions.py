"""Subscribes jobs to their topics, starting from the offsets stored in the database."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.columns import sum_columns
from wireloom.operators.unions import union_all
from wireloom.sources.tables import literal_dataframe, read_table
from wireloom.streaming.intake import INTAKE, PARTITION_KEY, START_POINT_SCHEMA
from wireloom.streaming.launcher import Launcher
from wireloom.streaming.runner import RunningJob


def summarize_subscriptions(runs: Iterable[RunningJob]) -> DataFrame:
    """Return the start offset, end offset and message count for each job and partition."""
    summaries = []
    for run in runs:
        start_points = literal_dataframe(
            run.store.spark, run.start_points, START_POINT_SCHEMA
        )
        by_partition = run.store.read(INTAKE).groupBy(*PARTITION_KEY)
        totals = by_partition.agg(
            F.max("end_offset").alias("reached"), *sum_columns("messages")
        )
        summaries.append(start_points.join(totals, list(PARTITION_KEY), "left"))
    return union_all(summaries).selectExpr(
        *("reader", *PARTITION_KEY, "saved_offset", "resumed", "start_offset"),
        "greatest(end_offset, reached) AS end_offset",
        "coalesce(messages, 0) AS messages",
    )


def run_jobs_from_offsets(launcher: Launcher, stored_offsets: DataFrame) -> DataFrame:
    """Run the launcher's five jobs from the stored offsets and summarize what they consumed."""
    launcher.start(offset_table=stored_offsets)
    runs = list(launcher.running.values())
    launcher.wait()
    return summarize_subscriptions(runs)


def run_broker_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five jobs from their saved offsets, using the stored messages as the source."""
    stored_offsets = read_table(spark, data_dir, "stored_offsets")
    return run_jobs_from_offsets(Launcher.over_tables(spark, data_dir), stored_offsets)
