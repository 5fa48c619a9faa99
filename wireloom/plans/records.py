"""Flatten message records and detect schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wireloom.domain.alerts import alerts, extract_linked_records
from wireloom.domain.engines import VDS, WAF
from wireloom.domain.flat_records import flatten, flatten_by_section
from wireloom.functions.columns import sum_columns
from wireloom.operators.json_leaves import SEPARATOR, explode_json_leaves
from wireloom.sources.fields import FLAT_FIELDS
from wireloom.sources.records import (
    POSITION_COLUMNS,
    split_lines,
    parse_variant_records,
)
from wireloom.sources.tables import read_table


def count_paths(messages: DataFrame) -> DataFrame:
    """Count JSON leaves per vendor, path and type; ``mapped`` flags paths in the flat schema."""
    group_cols = ["vendor", "path", "leaf_kind"]

    def count_leaves(leaves: DataFrame) -> DataFrame:
        is_empty = """leaf_kind IN ('text', 'list') AND to_json(node) IN ('""', '[]')"""
        return leaves.groupBy(*group_cols, "rest").agg(
            *sum_columns("leaves"),
            expr(f"sum(if({is_empty}, leaves, 0)) AS empty_leaves"),
        )

    records = parse_variant_records(messages).selectExpr(
        "nullif(try_variant_get(record, '$.Vendor', 'string'), '') AS vendor",
        "record",
        "1L AS leaves",
    )
    mapped_paths = [SEPARATOR.join(field.keys) for field in FLAT_FIELDS.values()]
    return (
        explode_json_leaves(records, "record", count_leaves)
        .groupBy(group_cols)
        .agg(*sum_columns("leaves", "empty_leaves"))
        .withColumn("mapped", col("path").isin(mapped_paths))
    )


def _read_traffic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_lines(read_table(spark, data_dir, "traffic_messages")).select(
        *POSITION_COLUMNS, "line"
    )


def flat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every stored connection record into one typed row with all 227 known fields."""
    return flatten(_read_traffic_lines(spark, data_dir))


def sectioned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored connection records with Section_Key names and no null strings or flags."""
    return flatten_by_section(_read_traffic_lines(spark, data_dir))


def alert_linked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the connection records of the virus and firewall alerts, with their links."""
    messages = read_table(spark, data_dir, "alert_messages")
    return extract_linked_records(
        alerts(messages, engines=[VDS, WAF], with_record=True)
    )


def record_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored alert records into path and value rows, without requiring a schema."""
    return explode_json_leaves(
        parse_variant_records(read_table(spark, data_dir, "alert_messages")), "record"
    )


def record_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: list each vendor's paths and whether the flat schema includes them."""
    return count_paths(read_table(spark, data_dir, "traffic_messages"))
