"""Detect and quarantine invalid lines, and recover records from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when

from wireloom.domain.alerts import parse_alerts
from wireloom.operators.unions import union_all
from wireloom.sources.feeds import ALERT, TRAFFIC
from wireloom.sources.records import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    normalise_lenient_json,
    parse_lines,
    split_lines,
    filter_invalid_lines,
    filter_valid_lines,
)
from wireloom.sources.tables import read_table
from wireloom.workspace import checkpoint, new_scratch_path

_QUARANTINE_COLUMNS = ("feed", *POSITION_COLUMNS, "reason", "line")


def parse_feed_lines(
    traffic_messages: DataFrame, alert_messages: DataFrame
) -> DataFrame:
    """Parse every line of both feeds, setting a rejection ``reason`` on invalid lines."""
    lines_by_feed = {
        TRAFFIC: parse_lines(split_lines(traffic_messages), {}),
        ALERT: parse_alerts(alert_messages),
    }
    return union_all(
        lines.withColumn("feed", lit(feed)).select(*_QUARANTINE_COLUMNS)
        for feed, lines in lines_by_feed.items()
    )


def validate_lines(traffic_messages: DataFrame, alert_messages: DataFrame) -> DataFrame:
    """Return one row per invalid line, plus one summary row for each topic's valid lines.

    Summary rows have a null ``reason`` and the valid line count in ``lines``.
    """
    error_details = {
        name: when(isnotnull("reason"), col(name))
        for name in (*POSITION_COLUMNS[1:], "line")
    }
    parsed = parse_feed_lines(traffic_messages, alert_messages).withColumns(
        error_details
    )
    return parsed.groupBy(*_QUARANTINE_COLUMNS).agg(count("*").alias("lines"))


def count_lines(validated: DataFrame) -> DataFrame:
    """Count valid and invalid lines per topic. Messages with no payload are counted separately."""
    return validated.groupBy("feed", "topic").agg(
        expr("sum(if(reason IS NULL, lines, 0)) AS usable_lines"),
        expr("count_if(reason != 'no_payload') AS unusable_lines"),
        expr("count_if(reason = 'no_payload') AS empty_messages"),
    )


def quarantine_lines(validated: DataFrame, output_dir: str) -> DataFrame:
    """Write ``folder``/lines, divided by reason, and ``folder``/line_counts; return the lines."""
    validated = checkpoint(validated)
    count_lines(validated).write.parquet(f"{output_dir}/line_counts")
    filter_invalid_lines(validated).drop("lines").write.partitionBy("reason").parquet(
        f"{output_dir}/lines"
    )
    schema = f"feed string, {POSITION_SCHEMA}, line string, reason string"
    quarantined = validated.sparkSession.read.schema(schema).parquet(
        f"{output_dir}/lines"
    )
    return quarantined.select(*_QUARANTINE_COLUMNS)


def repair_lines(quarantined: DataFrame) -> DataFrame:
    """Return one row per record recovered from quarantine, as a ``payload`` to replay to its topic.

    Only unambiguous errors are repaired: single quotes, raw control characters, and records
    wrapped in an array (numbered by ``item_no``) or in a string. Truncated lines are skipped
    because the missing content cannot be recovered.
    """
    items_expr = (
        "if(startswith(text, '['), from_json(text, 'array<string>'), array(text))"
    )
    passthrough_cols = [
        name for name in quarantined.columns if name not in ("reason", "line")
    ]
    candidates = quarantined.withColumn("text", normalise_lenient_json()).selectExpr(
        *passthrough_cols, "reason AS fault", f"posexplode({items_expr}) AS (pos, line)"
    )
    reparsed = parse_lines(candidates.where("fault IN ('bad_json', 'not_object')"), {})
    return filter_valid_lines(reparsed).selectExpr(
        *passthrough_cols,
        "pos + 1 AS item_no",
        "fault",
        r"replace(line, '\n', ' ') AS payload",
    )


def _read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, f"{feed}_messages") for feed in (TRAFFIC, ALERT)
    ]


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid lines of both feeds, with their position, for repair and replay."""
    validated = validate_lines(*_read_feeds(spark, data_dir))
    return quarantine_lines(validated, new_scratch_path(spark, "quarantine"))


def topic_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid lines per topic, to detect sensors that send malformed data."""
    return count_lines(
        parse_feed_lines(*_read_feeds(spark, data_dir)).withColumn("lines", lit(1))
    )


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from the invalid lines of both feeds, ready for replay."""
    return repair_lines(
        filter_invalid_lines(parse_feed_lines(*_read_feeds(spark, data_dir)))
    )
