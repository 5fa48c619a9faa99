"""Normalize alerts from all engines to a common schema.

Every alert has ``engine``, ``alert_time``, ``alert_class``, ``tag`` and ``live``. An alert is
*live* unless its tag identifies an offline task that reprocesses historical captures.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    when,
)

from wireloom.domain.engines import ENGINES, Engine
from wireloom.domain.flat_records import LINKED_FIELDS, flat_value_sql
from wireloom.functions.columns import coalesce_zero, translate
from wireloom.functions.times import DAY, floor_to
from wireloom.sources.records import (
    POSITION_COLUMNS,
    parse_lines,
    split_lines,
    filter_valid_lines,
)

# Target table for an alert's connection record. Unknown tags are treated as online.
RECORD_TABLE_BY_TAG = {
    "online": "xdr",
    "offline": "xdr_offline",
    "rule": "xdr_offline_rule",
    "portscan": "portscan_xdr",
}
_REQUIRED_FIELDS = ("alert_time", "sent_class", "has_alert", "tag", "task_id")


def parse_alerts(
    messages: DataFrame,
    *extra_fields: str,
    engines: Sequence[Engine] = ENGINES,
    with_record: bool = False,
) -> DataFrame:
    """Parse messages into one row per line, with a rejection ``reason`` for invalid alerts.

    ``extra_fields`` are null for engines that do not define them. A single parse covers all
    engines and, if ``with_record`` is set, the flattened connection ``record``.
    """
    engine_by_topic = {
        topic: engine.name for engine in engines for topic in engine.topics
    }
    lines = split_lines(
        messages.withColumn("engine", translate("topic", engine_by_topic))
    )
    parsed_df = _parse_by_engine(
        lines, dict.fromkeys([*_REQUIRED_FIELDS, *extra_fields]), engines, with_record
    )

    def apply_per_engine(rule: Callable[[Engine], Column]) -> Column:
        return coalesce(*(when(col("engine") == e.name, rule(e)) for e in engines))

    tag = coalesce("tag", lit("online"))
    is_live = apply_per_engine(lambda engine: ~tag.isin(list(engine.task_tables)))
    return parsed_df.withColumns(
        {
            "reason": coalesce("reason", apply_per_engine(_rejection_reason)),
            "alert_time": coalesce_zero("alert_time"),
            "alert_class": apply_per_engine(
                lambda engine: engine.classify("sent_class")
            ),
            "tag": tag,
            "live": is_live,
            "task_id": when(~is_live, coalesce("task_id", lit("0"))),
        }
    ).drop("has_alert")


def _parse_by_engine(
    lines: DataFrame,
    field_names: Iterable[str],
    engines: Sequence[Engine],
    with_record: bool,
) -> DataFrame:
    """Extract each field from the JSON path defined by the line's engine."""
    fields, select_exprs = {}, []
    for name in field_names:
        field_engines = [engine for engine in engines if name in engine.fields]
        fields |= {
            f"{engine.name}_{name}": engine.fields[name] for engine in field_engines
        }
        cases = " ".join(
            f"WHEN '{engine.name}' THEN {engine.name}_{name}"
            for engine in field_engines
        )
        select_exprs.append(
            f"CASE engine {cases} END AS `{name}`"
            if field_engines
            else f"NULL AS `{name}`"
        )
    if with_record:
        fields |= {f"record_{name}": field for name, field in LINKED_FIELDS.items()}
        record_exprs = (
            f"{flat_value_sql(f'record_{name}', field)} AS `{name}`"
            for name, field in LINKED_FIELDS.items()
        )
        select_exprs.append(f"struct({', '.join(record_exprs)}) AS record")
    return parse_lines(lines, fields).selectExpr(
        *lines.columns, "reason", *select_exprs
    )


def _rejection_reason(engine: Engine) -> Column:
    if engine.sends_connection:
        return when(~col("has_alert"), "no_alert")
    return when(isnull("alert_time"), "no_time")


def alerts(
    messages: DataFrame,
    *extra_fields: str,
    engines: Sequence[Engine] = ENGINES,
    with_record: bool = False,
) -> DataFrame:
    """Return the valid alerts from ``engines``, regardless of tag."""
    topics = [topic for engine in engines for topic in engine.topics]
    alert_messages = messages.where(col("topic").isin(topics))
    return filter_valid_lines(
        parse_alerts(
            alert_messages, *extra_fields, engines=engines, with_record=with_record
        )
    )


def live_alerts(
    messages: DataFrame, *extra_fields: str, engines: Sequence[Engine] = ENGINES
) -> DataFrame:
    return alerts(messages, *extra_fields, engines=engines).where("live")


def alert_id() -> Column:
    """Build a unique ID from the alert's source position. The ID is stable across replays."""
    return concat_ws(":", *POSITION_COLUMNS)


def extract_linked_records(alerts_df: DataFrame) -> DataFrame:
    """Return the connection record and ``record_table`` of each alert parsed ``with_record``."""
    return alerts_df.select(
        *POSITION_COLUMNS,
        alert_id().alias("alert_id"),
        col("engine").alias("alert_type"),
        translate("tag", RECORD_TABLE_BY_TAG, RECORD_TABLE_BY_TAG["online"]).alias(
            "record_table"
        ),
        "record.*",
    )


def daily_class_counts(alerts_df: DataFrame) -> DataFrame:
    """Count live alerts per engine, UTC day and class."""
    day = floor_to("alert_time", DAY).alias("day_start")
    grouped = alerts_df.where("live").groupBy("engine", day, "alert_class")
    return grouped.agg(count("*").alias("alerts"))


def pivot_class_counts(class_counts: DataFrame, engine: Engine) -> DataFrame:
    """Pivot an engine's :func:`daily_class_counts` to one row per day; missing classes get 0."""
    agg_exprs = [
        expr(f"sum(if(alert_class = '{name}', alerts, 0)) AS {name}")
        for name in engine.classify.classes
    ]
    return (
        class_counts.where(col("engine") == engine.name)
        .groupBy("day_start")
        .agg(*agg_exprs)
    )
