"""Alert reports across all detection engines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    lower,
    stack,
    substring,
    translate,
    when,
)

from wireloom.domain.alerts import (
    alerts,
    daily_class_counts,
    live_alerts,
    pivot_class_counts,
)
from wireloom.domain.engines import IDS, VDS, WAF, Engine
from wireloom.domain.scans import DEFAULT_RULES, ScanRules, find_firing_groups
from wireloom.functions.columns import sum_columns
from wireloom.functions.network import is_private
from wireloom.functions.sql_rules import register_sql_rules
from wireloom.functions.times import (
    DAY,
    format_timestamp,
    floor_to,
    local_midnight,
    microsecond_part,
)
from wireloom.operators.ranking import most_frequent, top_n_per_group, value_counts
from wireloom.operators.sessions import session_bucket, assign_session_numbers
from wireloom.operators.skew import lookup_join
from wireloom.sources.records import POSITION_COLUMNS
from wireloom.sources.tables import read_table
from wireloom.workspace import checkpoint, new_scratch_path

SITE_TIMEZONE = "+08:00"

_PLAIN_DECIMAL = r"\A-?[0-9]+([.][0-9]+)?\z"
_RULE_REPORT_SQL = """
SELECT engine,
       CASE engine WHEN 'IDS' THEN ids_class(sent_class)
                   WHEN 'VDS' THEN vds_class(sent_class)
                   ELSE waf_class(sent_class) END AS alert_class,
       protocol_name(sent_proto) AS proto,
       is_private(dest_ip) AS private_target,
       port_class(dest_port) AS port_class,
       count(*) AS alerts,
       min(minute_start(epoch_seconds(sent_time))) AS first_minute,
       max(scan_bucket(epoch_seconds(sent_time))) AS last_bucket,
       min(address_number(src_ip)) AS least_source_number
FROM {sent}
GROUP BY 1, 2, 3, 4, 5
"""


def count_by_day(messages: DataFrame, engine: Engine) -> DataFrame:
    """Return one engine's daily alert counts, pivoted to one column per class."""
    return pivot_class_counts(
        daily_class_counts(alerts(messages, engines=[engine])), engine
    )


def localise_times(messages: DataFrame, timezone: str = SITE_TIMEZONE) -> DataFrame:
    """Convert each alert's time to ``timezone``; out-of-range timestamps yield null."""
    localised = alerts(messages, "sent_time").withColumn(
        "local_time", format_timestamp("alert_time", timezone)
    )
    return localised.select(
        *POSITION_COLUMNS,
        "alert_time",
        microsecond_part("sent_time").alias("micros"),
        "local_time",
        translate(substring("local_time", 1, 13), "- ", "").alias("hour_key"),
        substring("local_time", 15, 2).alias("minute_text"),
        local_midnight("local_time", timezone).alias("local_day_start"),
    )


def report_with_sql_rules(messages: DataFrame) -> DataFrame:
    """Aggregate alerts by class, protocol and target, derived in SQL from the raw values."""
    register_sql_rules(messages.sparkSession)
    columns = [
        "sent_class",
        "sent_proto",
        "sent_time",
        "src_ip",
        "dest_ip",
        "dest_port",
    ]
    raw_alerts = alerts(messages, *columns).select("engine", *columns)
    return messages.sparkSession.sql(_RULE_REPORT_SQL, sent=raw_alerts)


def unify_alerts(
    alert_messages: DataFrame,
    traffic_messages: DataFrame,
    rules: ScanRules = DEFAULT_RULES,
) -> DataFrame:
    """Union the three engines' alerts and the firing scan groups into a common schema."""
    engine_alerts = alerts(alert_messages, "src_ip", "dest_ip", "title").selectExpr(
        "engine",
        "alert_time",
        "alert_class",
        "src_ip",
        "dest_ip",
        "tag",
        "title",
        "1L AS hits",
    )
    scan_alerts = find_firing_groups(traffic_messages, rules).selectExpr(
        "'SCAN' AS engine",
        "bucket_start AS alert_time",
        "conntype AS alert_class",
        "if(scantype = 'source', host, NULL) AS src_ip",
        "if(scantype = 'direct', host, NULL) AS dest_ip",
        "'online' AS tag",
        "port_class AS title",
        "hits",
    )
    return engine_alerts.unionByName(scan_alerts).select(
        *("engine", "alert_time", "alert_class", "src_ip", "dest_ip"),
        is_private("src_ip").alias("src_private"),
        is_private("dest_ip").alias("dest_private"),
        *("tag", "title", "hits"),
    )


def rank_attackers(messages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` source IPs by live IDS and WAF alert count."""
    attacks = live_alerts(messages, "src_ip", "dest_ip", engines=[IDS, WAF])
    counts = value_counts(
        attacks.where("src_ip IS NOT NULL").withColumn(
            "day_start", floor_to("alert_time", DAY)
        ),
        ["day_start", "src_ip"],
        ["alert_class", "dest_ip"],
        alerts=count("*"),
        ids_alerts=count_if(col("engine") == IDS.name),
        waf_alerts=count_if(col("engine") == WAF.name),
    )
    source_stats = counts.groupBy("day_start", "src_ip").agg(
        *sum_columns("alerts", "ids_alerts", "waf_alerts"),
        count("dest_ip").alias("targets"),
        most_frequent("alert_class").alias("top_class"),
    )
    order_by = [desc("alerts"), desc("targets"), "src_ip"]
    ranked = top_n_per_group(source_stats, ["day_start"], order_by, top_n)
    return ranked.select("day_start", "place", *source_stats.columns[1:])


def aggregate_attacks_by_location(messages: DataFrame) -> DataFrame:
    """Aggregate live alerts by each endpoint's location, averaging the valid coordinates."""
    fields = ("ip", "country", "province", "longitude", "latitude")
    src_cols, dest_cols = (
        [f"{side}_{field}" for field in fields] for side in ("src", "dest")
    )
    endpoints = live_alerts(messages, *src_cols, *dest_cols).select(
        "engine",
        stack(lit(2), lit("src"), *src_cols, lit("dest"), *dest_cols).alias(
            "side", *fields
        ),
    )
    has_valid_coords = col("longitude").rlike(_PLAIN_DECIMAL) & col("latitude").rlike(
        _PLAIN_DECIMAL
    )

    def average_coordinate(column: str) -> Column:
        return avg(when(has_valid_coords, col(column).try_cast("double"))).alias(column)

    return endpoints.groupBy("engine", "side", "country", "province").agg(
        count("*").alias("alerts"),
        count_distinct("ip").alias("addresses"),
        average_coordinate("longitude"),
        average_coordinate("latitude"),
    )


def group_alerts_into_incidents(
    messages: DataFrame, max_gap_seconds: int = 300
) -> DataFrame:
    """Sessionise live alerts into incidents by engine, class, source IP and destination IP.

    Consecutive alerts in an incident are at most ``max_gap_seconds`` apart.
    """
    keys = ["engine", "alert_class", "src_ip", "dest_ip"]
    session_gap = max_gap_seconds + 1
    time_bounds = F.min("first_time").alias("first_time"), F.max("last_time").alias(
        "last_time"
    )
    port_counts = checkpoint(
        live_alerts(messages, "src_ip", "dest_ip", "src_port")
        .selectExpr(
            *keys, "src_port", "alert_time AS first_time", "alert_time AS last_time"
        )
        .groupBy(*keys, session_bucket("first_time", session_gap), "src_port")
        .agg(*time_bounds, count("*").alias("alerts"))
    )
    buckets = port_counts.groupBy(*keys, "cell").agg(*time_bounds)
    incidents = assign_session_numbers(
        buckets, keys, "first_time", "last_time", session_gap
    ).selectExpr(*keys, "cell", "CAST(session_no AS int) AS incident_no")
    return (
        lookup_join(port_counts, incidents, [*keys, "cell"])
        .groupBy(*keys, "incident_no")
        .agg(
            *time_bounds,
            *sum_columns("alerts"),
            count_distinct("src_port").alias("source_ports"),
        )
    )


def summarise_waf_rules(messages: DataFrame) -> DataFrame:
    """Summarise each WAF rule's live, offline and rule test alert counts, sources and targets."""
    waf_alerts = alerts(
        messages,
        "rule_id",
        "rule_file",
        "severity",
        "src_ip",
        "hostname",
        "uri",
        engines=[WAF],
    )
    counts = value_counts(
        waf_alerts.withColumn("hostname", lower("hostname")),
        ["rule_id"],
        ["rule_file", "severity", "src_ip", "hostname", "uri"],
        live_alerts=count_if("live"),
        offline_alerts=expr("count_if(tag = 'offline')"),
        rule_test_alerts=expr("count_if(tag = 'rule')"),
    )
    return counts.groupBy("rule_id").agg(
        F.min("rule_file").alias("rule_file"),
        *sum_columns("live_alerts", "offline_alerts", "rule_test_alerts"),
        F.max("severity").alias("max_severity"),
        count("src_ip").alias("sources"),
        count("hostname").alias("hostnames"),
        most_frequent("uri").alias("top_uri"),
    )


def count_waf_tags(messages: DataFrame) -> DataFrame:
    """Count live WAF alerts per day and rule tag; untagged alerts are counted under null."""
    exploded_tag = expr(
        "explode_outer(array_except(tags, array('', NULL))) AS rule_tag"
    )
    return (
        live_alerts(messages, "tags", "src_ip", "rule_id", engines=[WAF])
        .select(
            floor_to("alert_time", DAY).alias("day_start"),
            exploded_tag,
            "src_ip",
            "rule_id",
        )
        .groupBy("day_start", "rule_tag")
        .agg(
            count("*").alias("alerts"),
            count_distinct("src_ip").alias("sources"),
            count_distinct("rule_id").alias("rules"),
        )
    )


def summarise_tasks(messages: DataFrame) -> DataFrame:
    """Summarise findings per offline or rule test task, counting those live detection missed."""
    finding_keys = ["engine", "src_ip", "dest_ip", "alert_class"]
    findings = checkpoint(
        alerts(messages, "src_ip", "dest_ip", engines=[VDS, WAF])
        .groupBy(*finding_keys, expr("if(live, NULL, tag) AS tag"), "task_id")
        .agg(
            count("*").alias("alerts"),
            F.min("alert_time").alias("first_time"),
            F.max("alert_time").alias("last_time"),
        )
    )
    live_findings = findings.where("tag IS NULL").selectExpr(
        *finding_keys, "true AS known"
    )
    return (
        lookup_join(
            findings.where("tag IS NOT NULL"), live_findings, finding_keys, "left"
        )
        .groupBy("engine", "tag", "task_id")
        .agg(
            *sum_columns("alerts"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            count("*").alias("findings"),
            expr("count_if(known IS NULL) AS new_findings"),
        )
    )


def ids_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily IDS alert counts from the stored messages."""
    return count_by_day(read_table(spark, data_dir, "alert_messages"), IDS)


def vds_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily VDS (virus) alert counts, excluding offline findings."""
    return count_by_day(read_table(spark, data_dir, "alert_messages"), VDS)


def waf_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily WAF alert counts, excluding offline and rule test findings."""
    return count_by_day(read_table(spark, data_dir, "alert_messages"), WAF)


def alert_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored alert's time to the site's time zone."""
    return localise_times(read_table(spark, data_dir, "alert_messages"))


def sql_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the jobs' rules as SQL functions and use them to report on the stored alerts."""
    return report_with_sql_rules(read_table(spark, data_dir, "alert_messages"))


def unified_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all alert types to one table, partitioned by engine, and return it."""
    feed = unify_alerts(
        read_table(spark, data_dir, "alert_messages"),
        read_table(spark, data_dir, "traffic_messages"),
    )
    output_path = new_scratch_path(spark, "alert_feed")
    feed.write.partitionBy("engine").parquet(output_path)
    return spark.read.schema(feed.schema).parquet(output_path).select(feed.columns)


def top_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten most active attack sources."""
    return rank_attackers(read_table(spark, data_dir, "alert_messages"))


def attack_geo_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored alerts by country and province, with coordinates for a map."""
    return aggregate_attacks_by_location(read_table(spark, data_dir, "alert_messages"))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored alerts into incidents to reduce noise for analysts."""
    return group_alerts_into_incidents(read_table(spark, data_dir, "alert_messages"))


def waf_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored WAF alerts per rule."""
    return summarise_waf_rules(read_table(spark, data_dir, "alert_messages"))


def waf_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored WAF alerts per day and rule tag."""
    return count_waf_tags(read_table(spark, data_dir, "alert_messages"))


def offline_task_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the tasks that reprocessed historical captures."""
    return summarise_tasks(read_table(spark, data_dir, "alert_messages"))
