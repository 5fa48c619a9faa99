"""SQL UDF equivalents of the jobs' scalar column functions.

They are plain SQL expressions, so Spark inlines them into the calling query.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from wireloom.functions.alert_classes import (
    OTHER,
    ClassRule,
    ids_class,
    vds_class,
    waf_class,
)
from wireloom.functions.columns import sql_map
from wireloom.functions.network import (
    INTERNAL_PORTS,
    IPV4_PATTERN,
    PRIVATE_PATTERN,
    TCP,
)
from wireloom.functions.times import (
    BUCKET_SECONDS,
    MAX_TIME_AS_SECONDS,
    MICROS_PER_SECOND,
    MINUTE,
)


def _class_lookup_sql(rule: ClassRule) -> str:
    key = "lower(sent)" if rule.ignore_case else "sent"
    return f"coalesce(try_element_at({sql_map(rule.names)}, {key}), '{OTHER}')"


def _build_function_definitions(internal_ports: Sequence[int]) -> dict[str, str]:
    minute_sql = f"coalesce(moment - pmod(moment, {MINUTE}), 0)"
    address_number_sql = " + ".join(
        f"try_cast(split_part(address, '.', {position}) AS BIGINT) * {256 ** (4 - position)}"
        for position in range(1, 5)
    )
    ports = ", ".join(f"{port:d}" for port in internal_ports)
    return {
        "epoch_seconds(sent BIGINT) RETURNS BIGINT": (
            f"if(sent > {MAX_TIME_AS_SECONDS} OR sent < -{MAX_TIME_AS_SECONDS},"
            f" sent div {MICROS_PER_SECOND}, sent)"
        ),
        "minute_start(moment BIGINT) RETURNS BIGINT": minute_sql,
        "scan_bucket(moment BIGINT) RETURNS BIGINT": (
            f"{minute_sql} + if(pmod(moment, {MINUTE}) > {BUCKET_SECONDS}, {BUCKET_SECONDS}, 0)"
        ),
        "protocol_name(sent BIGINT) RETURNS STRING": f"if(sent = {TCP}, 'tcp', 'udp')",
        "address_number(address STRING) RETURNS BIGINT": (
            f"if(address RLIKE r'{IPV4_PATTERN}', {address_number_sql}, NULL)"
        ),
        "is_private(address STRING) RETURNS BOOLEAN": (
            f"coalesce(address RLIKE r'{PRIVATE_PATTERN}', false)"
        ),
        "port_class(port BIGINT) RETURNS STRING": f"if(port IN ({ports}), 'internal', 'external')",
        "ids_class(sent STRING) RETURNS STRING": _class_lookup_sql(ids_class),
        "vds_class(sent STRING) RETURNS STRING": _class_lookup_sql(vds_class),
        "waf_class(sent STRING) RETURNS STRING": _class_lookup_sql(waf_class),
    }


def register_sql_rules(
    spark: SparkSession, internal_ports: Sequence[int] = INTERNAL_PORTS
) -> None:
    """Register the rules as temporary SQL functions in this session."""
    for signature, body in _build_function_definitions(internal_ports).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
