"""Convert broker messages to typed rows: split payloads into lines and parse each line once.

A *record* is a line containing exactly one strict JSON object with at least one key. Only the
fields that a job requests are extracted; the parser skips the rest.
"""

import secrets
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline_outer,
    isnotnull,
    lit,
    when,
)

from wireloom.functions.network import protocol_name
from wireloom.functions.times import epoch_seconds
from wireloom.sources.fields import Field, FieldKind, connection_fields

POSITION_COLUMNS = ("topic", "msg_partition", "msg_offset", "line_no")
POSITION_SCHEMA = "topic string, msg_partition int, msg_offset bigint, line_no int"

# Spark's JSON readers stop after the first value and would accept `{"a":1} junk`. Each line is
# therefore parsed as the first element of an array, and is valid only if the second is a sentinel.
# Senders cannot forge the sentinel: it is a hash of the line and a per-process secret.
_SENTINEL_KEY = "wireloom_end_of_line"
_LINE_CHECKSUM = f"xxhash64({secrets.randbits(63)}L, line)"
_SENTINEL_JSON = f"""concat('{{"{_SENTINEL_KEY}":', {_LINE_CHECKSUM}, '}}')"""
_ENVELOPE = f"""concat('{{"items":[', line, ',', {_SENTINEL_JSON}, ']}}')"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_STARTS_WITH_KEY = r"""startswith(line, '{"') OR line RLIKE r'\A[ \t\r]*\{[ \t\r]*"'"""
# Rejection reasons determined by a line's leading characters, even if it is valid JSON.
_PRECHECK_REASON = rf"""CASE
    WHEN {_STARTS_WITH_KEY} THEN NULL
    WHEN line IS NULL THEN 'no_payload'
    WHEN line RLIKE r'\A[ \t\r]*\z' THEN 'blank'
    WHEN line RLIKE r'\A[ \t\r]*\{{' THEN 'empty_object'
    ELSE 'not_object' END"""
_NOTHING_TO_PARSE = "reason IN ('no_payload', 'blank')"

# from_json flags a line as a corrupt record for both syntax errors and type mismatches.
# Those few lines are reparsed as variants to distinguish the two cases.
_WELL_FORMED = f"""{_LINE_CHECKSUM} = if(misfit IS NULL, get(items, 1).{_SENTINEL_KEY},
    try_variant_get(try_parse_json(misfit), '$.items[1].{_SENTINEL_KEY}', 'bigint'))"""
_REJECT_REASON = f"if({_NOTHING_TO_PARSE} OR {_WELL_FORMED}, reason, 'bad_json')"


class _Reader(NamedTuple):
    parsed_as: str | None
    column_type: str
    expression: str = "{0}"


_READERS = {
    FieldKind.TEXT: _Reader("string", "string", "if({0} = '', NULL, {0})"),
    FieldKind.INTEGER: _Reader("bigint", "bigint"),
    FieldKind.COUNT: _Reader("bigint", "bigint", "coalesce({0}, 0L)"),
    FieldKind.FLAG: _Reader(
        "string",
        "int",
        "if({0} IN ('true', '1'), 1, if({0} IN ('false', '0'), 0, NULL))",
    ),
    FieldKind.TIME: _Reader("bigint", "bigint"),
    FieldKind.PROTOCOL: _Reader("bigint", "string"),
    FieldKind.TEXT_LIST: _Reader("array<string>", "array<string>"),
    FieldKind.SECTION: _Reader(None, "boolean", "{0} IS NOT NULL"),
}
_CONVERSIONS = {FieldKind.TIME: epoch_seconds, FieldKind.PROTOCOL: protocol_name}


def column_type(field: Field) -> str:
    """Return the SQL type of the column that :func:`parse_lines` builds for ``field``."""
    return _READERS[field.kind].column_type


def split_lines(messages: DataFrame) -> DataFrame:
    """Explode ``payload`` into lines numbered from 1. A null payload yields a null line 0."""
    passthrough_columns = [name for name in messages.columns if name != "payload"]
    exploded_df = messages.selectExpr(
        *passthrough_columns, r"posexplode_outer(split(payload, '\n')) AS (pos, line)"
    )
    return exploded_df.selectExpr(
        *passthrough_columns, "coalesce(pos + 1, 0) AS line_no", "line"
    )


def parse_lines(lines: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Parse ``line`` into one column per field, plus a rejection ``reason`` (null if valid)."""
    _allow_duplicate_keys(lines)
    passthrough_columns = [f"`{name}`" for name in lines.columns]
    tree = _key_tree(fields.values())
    schema = f"items array<{_struct_type(tree)}>, misfit string"
    envelope_json = expr(f"if({_NOTHING_TO_PARSE}, NULL, {_ENVELOPE})")
    # Generators stop the optimizer from inlining expressions into every downstream filter and
    # column. The first isolates the from_json call, the second the extraction of record sections.
    parse_expr = inline_outer(
        array(from_json(envelope_json, schema, _STRICT_JSON_OPTIONS))
    )
    sections_expr = f"inline_outer(array(get(items, 0))) AS ({', '.join(map(_top_level_column, tree))})"
    field_exprs = [
        f"{_field_expression(field)} AS `{name}`" for name, field in fields.items()
    ]
    converted_columns = {
        name: _CONVERSIONS[field.kind](name)
        for name, field in fields.items()
        if field.kind in _CONVERSIONS
    }
    return (
        lines.selectExpr("*", f"{_PRECHECK_REASON} AS reason")
        .select("*", parse_expr)
        .selectExpr(*passthrough_columns, "items", f"{_REJECT_REASON} AS reason")
        .selectExpr(*passthrough_columns, "reason", sections_expr)
        .selectExpr(*passthrough_columns, "reason", *field_exprs)
        .withColumns(converted_columns)
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that have no rejection ``reason``."""
    return parsed_df.where("reason IS NULL").drop("reason")


def filter_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("reason IS NOT NULL")


def prune_raw_lines(
    parsed_df: DataFrame, keep_condition: Column | bool = False
) -> DataFrame:
    """Keep ``line`` only for quarantined or ``keep_condition`` rows; it is costly to cache."""
    return parsed_df.withColumn(
        "line", when(isnotnull("reason") | keep_condition, col("line"))
    )


def count_total_and_invalid(parsed_df: DataFrame) -> tuple[int, int]:
    """Return the total and invalid line counts."""
    return tuple(parsed_df.selectExpr("count(*)", "count(reason)").first())


def connections(
    messages: DataFrame,
    *names: str,
    required: Sequence[str] = (),
    among: Mapping[str, Sequence[int]] | None = None,
    **paths: str,
) -> DataFrame:
    """Parse connection records from ``messages``, with their position and the selected fields.

    Select common fields by name and others as ``column="Section.Key"``. Records are dropped if a
    ``required`` column is null, or if an integer column has a value not allowed by ``among``. A
    prefilter on the raw text discards most of these before parsing (Palkar et al., 2018).
    """
    fields = connection_fields(*names, **paths)
    prefilter = lit(True)
    record_filter = lit(True)
    for name in required:
        prefilter &= _contains_field_keys(fields[name])
        record_filter &= isnotnull(name)
    for name, allowed_values in (among or {}).items():
        prefilter &= _contains_field_value(fields[name], allowed_values)
        record_filter &= col(name).isin(*allowed_values)
    # The prefilter can miss keys written with Unicode escapes, so always parse those lines.
    candidates = split_lines(messages).where(prefilter | col("line").contains("\\u00"))
    return filter_valid_lines(parse_lines(candidates, fields)).where(record_filter)


def parse_variant_records(messages: DataFrame) -> DataFrame:
    """Parse each full record in ``messages`` into a variant ``record``, with its position."""
    _allow_duplicate_keys(messages)
    envelope_expr = f"explode(array(try_parse_json({_ENVELOPE}))) AS envelope"
    parsed_df = (
        split_lines(messages)
        .where(_STARTS_WITH_KEY)
        .selectExpr(*POSITION_COLUMNS, f"{_LINE_CHECKSUM} AS seal", envelope_expr)
    )
    valid_df = parsed_df.where(
        f"try_variant_get(envelope, '$.items[1].{_SENTINEL_KEY}', 'bigint') = seal"
    )
    return valid_df.selectExpr(
        *POSITION_COLUMNS, "variant_get(envelope, '$.items[0]') AS record"
    )


def normalise_lenient_json() -> Column:
    """Rewrite ``line`` as strict JSON, accepting single quotes and unescaped control characters.

    The result is null unless the line is exactly one JSON value. A JSON string yields its content.
    """
    is_well_formed = f"get_json_object({_ENVELOPE}, '$.items[1].{_SENTINEL_KEY}') = string({_LINE_CHECKSUM})"
    return expr(
        f"if({is_well_formed}, get_json_object({_ENVELOPE}, '$.items[0]'), NULL)"
    )


def _allow_duplicate_keys(df: DataFrame) -> None:
    """Configure the session to allow duplicate keys in variants, keeping the last value."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _contains_field_keys(field: Field) -> Column:
    return expr(" AND ".join(f"""contains(line, '"{key}"')""" for key in field.keys))


def _contains_field_value(field: Field, allowed_values: Sequence[int]) -> Column:
    value_pattern = "|".join(f"{abs(value):d}" for value in allowed_values)
    return col("line").rlike(rf'"{field.keys[-1]}"\s*:\s*-?(?:{value_pattern})\b')


def _top_level_column(key: str) -> str:
    return f"`_sent_{key}`"


def _field_expression(field: Field) -> str:
    root_key, *nested_keys = field.keys
    column_path = ".".join(
        [_top_level_column(root_key), *(f"`{key}`" for key in nested_keys)]
    )
    return _READERS[field.kind].expression.format(column_path)


def _key_tree(fields: Iterable[Field]) -> dict:
    """Build a nested mapping of JSON keys to parse types for ``fields`` and the sentinel."""
    tree: dict = {_SENTINEL_KEY: "bigint"}
    for field in fields:
        *parent_keys, leaf_key = field.keys
        node = tree
        for key in parent_keys:
            node = node.setdefault(key, {})
        node.setdefault(leaf_key, _READERS[field.kind].parsed_as or {})
    return tree


def _struct_type(node: dict | str) -> str:
    if isinstance(node, str):
        return node
    fields_ddl = ", ".join(
        f"`{key}`: {_struct_type(child)}" for key, child in node.items()
    )
    return f"struct<{fields_ddl}>"
