"""Flatten nested JSON connection records into one typed column per known field."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wireloom.sources.fields import (
    FLAG,
    FLAT_FIELDS,
    TEXT,
    TEXT_LIST,
    Field,
    connection_field,
)
from wireloom.sources.records import (
    POSITION_SCHEMA,
    column_type,
    parse_lines,
    filter_valid_lines,
)

LIST_SEPARATOR = "__"

# Records stored as alert evidence omit the tag and task ID, which are only used for routing.
LINKED_FIELDS = {
    name: field
    for name, field in FLAT_FIELDS.items()
    if name not in ("offline_tag", "task_id")
}
LINKED_RECORD_SCHEMA = ", ".join(
    [POSITION_SCHEMA, "alert_id string, alert_type string"]
    + [
        f"`{name}` {'string' if field.kind is TEXT_LIST else column_type(field)}"
        for name, field in LINKED_FIELDS.items()
    ]
)

# The export schema names columns Section_Key. It excludes TLS fields and nested objects, except
# for App_File, which holds the path of the captured file.
SECTIONED_FIELDS = {
    "_".join(field.keys): field
    for field in FLAT_FIELDS.values()
    if len(field.keys) <= 2 and field.keys[0] != "Ssl"
} | {"App_File": connection_field("App.FileLocation.File")}


def flat_value_sql(column: str, field: Field) -> str:
    """Build the SQL for a flattened field, joining arrays and defaulting a null ``Time`` to 0."""
    if field.kind is TEXT_LIST:
        return f"array_join(`{column}`, '{LIST_SEPARATOR}')"
    return f"coalesce(`{column}`, 0)" if field.path == "Time" else f"`{column}`"


def flatten(lines: DataFrame, fields: Mapping[str, Field] = FLAT_FIELDS) -> DataFrame:
    """Replace ``line`` with its parsed, flattened columns, dropping invalid lines."""
    passthrough_cols = [f"`{name}`" for name in lines.columns if name != "line"]
    field_exprs = [
        f"{flat_value_sql(name, field)} AS `{name}`" for name, field in fields.items()
    ]
    return filter_valid_lines(parse_lines(lines, fields)).selectExpr(
        *passthrough_cols, *field_exprs
    )


def flatten_by_section(lines: DataFrame) -> DataFrame:
    """Flatten to the export schema, filling null text with an empty string and flags with 0."""
    fill_values = {TEXT: "", TEXT_LIST: "", FLAG: 0}
    defaults = {
        name: fill_values[field.kind]
        for name, field in SECTIONED_FIELDS.items()
        if field.kind in fill_values
    }
    return flatten(lines, SECTIONED_FIELDS).fillna(defaults)
