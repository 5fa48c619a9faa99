"""Flatten JSON objects of unknown schema and depth into one row per leaf.

A leaf is any value that is not an object; arrays are not exploded.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    overlay,
    parse_json,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    schema_of_variant,
    substring,
    to_json,
    when,
)

from wireloom.functions.columns import translate
from wireloom.operators.unions import union_all
from wireloom.workspace import measure

SEPARATOR = "___"
# Nesting levels expanded per pass without a shuffle. Deeper objects are deferred to the next pass.
LEVELS_PER_PASS = 6

# Leaf kinds keyed by the prefix of Spark's inferred type name; all other types are numbers.
_KINDS = {
    "STRI": "text",
    "BOOL": "flag",
    "ARRA": "list",
    "VOID": "null",
    "OBJE": "object",
}
_HAS_UNEXPANDED_NODES = "rest != '{}'"


def with_leaf_values(leaves: DataFrame) -> DataFrame:
    """Replace ``node`` with ``leaf_value``: unquoted text for strings, JSON for other values."""
    kind = col("leaf_kind")
    json_text = col("_written")
    value = (
        when(kind == "text", col("node").cast("string"))
        .when(kind == "number", _normalise_decimal(json_text))
        .otherwise(json_text)
    )
    as_json = when(kind.isin("number", "flag", "list"), to_json("node"))
    with_values = leaves.withColumn("_written", as_json).withColumn("leaf_value", value)
    return with_values.drop("node", "_written")


def explode_json_leaves(
    df: DataFrame,
    column: str,
    transform: Callable[[DataFrame], DataFrame] = with_leaf_values,
) -> DataFrame:
    """Explode the variant ``column`` into one row per leaf, with its ``path`` and ``leaf_kind``.

    ``transform`` derives the output columns from the leaf variant ``node``. The result of each
    pass is checkpointed, so aggregating in ``transform`` reduces the data written. It must
    preserve ``path`` and ``rest``, the JSON text of an object that has not been expanded yet.
    """
    nodes = df.withColumnRenamed(column, "node").withColumn(
        "path", lit(None).cast("string")
    )
    leaf_dfs = []
    unexpanded_count = expr(f"count_if({_HAS_UNEXPANDED_NODES})")
    while True:
        expanded = measure(transform(_expand_levels(nodes)), deeper=unexpanded_count)
        leaf_dfs.append(expanded.rows.where("rest IS NULL").drop("rest"))
        if not expanded.metrics["deeper"]:
            return union_all(leaf_dfs)
        nodes = expanded.rows.where(_HAS_UNEXPANDED_NODES).withColumn(
            "node", parse_json("rest")
        )


def _expand_levels(nodes: DataFrame) -> DataFrame:
    explode_expr = (
        "explode_outer(if(_new, try_cast(node AS map<string, variant>), NULL))"
    )
    passthrough_cols = [name for name in nodes.columns if name not in ("node", "path")]
    nodes = nodes.withColumn("_new", lit(True))
    for _ in range(LEVELS_PER_PASS):
        nodes = nodes.selectExpr("*", f"{explode_expr} AS (_key, _child)").selectExpr(
            *passthrough_cols,
            f"if(_key IS NULL, path, concat_ws('{SEPARATOR}', path, _key)) AS path",
            "coalesce(_child, node) AS node",
            "_key IS NOT NULL AS _new",
        )
    kind = translate(substring(schema_of_variant("node"), 1, 4), _KINDS, "number")
    unexpanded_json = expr("if(leaf_kind = 'object', to_json(node), NULL)")
    return (
        nodes.withColumn("leaf_kind", kind)
        .withColumn("rest", unexpanded_json)
        .drop("_new")
    )


def _normalise_decimal(number: Column) -> Column:
    """Format a numeric string without an exponent or redundant zeros: 1.50E3 becomes 1500."""
    sign, mantissa, exponent = (
        regexp_extract(number, r"(-?)([0-9.]+)E(-?[0-9]+)", group)
        for group in (1, 2, 3)
    )
    shift = exponent.try_cast("int")
    zeros = repeat(lit("0"), F.abs(shift))
    padded = concat(zeros, replace(mantissa, lit(".")), zeros)
    shifted = overlay(padded, lit("."), F.abs(shift) + shift + 2, 0)
    expanded = concat(sign, regexp_replace(shifted, r"\A0+(?=[0-9])", ""))
    fixed_point = when(number.contains("E"), expanded).otherwise(number)
    return when(
        number.contains("."), regexp_replace(fixed_point, r"[.]?0*\z", "")
    ).otherwise(number)
