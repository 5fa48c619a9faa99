"""Small helpers for building Column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_element_at

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def sql_map(mapping: Mapping[str, str | int]) -> str:
    """Render a small mapping of simple strings or integers as a SQL map literal."""
    return f"map({', '.join(f'{key!r}, {value!r}' for key, value in mapping.items())})"


def translate(
    key: ColumnOrName, mapping: Mapping[str, str | int], default: object = None
) -> Column:
    """Look up ``key`` in ``mapping``, returning ``default`` if the key is unknown or null."""
    return coalesce(try_element_at(expr(sql_map(mapping)), key), lit(default))
