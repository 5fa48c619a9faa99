"""Read the stored rows relevant to a batch, using partition pruning and predicate pushdown."""

from pyspark.sql import DataFrame

from wireloom.operators.skew import lookup_join
from wireloom.sinks.store import Store
from wireloom.sinks.tables import Table
from wireloom.workspace import measure

# With this many distinct timestamps or more, read whole partitions instead of using an IN filter.
MOST_PUSHED_TIMES = 2_000


def read_rows_by_time(store: Store, table: Table, df: DataFrame) -> DataFrame:
    """Read unmerged rows of ``table`` at the timestamps in ``df``. May return extra rows."""
    if not table.division or store.is_new(table):
        return store.scan(table)
    time_column = table.division.column
    partition_by_time = dict(
        df.select(time_column, table.part()).distinct().take(MOST_PUSHED_TIMES)
    )
    if len(partition_by_time) == MOST_PUSHED_TIMES:
        return store.scan(table, table.parts_of(df))
    time_literals = (
        ", ".join(f"{value:d}L" for value in partition_by_time if value is not None)
        or "NULL"
    )
    candidates = store.scan(table, set(partition_by_time.values()))
    return candidates.where(
        f"`{time_column}` IN ({time_literals}) OR `{time_column}` IS NULL"
    )


def read_rows_by_key(store: Store, table: Table, keys: DataFrame) -> DataFrame:
    """Read merged rows of ``table`` matching ``keys``, using all its columns as the join key."""
    if store.is_new(table):
        return store.scan(table)
    distinct_keys = measure(keys.distinct())
    candidates = read_rows_by_time(store, table, distinct_keys.rows)
    return table.combined(lookup_join(candidates, distinct_keys, keys.columns, "semi"))
