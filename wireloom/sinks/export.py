"""Incrementally sync a job's tables to a relational database for SQL dashboards.

Each export sends only the changes since the previous one. All tables and the export progress
are updated in one database transaction, so an alert, its record and its counter also become
visible atomically in the database. Rows are upserted by key, so resending them is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json

from wireloom.sinks.database import Database
from wireloom.sinks.recall import read_rows_by_key
from wireloom.sinks.store import Store
from wireloom.sinks.tables import KeyedCombine, Table
from wireloom.sources.records import POSITION_COLUMNS
from wireloom.sources.tables import literal_dataframe

PROGRESS_TABLE = "export_progress"
ROW_KEY = "row_key"

_PROGRESS_SCHEMA = "origin string, table_name string, version bigint"
# Uniquely identifies an alert, or an evidence record paired with one of the alerts it supports.
_LINK_KEY = (*POSITION_COLUMNS, "alert_id")


def export_changes(
    store: Store, tables: Sequence[Table], database: Database
) -> list[str]:
    """Export changes to counter, alert and record tables, and return the exported table names."""
    store = store.snapshot()
    progress = _progress_rows(store, tables)
    database.create_table(PROGRESS_TABLE, progress.schema, ROW_KEY)
    saved_progress = database.read(PROGRESS_TABLE).where(
        col("origin") == store.folder.root
    )
    exported_versions = dict(saved_progress.select("table_name", "version").collect())

    updates = {}
    for table in tables:
        new_rows = store.scan(table, since=exported_versions.get(table.name, 0))
        if table.name not in exported_versions or not new_rows.isEmpty():
            updates[table.name] = _get_rows_to_export(store, table, new_rows)
            database.create_table(table.name, updates[table.name].schema, ROW_KEY)
    if updates:
        database.upsert_all(updates | {PROGRESS_TABLE: progress}, ROW_KEY)
    return list(updates)


def _get_rows_to_export(store: Store, table: Table, new_rows: DataFrame) -> DataFrame:
    """Return ``new_rows`` with row keys, replacing counter increments with their full totals."""
    if not isinstance(table.combine, KeyedCombine):
        return _with_row_key(new_rows, _LINK_KEY)
    keys = table.combine.keys
    return _with_row_key(read_rows_by_key(store, table, new_rows.select(*keys)), keys)


def _progress_rows(store: Store, tables: Sequence[Table]) -> DataFrame:
    rows = [(store.folder.root, table.name, store.latest().version) for table in tables]
    progress = literal_dataframe(store.spark, rows, _PROGRESS_SCHEMA)
    return _with_row_key(progress, ["origin", "table_name"])


def _with_row_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a hashed surrogate key, since the key columns may be null or too long to index."""
    return df.withColumn(ROW_KEY, sha2(to_json(struct(*keys)), 256))
