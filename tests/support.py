"""Test helpers for building small input tables and comparing results."""

import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wireloom.duckdb_sql import load_equivalent_queries
from wireloom.sources.tables import SCHEMAS, table_path

# 2024-03-10 02:00:00 UTC, aligned to both minute and hour boundaries.
T0 = 1_710_036_000

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ltz": pa.timestamp("us"),
}


def to_utc_datetime(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, UTC).replace(tzinfo=None)


def make_connection(
    sip="10.0.0.1", dip="10.0.0.2", dport=22, time=T0, up=10, down=20, **overrides
):
    """Build a TCP connection record that counts as a probe unless changed by ``overrides``."""
    return {
        "Time": time,
        "Conn": {"Proto": 6, "Sip": sip, "Dip": dip, "Sport": 40_000, "Dport": dport},
        "ConnSt": {"FlowUp": up, "FlowDown": down},
        "ConnTime": {"Start": time, "End": time},
        **overrides,
    }


def message(offset, *lines, topic="xdr", partition=0, arrived=T0):
    """Build a message from records and raw text lines. The payload is null if none are given."""
    payload_lines = [
        line if isinstance(line, str) else json.dumps(line) for line in lines
    ]
    return {
        "msg_offset": offset,
        "topic": topic,
        "msg_partition": partition,
        "arrived_at": to_utc_datetime(arrived),
        "payload": "\n".join(payload_lines) if payload_lines else None,
    }


def write_rows(path, table, rows):
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, because a running stream may be watching the directory.
    temp_path = Path(path).with_name(".draft")
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    temp_path.rename(path)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(table_path(data_dir, name), name, tables.get(name, []))
    return str(data_dir)


def append_rows(data_dir, table, rows):
    """Append rows to a table directory as a new Parquet part file."""
    table_dir = Path(table_path(data_dir, table))
    write_rows(
        table_dir / f"part-{len(list(table_dir.glob('*'))):04d}.parquet", table, rows
    )


def read_stored_rows(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def parse_strict_json(line):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(line, parse_constant=reject_constant)


def read_stored_records(data_dir, table="traffic_messages"):
    """Yield the position and content of every valid record, parsed in plain Python."""
    for row in read_stored_rows(data_dir, table):
        for line_number, line in enumerate((row["payload"] or "").split("\n"), 1):
            try:
                record = parse_strict_json(line)
            except ValueError:
                continue
            if isinstance(record, dict) and record:
                yield (
                    row["topic"],
                    row["msg_partition"],
                    row["msg_offset"],
                    line_number,
                ), record


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to nine significant digits."""
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df, query_name, data_dir):
    columns, rows = run_sql(load_equivalent_queries()[query_name], data_dir)
    assert result_df.columns == columns
    assert to_multiset(result_df.collect()) == to_multiset(rows)
