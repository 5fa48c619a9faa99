"""Tests for the store and its atomic multi-table transactions."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from wireloom.sinks.recall import read_rows_by_time, read_rows_by_key
from wireloom.sinks.store import Commit, Store, Transaction
from wireloom.sinks.tables import TimePartitioner, Table, combine_by_key
from wireloom.sources.tables import literal_dataframe
from wireloom.workspace import new_scratch_path, get_shared_root

SCHEMA = "time bigint, hits bigint"
COUNTS = Table(
    "counts", SCHEMA, combine_by_key("time", hits="sum"), TimePartitioner("time", 100)
)
EVENTS = Table("events", SCHEMA)


def rows(store, *values):
    return literal_dataframe(store.spark, values, SCHEMA)


def read_sorted_rows(store, table):
    return sorted(map(tuple, store.read(table).collect()))


def add(store, *values):
    with store.transaction() as txn:
        txn.add(COUNTS, rows(store, *values))
        txn.add(EVENTS, rows(store, *values))


def test_keyed_tables_aggregate_and_unkeyed_tables_append(store):
    assert read_sorted_rows(store, COUNTS) == []
    add(store, (1, 1), (1, 1), (10**14, 5))
    add(store, (1, 3))
    reopened = Store(store.spark, store.folder.root)
    assert read_sorted_rows(reopened, COUNTS) == [(1, 5), (10**14, 5)]
    assert read_sorted_rows(reopened, EVENTS) == [(1, 1), (1, 1), (1, 3), (10**14, 5)]


def test_failed_write_aborts_entire_transaction(store):
    add(store, (1, 1))
    failing_df = rows(store, (1, 1)).withColumn(
        "hits", raise_error("disk full").cast("bigint")
    )
    with pytest.raises(Exception, match="disk full"), store.transaction() as txn:
        txn.add(EVENTS, rows(store, (2, 2)))
        txn.add(COUNTS, failing_df)
        txn.notes["done"] = True
    assert (
        read_sorted_rows(store, EVENTS) == read_sorted_rows(store, COUNTS) == [(1, 1)]
    )
    assert store.latest().notes == {}


def test_snapshot_is_isolated_from_later_commits(store):
    add(store, (1, 1))
    snapshot = store.snapshot()
    add(store, (1, 1))
    assert (
        read_sorted_rows(snapshot, EVENTS)
        == read_sorted_rows(snapshot, COUNTS)
        == [(1, 1)]
    )


def test_write_conflict_rejects_later_commit(store):
    with pytest.raises(FileExistsError), store.transaction() as txn:
        txn.add(EVENTS, rows(store, (9, 9)))
        add(Store(store.spark, store.folder.root), (1, 1))
    assert read_sorted_rows(store, EVENTS) == [(1, 1)]


def merge(store, *values):
    with store.transaction() as txn:
        txn.merge(COUNTS, rows(store, *values))


def test_merge_rewrites_only_affected_partitions(store):
    merge(store, (1, 1), (101, 1))
    original_files = store.read(COUNTS, [0]).inputFiles()
    merge(store, (101, 2), (201, 3))
    assert sorted(store.scan(COUNTS).collect()) == [(1, 1), (101, 3), (201, 3)]
    assert store.read(COUNTS, [0]).inputFiles() == original_files
    assert store.superseded_folders() == []
    with store.transaction() as txn:
        txn.replace(COUNTS, rows(store), [0])
    assert read_sorted_rows(store, COUNTS) == [(101, 3), (201, 3)]
    replaced_dir, empty_dir = store.superseded_folders()
    assert (
        replaced_dir in original_files[0]
        and Path(replaced_dir).exists()
        and not any(Path(empty_dir).iterdir())
    )


def test_partition_read_includes_compacted_and_recent_rows(store):
    add(store, (1, 1), (101, 1))
    add(store, (1, 1), (101, 1))
    store.settle([COUNTS])
    add(store, (1, 1), (101, 1))
    assert store.read(COUNTS, [100]).collect() == [(101, 3)]
    assert store.read(COUNTS, []).collect() == store.read(COUNTS, [900]).collect() == []


def test_read_rows_by_key_aggregates_only_requested_keys(store):
    add(store, (1, 1), (2, 1), (101, 1))
    add(store, (1, 4))
    keys_df = rows(store, (1, 0), (1, 0), (7, 0)).select("time")
    assert read_rows_by_key(store, COUNTS, keys_df).collect() == [(1, 5)]


def test_time_filter_is_pushed_down_or_falls_back_to_partition_pruning(
    store, monkeypatch, capsys
):
    merge(store, (3, 1), (1, 1), (None, 1), (2, 1), (101, 1))
    times_df = rows(store, (1, 0), (3, 0), (None, 0))
    filtered_df = read_rows_by_time(store, COUNTS, times_df)
    filtered_df.explain("formatted")
    assert "In(time, [1,3])" in capsys.readouterr().out
    assert [row.time for row in filtered_df.collect()] == [None, 1, 3]
    assert read_rows_by_time(store, COUNTS, rows(store)).collect() == []
    monkeypatch.setattr("wireloom.sinks.recall.MOST_PUSHED_TIMES", 2)
    assert [
        row.time for row in read_rows_by_time(store, COUNTS, times_df).collect()
    ] == [None, 1, 2, 3]


def test_apply_once_skips_duplicates_except_after_failure_or_clear(store):
    def add_row(txn):
        txn.add(COUNTS, rows(store, (1, 1)))

    with pytest.raises(ZeroDivisionError):
        store.apply_once("b", lambda txn: 1 / 0)
    assert [store.apply_once(delivery_id, add_row) for delivery_id in "aaba"] == [
        True,
        False,
        True,
        False,
    ]
    assert read_sorted_rows(store, COUNTS) == [(1, 2)]
    with store.transaction() as txn:
        txn.clear()
    assert store.apply_once("a", add_row)


def test_compaction_preserves_rows_and_bounds_commit_size(store):
    for iteration in range(1, 4):
        add(store, (100 * iteration, 1))
        add(store, (1, 1))
        version_before = store.latest().version
        store.settle([COUNTS, EVENTS])
        assert store.latest() == Commit(4 * iteration, {"counts": [], "events": []})
    assert read_sorted_rows(store, COUNTS) == [(1, 3), (100, 1), (200, 1), (300, 1)]
    assert read_sorted_rows(store, EVENTS) == read_sorted_rows(
        store.snapshot(version_before), EVENTS
    )
    assert sorted(store.scan(EVENTS, since=version_before - 2).collect()) == [
        (1, 1),
        (300, 1),
    ]
    with store.transaction() as txn:
        txn.clear()
    assert read_sorted_rows(store, COUNTS) == read_sorted_rows(store, EVENTS) == []


def test_interrupted_compaction_does_not_duplicate_rows(store, monkeypatch):
    def fail_after_writes(txn):
        commit = original_outcome(txn)
        if not commit.unfinished:
            raise OSError("made-up outage")
        return commit

    add(store, (1, 1))
    original_outcome = Transaction.outcome
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Transaction, "outcome", fail_after_writes)
        store.settle([EVENTS])
    assert read_sorted_rows(store, EVENTS) == [(1, 1)]
    store.settle([EVENTS])
    assert read_sorted_rows(store, EVENTS) == [(1, 1)]


def test_read_between_prunes_partitions_outside_time_range(store):
    add(store, (-5, 1), (149, 1), (150, 1), (200, 1), (300, 1))
    store.settle([COUNTS])
    add(store, (150, 1), (201, 1))
    range_df = store.read_between(COUNTS, 150, 200)
    assert sorted(range_df.collect()) == [(150, 2), (200, 1)]
    assert set(re.findall("table_part=([0-9]+)", str(range_df.inputFiles()))) == {
        "100",
        "200",
    }
    assert store.read_between(COUNTS, -9, -1).collect() == [(-5, 1)]


def test_latest_returns_most_recent_commit(store):
    for version in range(1, 20):
        with store.transaction():
            pass
        assert Store(store.spark, store.folder.root).latest().version == version


def test_scratch_paths_are_under_shared_root(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_configured_shared_root():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
