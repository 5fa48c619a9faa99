"""Parquet tables with atomic multi-table transactions.

An alert, its connection record and its counter must become visible together. Every write
therefore goes to a new directory, and readers see only the data included in the latest commit in
``_commits``. A failed transaction leaves orphaned directories that are never read, so it is safe
to retry. Data is never overwritten or deleted. A store supports one writer at a time and any
number of readers.

A table is either appended to with :meth:`Transaction.add`, or updated with
:meth:`Transaction.merge` and :meth:`Transaction.replace`. :meth:`Store.settle` later compacts
appended rows into a regular partitioned table that commits do not need to list. This keeps commit
files small in long-running jobs.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wireloom.sinks.files import HadoopDirectory
from wireloom.sinks.tables import Table
from wireloom.sources.tables import literal_dataframe
from wireloom.workspace import new_scratch_path

_PARALLEL_WRITES = 10
_WRITE_OPTIONS = {
    "compression": "zstd",
    # The commit file marks a directory as complete, so no _SUCCESS file is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_PART, _SETTLING = "table_part", "settling"


@dataclass(frozen=True)
class Commit:
    """Store state at ``version``: uncompacted directories and the writer's metadata.

    Compacted rows are tagged with the version that started their compaction. They are ignored if
    that version is in ``unfinished`` or predates the one at which the store was last ``cleared``.
    """

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    unfinished: list[int] = field(default_factory=list)
    cleared: int = 0

    def admits_settled(self) -> Column:
        compaction_version = col(_SETTLING)
        return compaction_version.between(
            self.cleared, self.version
        ) & ~compaction_version.isin(self.unfinished)


class Store:
    """Transactional storage for one job's tables under the ``root`` directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = HadoopDirectory(spark, root)
        self._known = Commit()

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Store":
        """Create an empty store in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, purpose))

    def latest(self) -> Commit:
        """Return the latest commit, using exponential search to avoid listing the commit log."""
        version, step = self._known.version, 1
        while step:
            if self.folder.exists(_commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._known.version:
            self._known = self._load(version)
        return self._known

    def snapshot(self, version: int | None = None) -> "Store":
        """Return a view of the store pinned to ``version``, by default the latest commit."""
        return _Snapshot(
            self, self.latest() if version is None else self._load(version)
        )

    def read(
        self, table: Table, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table as of the latest commit, optionally limited to the given partitions."""
        snapshot = self.snapshot()
        folders = snapshot.latest().folders.get(table.name, [])
        is_combined = len(folders) <= 1 or None not in map(_parse_partition_id, folders)
        rows = snapshot.scan(table, partition_ids)
        return (
            rows
            if is_combined and not snapshot._has_settled(table)
            else table.combined(rows)
        )

    def read_between(self, table: Table, start_time: int, end_time: int) -> DataFrame:
        """Read the rows in an inclusive time range, pruning partitions outside it."""
        rows = self.read(table, table.division.covering(start_time, end_time))
        return rows.where(col(table.division.column).between(start_time, end_time))

    def scan(
        self, table: Table, partition_ids: Collection[int] | None = None, since: int = 0
    ) -> DataFrame:
        """Read rows as written, without applying the table's combine function.

        With ``since``, return only rows written after that version and any compacted with them.
        """
        commit = self.latest()
        since_commit = self._load(since)
        folders = [
            self.folder.path(folder)
            for folder in commit.folders.get(table.name, [])
            if folder not in since_commit.folders.get(table.name, [])
            and (
                partition_ids is None
                or _parse_partition_id(folder) is None
                or _parse_partition_id(folder) in partition_ids
            )
        ]
        if folders:
            rows = self.spark.read.schema(table.schema).parquet(*folders)
        else:
            rows = literal_dataframe(self.spark, [], table.schema).limit(0)
        if compacted_df := self._settled(table, partition_ids):
            incremental_df = compacted_df.where(
                commit.admits_settled() & ~since_commit.admits_settled()
            )
            rows = rows.unionByName(incremental_df.drop(_PART, _SETTLING))
        return (
            rows
            if partition_ids is None
            else rows.where(table.part().isin(*partition_ids))
        )

    def is_new(self, table: Table) -> bool:
        return not (self.latest().folders.get(table.name) or self._has_settled(table))

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Atomically commit the changes made in the block, unless it or any write fails."""
        with ExitStack() as cleanup, ThreadPoolExecutor(_PARALLEL_WRITES) as write_pool:
            txn = Transaction(self, write_pool, cleanup)
            yield txn
            commit = txn.outcome()
        self.folder.create_text(
            _commit_file(commit.version), json.dumps(asdict(commit))
        )
        self._known = commit

    def apply_once(
        self, delivery_id: str, apply_changes: Callable[["Transaction"], None]
    ) -> bool:
        """Run ``apply_changes`` in a transaction, with ``delivery_id`` as the idempotency key.

        Return False without running it if that delivery was already committed.
        """
        attempts_dir = f"_deliveries/{hashlib.sha256(delivery_id.encode()).hexdigest()}"
        for attempt in self.folder.find(attempts_dir, "[0-9]*"):
            version = min(int(attempt.partition("-")[0]), self.latest().version)
            if self._load(version).notes.get("delivery") == delivery_id:
                if version >= self.latest().cleared:
                    return False
        with self.transaction() as txn:
            self.folder.create_text(f"{attempts_dir}/{txn.new_name()}", delivery_id)
            apply_changes(txn)
            txn.notes["delivery"] = delivery_id
        return True

    def settle(self, tables: Sequence[Table]) -> None:
        """Compact the small files appended by recent batches into the partitioned tables."""
        with self.transaction() as prepare_txn:
            prepare_txn.unfinished.append(prepare_txn.version)
        with self.transaction() as txn:
            for table in tables:
                txn.settle(table, prepare_txn.version)
            txn.unfinished.remove(prepare_txn.version)

    def superseded_folders(self) -> list[str]:
        """List directories unused by the latest commit; safe to delete once readers finish."""
        latest_commit = self.latest()
        referenced = {
            folder.split("/")[1]
            for folders in latest_commit.folders.values()
            for folder in folders
        }
        return [
            self.folder.path(f"{table}/{name}")
            for table in self.folder.find(".", "[a-z]*")
            for name in self.folder.find(table, "[0-9]*-*")
            if name not in referenced
            and int(name.partition("-")[0]) <= latest_commit.version
        ]

    def _has_settled(self, table: Table) -> bool:
        return self.folder.exists(f"{table.name}/settled")

    def _settled(
        self, table: Table, partition_ids: Collection[int] | None
    ) -> DataFrame | None:
        root = self.folder.path(f"{table.name}/settled")
        pattern = f"{_PART}=" + (
            "*" if partition_ids is None else f"{{{','.join(map(str, partition_ids))}}}"
        )
        if not self.folder.find(f"{table.name}/settled", pattern):
            return None
        reader = self.spark.read.schema(
            f"{table.schema}, {_PART} bigint, {_SETTLING} bigint"
        )
        return reader.option("basePath", root).parquet(f"{root}/{pattern}")

    def _load(self, version: int) -> Commit:
        if not version:
            return Commit()
        return Commit(**json.loads(self.folder.read_text(_commit_file(version))))


class _Snapshot(Store):
    def __init__(self, store: Store, commit: Commit):
        self.spark = store.spark
        self.folder = store.folder
        self._known = commit

    def latest(self) -> Commit:
        return self._known


class Transaction:
    """Pending changes to a store. Writes start immediately and run concurrently.

    Reads from ``store`` see the snapshot taken before the transaction. ``notes`` holds small JSON
    metadata values, such as job progress, that are committed along with the tables.
    """

    def __init__(
        self, store: Store, write_pool: ThreadPoolExecutor, cleanup: ExitStack
    ):
        self.store = store.snapshot()
        self._base = self.store.latest()
        self.version = self._base.version + 1
        self.notes = dict(self._base.notes)
        self.unfinished = list(self._base.unfinished)
        self._writers = write_pool
        self._cleanup = cleanup
        self._writes: list[Future[list[tuple[str, str]]]] = []
        self._dropped: set[str] = set()

    def cache(self, rows: DataFrame) -> DataFrame:
        """Lazily persist ``rows`` until the transaction ends."""
        self._cleanup.callback(rows.persist().unpersist)
        return rows

    def add(self, table: Table, rows: DataFrame) -> None:
        """Append rows, which acts as an upsert if the table combines rows by key.

        This is merge-on-read, so write cost scales with the batch size, not the table size.
        """

        def write() -> list[tuple[str, str]]:
            folder = f"{table.name}/{self.new_name()}"
            _writer(table.combined(rows), table.schema).parquet(
                self.store.folder.path(folder)
            )
            return [(table.name, folder)]

        self._submit(write)

    def route(
        self, tables: Sequence[Table], rows: DataFrame, routing_column: str
    ) -> None:
        """Append each row to the table named in ``routing_column``, in a single pass.

        Rows must already be combined, and the first table must have the columns of all ``tables``.
        """

        def write() -> list[tuple[str, str]]:
            writer = _writer(
                rows, f"{tables[0].schema}, {routing_column} string"
            ).partitionBy(routing_column)
            return [
                (folder.rpartition("=")[2], folder)
                for folder in self._save_parts(tables[0], writer)
            ]

        self._submit(write)

    def merge(self, table: Table, rows: DataFrame) -> None:
        """Upsert ``rows``, rewriting only the affected partitions."""
        partition_ids = None if self.store.is_new(table) else table.parts_of(rows)
        existing_df = self.store.scan(table, partition_ids)
        self.replace(
            table,
            existing_df.unionByName(rows, allowMissingColumns=True),
            partition_ids,
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partition_ids: Collection[int] | None = None,
    ) -> None:
        """Replace the whole table, or only the given partitions, with ``rows``."""

        def write() -> list[tuple[str, str]]:
            return [
                (table.name, folder)
                for folder in self._save_parts(table, _partitioned_writer(table, rows))
            ]

        existing_folders = self._base.folders.get(table.name, [])
        self._dropped.update(
            name
            for name in existing_folders
            if partition_ids is None or _parse_partition_id(name) in partition_ids
        )
        self._submit(write)

    def settle(self, table: Table, compaction_version: int) -> None:
        """Compact one table's appended rows; the second phase of :meth:`Store.settle`."""

        def write() -> list[tuple[str, str]]:
            reader = self.store.spark.read.schema(table.schema)
            resolve_path = self.store.folder.path
            writer = _partitioned_writer(
                table,
                reader.parquet(*map(resolve_path, appended_folders)),
                **{_SETTLING: compaction_version},
            )
            writer.mode("append").parquet(resolve_path(f"{table.name}/settled"))
            return []

        appended_folders = [
            name
            for name in self._base.folders.get(table.name, [])
            if _parse_partition_id(name) is None
        ]
        if appended_folders:
            self._dropped.update(appended_folders)
            self._submit(write)

    def clear(self) -> None:
        """Logically truncate all tables and clear the metadata in ``notes``."""
        self._base = replace(self._base, folders={}, cleared=self.version)
        self.notes.clear()

    def new_name(self) -> str:
        return f"{self.version}-{uuid.uuid4().hex}"

    def outcome(self) -> Commit:
        """Wait for pending writes and build the resulting commit."""
        folders = {
            name: [folder for folder in existing_folders if folder not in self._dropped]
            for name, existing_folders in self._base.folders.items()
        }
        for future in self._writes:
            for name, folder in future.result():
                folders.setdefault(name, []).append(folder)
        return Commit(
            self.version, folders, self.notes, self.unfinished, self._base.cleared
        )

    def _submit(self, write: Callable[[], list[tuple[str, str]]]) -> None:
        # Inherit the caller's job group so that stopping a stream also cancels its writes.
        inherit_job_group = inheritable_thread_target(self.store.spark)
        self._writes.append(self._writers.submit(inherit_job_group(write)))

    def _save_parts(self, table: Table, writer: DataFrameWriter) -> list[str]:
        folder = f"{table.name}/{self.new_name()}"
        writer.parquet(self.store.folder.path(folder))
        return [
            f"{folder}/{partition_dir}"
            for partition_dir in self.store.folder.find(folder, "*=*")
        ]


def _commit_file(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _parse_partition_id(folder: str) -> int | None:
    _, separator, partition_id = folder.partition(f"/{_PART}=")
    return int(partition_id) if separator else None


def _writer(rows: DataFrame, schema: str) -> DataFrameWriter:
    return rows.to(StructType.fromDDL(schema)).write.options(**_WRITE_OPTIONS)


def _partitioned_writer(
    table: Table, rows: DataFrame, **static_partitions: int
) -> DataFrameWriter:
    """Return a writer for the combined rows, partitioned by ID and then ``static_partitions``."""
    partition_columns = {_PART: table.part()} | {
        name: lit(value) for name, value in static_partitions.items()
    }
    output_df = table.combined(rows).withColumns(partition_columns)
    if table.division:
        # Rebalance so small partitions produce few files and large ones are split across tasks.
        output_df = output_df.hint("rebalance", _PART).sortWithinPartitions(
            *partition_columns, table.division.column
        )
    schema = ", ".join(
        [table.schema, *(f"{name} bigint" for name in partition_columns)]
    )
    return _writer(output_df, schema).partitionBy(*partition_columns)
