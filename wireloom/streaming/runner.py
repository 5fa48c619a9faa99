"""Runs a job over a message stream with exactly-once semantics.

Each batch is one transaction on the job's store, and the job's progress is committed with it.
When Spark replays a micro-batch after a failure, only uncommitted data is written. A micro-batch
that exceeds the job's batch limit is split into several batches by offset range.

Jobs keep state in their own tables rather than in Spark's state store, so no watermark is needed.
A record is counted however late it arrives, and a bad timestamp cannot make other records late.
"""

import enum
import logging
import threading
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from wireloom.domain.offsets import collect_offsets, flatten_offsets, furthest
from wireloom.functions.times import now_seconds
from wireloom.operators.unions import union_all
from wireloom.sinks.store import Store, Transaction
from wireloom.sinks.tables import Table
from wireloom.sources.feeds import (
    FileSource,
    BatchLimit,
    MessageSource,
    Offsets,
    Subscription,
    start_offset_filter,
)
from wireloom.sources.records import (
    POSITION_SCHEMA,
    prune_raw_lines,
    filter_invalid_lines,
    filter_valid_lines,
)
from wireloom.sources.tables import literal_dataframe
from wireloom.streaming.intake import (
    INTAKE,
    READER_OFFSETS,
    SKIPPED_OFFSETS,
    START_POINT_SCHEMA,
    StartPoint,
    cut_into_batches,
    start_points,
    in_offset_ranges,
)

BATCHES_PER_SETTLING = 100
_POLL_SECONDS = 0.03

QUARANTINE = Table("quarantine", f"{POSITION_SCHEMA}, reason string, line string")
# Tables that every job maintains in addition to its own.
METADATA_TABLES = (QUARANTINE, INTAKE, READER_OFFSETS, SKIPPED_OFFSETS)


class StreamJob(ABC):
    """Base class that defines a streaming job's inputs and per-batch processing.

    ``topics`` lists the topics per feed; an empty list means all. ``memory_tables`` is the subset
    of ``tables`` that only holds state for later batches.
    """

    name: str
    topics: Mapping[str, Sequence[str]]
    tables: Sequence[Table]
    memory_tables: Sequence[Table] = ()

    @property
    def label(self) -> str:
        """The job's identifier in settings, logs and health checks; ``name`` is its reader name."""
        return self.name.upper()

    @property
    def result_tables(self) -> Sequence[Table]:
        return [table for table in self.tables if table not in self.memory_tables]

    @property
    def main_tables(self) -> Sequence[Table]:
        """The tables whose row counts indicate progress. The watchdog monitors the first."""
        return self.result_tables

    def needs_text(self) -> Column:
        """Return a predicate for valid records that need their raw ``line`` in :meth:`apply`."""
        return lit(False)

    @abstractmethod
    def parse(self, messages: DataFrame) -> DataFrame:
        """Parse each line of ``messages`` into the job's fields, setting ``reason`` if invalid."""

    @abstractmethod
    def apply(self, records: DataFrame, txn: Transaction) -> None:
        """Update the job's tables with the valid records of one batch."""


class Start(enum.Enum):
    CHECKPOINT = "continue from the checkpoint, or from the saved offsets if it is lost"
    SAVED_OFFSETS = "begin a new checkpoint at the offsets saved with the tables"
    FRESH = "begin again with empty tables, ignoring all saved progress"


class RunningJob:
    """A started job. Without ``batch_seconds``, it processes the available backlog and stops.

    When a new checkpoint is created, ``offset_table`` supplies start offsets for partitions the
    job has not read yet. On every start, out-of-range offsets are reset to the source's "newest"
    or "oldest" offsets, according to ``fall_back_to``, and recorded in ``SKIPPED_OFFSETS``.
    ``stop_after`` ends the run after that many batches.
    """

    def __init__(
        self,
        job: StreamJob,
        source: MessageSource,
        store: Store,
        *,
        batch_seconds: float | None = None,
        cap: BatchLimit | None = None,
        start: Start = Start.CHECKPOINT,
        offset_table: DataFrame | None = None,
        fall_back_to: str = "newest",
        stop_after: int | None = None,
    ):
        self.job = job
        self.store = store
        self.log = logging.LoggerAdapter(
            logging.getLogger(__name__), {"job": job.label}
        )
        self.stopping = threading.Event()
        self.start_points: list[StartPoint] = []
        self._batch_seconds = batch_seconds
        self._cap = cap
        self._batches_left = stop_after
        self._in_batch = threading.Lock()
        self._progress = self._prepare(source, start, offset_table, fall_back_to)
        streams = [
            source.stream(
                store.spark,
                Subscription(feed, topics, job.name, cap, self._progress["starts"]),
            ).withColumn("feed", lit(feed))
            for feed, topics in job.topics.items()
        ]
        lines = prune_raw_lines(
            job.parse(union_all(streams).drop("msg_key")), job.needs_text()
        )
        writer = lines.writeStream.foreachBatch(self._take_batch).option(
            "checkpointLocation", store.folder.path(self._progress["checkpoint"])
        )
        if batch_seconds is None:
            writer.trigger(availableNow=True)
        else:
            writer.trigger(processingTime=f"{batch_seconds} seconds")
        self.query = writer.start()

    def wait(self) -> Store:
        """Block until the job terminates and return its store, propagating any query failure."""
        while not self.stopping.wait(_POLL_SECONDS):
            if not self.query.isActive and not self.stopping.is_set():
                self.query.awaitTermination()
                break
        self.stop()
        return self.store

    def stop(self, grace_seconds: float = 300) -> None:
        """Let the in-flight batch finish, then stop. A batch that times out is left uncommitted."""
        self.stopping.set()
        if self._in_batch.acquire(timeout=grace_seconds):
            self._in_batch.release()
        else:
            self.log.error(
                "%s did not finish its batch and is cut short", self.job.label
            )
        self.query.stop()

    def _prepare(
        self,
        source: MessageSource,
        start: Start,
        table: DataFrame | None,
        fall_back_to: str,
    ) -> dict:
        """Return the checkpoint path and start offsets, reusing the last checkpoint if possible."""
        spark, job = self.store.spark, self.job
        metadata = {} if start is Start.FRESH else self.store.latest().notes
        progress = metadata.get("progress")
        committed = metadata.get("offsets", {})
        can_resume = progress and start is Start.CHECKPOINT
        can_resume = can_resume and self.store.folder.exists(progress["checkpoint"])
        table = None if can_resume else table
        if committed or table is not None:
            partitions = [
                bounds
                for feed, topics in job.topics.items()
                for bounds in source.bounds(spark, Subscription(feed, topics, job.name))
            ]
            self.start_points = start_points(
                job.name, partitions, committed, table, fall_back_to
            )
        skipped = [point for point in self.start_points if not point.resumed]
        if can_resume and not skipped:
            return progress

        resolved = collect_offsets(self.start_points, "start_offset")
        start_offsets = {
            topic: committed.get(topic, {}) | resolved.get(topic, {})
            for topic in committed | resolved
        }
        progress = {
            "checkpoint": f"_checkpoints/{uuid.uuid4().hex}",
            "starts": start_offsets,
        }
        with self.store.transaction() as txn:
            if start is Start.FRESH:
                txn.clear()
            txn.notes["progress"] = progress | {"done": -1, "begun": {}}
            self._save_offsets(start_offsets, txn)
            if skipped:
                skipped_df = literal_dataframe(spark, skipped, START_POINT_SCHEMA)
                txn.add(
                    SKIPPED_OFFSETS, skipped_df.withColumn("skipped_at", now_seconds())
                )
        for point in skipped:
            warning = "%s%s%d cannot resume from offset %s and falls back to the %s, %d"
            self.log.warning(warning, *point[:4], fall_back_to, point.start_offset)
        return progress

    def _take_batch(self, lines: DataFrame, micro_batch_id: int) -> None:
        """Process a micro-batch, skipping data that is already committed.

        In the saved progress, ``done`` is the last completed micro-batch ID and ``begun`` holds
        the offsets committed so far within the next one.
        """
        with self._in_batch:
            progress = self._own_progress(self.store.latest().notes)
            if micro_batch_id <= progress["done"]:
                return
            pending = lines.where(start_offset_filter(progress["begun"])).persist()
            try:
                # This also materializes the cache before the concurrent writes read from it.
                *leading_batches, last_batch = cut_into_batches(pending, self._cap)
                offsets = progress["begun"]
                for ranges in leading_batches:
                    next_batch_at = time.monotonic() + (self._batch_seconds or 0)
                    offsets = furthest(offsets, collect_offsets(ranges, "end_offset"))
                    self._commit_batch(
                        pending.where(in_offset_ranges(ranges)),
                        ranges,
                        {"begun": offsets},
                    )
                    self.stopping.wait(next_batch_at - time.monotonic())
                remaining = (
                    pending.where(in_offset_ranges(last_batch))
                    if leading_batches
                    else pending
                )
                self._commit_batch(
                    remaining, last_batch, {"done": micro_batch_id, "begun": {}}
                )
            finally:
                pending.unpersist()

    def _own_progress(self, metadata: dict) -> dict:
        if self.stopping.is_set():
            # Returning normally would make Spark mark the micro-batch as complete.
            raise InterruptedError(f"{self.job.label} leaves the rest to its next run")
        if metadata["progress"]["checkpoint"] != self._progress["checkpoint"]:
            raise RuntimeError(
                f"a newer run of {self.job.label} has taken over its tables"
            )
        return metadata["progress"]

    def _commit_batch(
        self, lines: DataFrame, ranges: Sequence[Row], progress: dict
    ) -> None:
        invalid_count = sum(row.quarantined for row in ranges)
        with self.store.transaction() as txn:
            txn.notes["progress"] = self._own_progress(txn.notes) | progress
            if not ranges:
                return
            batch_id = txn.notes["batch_id"] = txn.notes.get("batch_id", -1) + 1
            if invalid_count:
                txn.add(QUARANTINE, filter_invalid_lines(lines).hint("rebalance"))
            intake_rows = [(batch_id, *row[1:]) for row in ranges]
            txn.add(
                INTAKE,
                literal_dataframe(lines.sparkSession, intake_rows, INTAKE.schema),
            )
            end_offsets = collect_offsets(ranges, "end_offset")
            self._save_offsets(furthest(txn.notes["offsets"], end_offsets), txn)
            self.job.apply(filter_valid_lines(lines), txn)
        self.log.log(
            logging.WARNING if invalid_count else logging.INFO,
            "%s committed batch %d: %d lines, %d quarantined",
            *(
                self.job.label,
                batch_id,
                sum(row.lines for row in ranges),
                invalid_count,
            ),
        )
        if (batch_id + 1) % BATCHES_PER_SETTLING == 0:
            self.store.settle([*self.job.tables, *METADATA_TABLES])
        if self._batches_left is not None:
            self._batches_left -= 1
            if not self._batches_left:
                self.stopping.set()

    def _save_offsets(self, offsets: Offsets, txn: Transaction) -> None:
        txn.notes["offsets"] = offsets
        rows = [
            (f"{self.job.name}{topic}{partition}", offset)
            for topic, partition, offset in flatten_offsets(offsets)
        ]
        if rows:
            offsets_df = literal_dataframe(
                self.store.spark, rows, READER_OFFSETS.schema
            )
            # Reader names are already unique, so skip the aggregation to avoid a shuffle per batch.
            txn.replace(replace(READER_OFFSETS, combine=None), offsets_df)


def wait_for_all(runs: Iterable[RunningJob]) -> list[Store]:
    """Wait for concurrent jobs to finish. If one fails, the others are stopped."""
    runs = list(runs)
    try:
        return [run.wait() for run in runs]
    finally:
        for run in runs:
            run.stop()


def run_job_on_stored_messages(
    job: StreamJob, spark: SparkSession, data_dir: str
) -> Store:
    """Stream the stored message tables through ``job`` into a new scratch store."""
    return RunningJob(
        job, FileSource.of_tables(data_dir), Store.scratch(spark, job.name)
    ).wait()


def get_next_offsets(store: Store) -> Offsets:
    """Return the next offset to read for each partition tracked by the store's job."""
    return store.latest().notes.get("offsets", {})
