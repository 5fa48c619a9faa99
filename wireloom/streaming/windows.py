"""Windowed traffic and scan aggregations for append-only consumers.

A window's row is buffered until a watermark based on broker time passes it, so most windows are
emitted exactly once. No data is dropped: late records and records without a timestamp produce delta
rows to be added to the first. :meth:`WindowAggregationJob.flush` closes the remaining windows.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from wireloom.domain.flows import filter_finished_flows
from wireloom.domain.scans import GROUP_KEY, explode_scan_groups, classify_scan_records
from wireloom.functions.times import BUCKET_SECONDS, DAY, MINUTE
from wireloom.sinks.store import Store, Transaction
from wireloom.sinks.tables import TimePartitioner, Table, combine_by_key
from wireloom.streaming.netflow import FlowJob
from wireloom.streaming.port_scan import GROUP_COUNTS, ScanJob
from wireloom.streaming.runner import StreamJob, run_job_on_stored_messages
from wireloom.workspace import checkpoint

OPEN_MINUTES = Table(
    "open_minutes",
    "minute_start bigint, sip string, proto string, flow_up bigint, flow_down bigint, "
    "sessions bigint",
    combine_by_key(
        "minute_start", "sip", "proto", flow_up="sum", flow_down="sum", sessions="sum"
    ),
)
EMITTED_MINUTES = Table(
    "emitted_minutes", OPEN_MINUTES.schema, None, TimePartitioner("minute_start", DAY)
)
OPEN_GROUPS = Table("open_groups", GROUP_COUNTS.schema, GROUP_COUNTS.combine)
EMITTED_SCANS = Table(
    "emitted_scans", OPEN_GROUPS.schema, None, TimePartitioner("bucket_start", DAY)
)


class WindowAggregationJob(StreamJob):
    """Buffers each window's totals in ``open_windows`` until ``open_seconds`` after its start."""

    open_windows: Table
    emitted: Table
    open_seconds: int

    @abstractmethod
    def amounts(self, records: DataFrame) -> DataFrame:
        """Return each record's contribution to its windows."""

    def emit(self, closed_windows: DataFrame, txn: Transaction) -> None:
        txn.add(self.emitted, closed_windows)

    def apply(self, records: DataFrame, txn: Transaction) -> None:
        (max_arrival,) = records.agg(F.max(unix_seconds("arrived_at"))).first()
        broker_time = txn.notes["clock"] = max(
            txn.notes.get("clock", 0), max_arrival or 0
        )
        buffered = txn.store.read(self.open_windows)
        increments = self.amounts(records).select(*buffered.columns)
        windows = checkpoint(self.open_windows.combined(buffered.union(increments)))
        is_closed = col(self.emitted.division.column) <= broker_time - self.open_seconds
        self.emit(windows.where(is_closed), txn)
        txn.replace(self.open_windows, windows.where(~is_closed))

    def flush(self, store: Store) -> None:
        """Emit the remaining open windows. Call this after the job has stopped."""
        with store.transaction() as txn:
            buffered = store.read(self.open_windows)
            self.emit(buffered, txn)
            txn.replace(self.open_windows, buffered.limit(0))

    def totals(self, store: Store) -> DataFrame:
        """Return each window's totals by summing its first row and any later delta rows."""
        return self.open_windows.combined(store.read(self.emitted))


class FlowWindowJob(WindowAggregationJob, FlowJob):
    """Emits the totals per minute, source and protocol two minutes after the window ends."""

    name = "flow_windows"
    open_windows, emitted, open_seconds = OPEN_MINUTES, EMITTED_MINUTES, 3 * MINUTE
    memory_tables = (OPEN_MINUTES,)
    tables = (EMITTED_MINUTES, *memory_tables)

    def amounts(self, records: DataFrame) -> DataFrame:
        return filter_finished_flows(records).withColumn("sessions", lit(1))


class ScanWindowJob(WindowAggregationJob, ScanJob):
    """Emits alerting groups a minute after their bucket ends, or when late records trigger them."""

    name = "scan_windows"
    open_windows, emitted, open_seconds = (
        OPEN_GROUPS,
        EMITTED_SCANS,
        BUCKET_SECONDS + MINUTE,
    )
    memory_tables = (OPEN_GROUPS, GROUP_COUNTS)
    tables = (EMITTED_SCANS, *memory_tables)

    def amounts(self, records: DataFrame) -> DataFrame:
        return explode_scan_groups(
            classify_scan_records(records, self.rules)
        ).withColumn("hits", lit(1))

    def emit(self, closed_windows: DataFrame, txn: Transaction) -> None:
        alerting = self.count_and_judge(closed_windows, txn)
        txn.add(
            EMITTED_SCANS, alerting.selectExpr(*GROUP_KEY, "hits + waiting AS hits")
        )


def _replay_job(
    job: WindowAggregationJob, spark: SparkSession, data_dir: str
) -> DataFrame:
    store = run_job_on_stored_messages(job, spark, data_dir)
    job.flush(store)
    return job.totals(store)


def stream_watermarked_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored traffic and sum the rows emitted for each minute."""
    return _replay_job(FlowWindowJob(), spark, data_dir)


def stream_watermarked_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored traffic and sum the rows emitted for each scan group."""
    return _replay_job(ScanWindowJob(), spark, data_dir)
