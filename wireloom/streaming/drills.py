"""Crash and backlog simulations that verify the jobs' guarantees on a deployment's storage."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from wireloom.domain.engines import VDS, WAF
from wireloom.operators.unions import union_all
from wireloom.sinks.store import Store, Transaction
from wireloom.sources.feeds import TRAFFIC, FileSource, Subscription
from wireloom.streaming.alert_jobs import AlertJob
from wireloom.streaming.netflow import PROTOCOL_MINUTES, ProtocolMinutesJob
from wireloom.streaming.recovery import audit_alert_tables, process_backlog
from wireloom.streaming.runner import RunningJob, wait_for_all


class _CrashingAlertJob(AlertJob):
    """Fails after writing a batch's alerts and counters but before its connection records."""

    MESSAGE = "crash drill: the batch is abandoned half written"

    def apply(self, records: DataFrame, txn: Transaction) -> None:
        self.store_alerts(records, txn)
        self.count_alerts(records, txn)
        raise OSError(self.MESSAGE)


def alert_write_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the virus and firewall jobs mid-write, then restart them and audit their tables."""
    source = FileSource.of_tables(data_dir)
    stores = [
        (engine, Store.scratch(spark, engine.name.lower())) for engine in (VDS, WAF)
    ]
    for job in [
        RunningJob(_CrashingAlertJob(engine), source, store) for engine, store in stores
    ]:
        try:
            job.wait()
        except StreamingQueryException as exc:
            if _CrashingAlertJob.MESSAGE not in str(exc):
                raise
    wait_for_all(
        RunningJob(AlertJob(engine), source, store) for engine, store in stores
    )
    return union_all(
        [audit_alert_tables(AlertJob(engine), store) for engine, store in stores]
    )


def netflow_capped_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stored traffic backlog in three or more batches, restarting after the first."""
    job = ProtocolMinutesJob()
    source = FileSource.of_tables(data_dir)
    backlog_size = source.retained(
        spark, Subscription(TRAFFIC, job.topics[TRAFFIC])
    ).count()
    batch_limit = max(1, (backlog_size - 1) // 2)
    store = process_backlog(
        job, source, Store.scratch(spark, job.name), batch_limit, stop_after=1
    )
    return process_backlog(job, source, store, batch_limit).read(PROTOCOL_MINUTES)
