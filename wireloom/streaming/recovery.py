"""Job recovery: resuming from database offsets, restarting after a crash and clearing backlogs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from wireloom.domain.engines import ENGINES, VDS
from wireloom.functions.columns import sum_columns
from wireloom.functions.times import DAY, floor_to
from wireloom.operators.sequences import Sequences
from wireloom.operators.unions import union_all
from wireloom.sinks.store import Store
from wireloom.sources.feeds import FileSource, BatchLimit, MessageSource
from wireloom.sources.records import POSITION_COLUMNS
from wireloom.sources.tables import read_table
from wireloom.streaming.alert_jobs import AlertJob
from wireloom.streaming.intake import INTAKE, PARTITION_KEY, READER_OFFSETS
from wireloom.streaming.netflow import FlowJob
from wireloom.streaming.runner import RunningJob, Start, wait_for_all
from wireloom.streaming.subscriptions import summarize_subscriptions
from wireloom.workspace import checkpoint

# 800 messages per second at a 30-second batch interval.
DEFAULT_MAX_MESSAGES_PER_BATCH = 800 * 30


def resume_alert_jobs(
    source: MessageSource,
    stored_offsets: DataFrame,
    stores: Mapping[str, Store],
    offset_store: Store,
) -> DataFrame:
    """Run the alert jobs from the offsets stored in the database up to the latest message.

    ``stores`` maps engine names to output stores. The offset table is written to ``offset_store``
    with the new end offsets upserted. Returns each partition's offsets and stored alert statistics.
    """
    runs = [
        RunningJob(
            AlertJob(engine),
            source,
            stores[engine.name],
            start=Start.SAVED_OFFSETS,
            offset_table=stored_offsets,
        )
        for engine in ENGINES
    ]
    wait_for_all(runs)
    alert_stats = (
        union_all(
            run.job.stored_alerts(run.store).select(*PARTITION_KEY, "alert_time")
            for run in runs
        )
        .groupBy(*PARTITION_KEY)
        .agg(count("*").alias("alerts"), F.max("alert_time").alias("last_alert_time"))
    )
    joined = summarize_subscriptions(runs).join(
        alert_stats, list(PARTITION_KEY), "left"
    )
    summary = checkpoint(joined.fillna({"alerts": 0}))
    end_offsets = summary.selectExpr(
        "concat(reader, topic, msg_partition) AS reader_name",
        "end_offset AS next_offset",
    )
    unchanged_offsets = stored_offsets.join(end_offsets, "reader_name", "anti")
    with offset_store.transaction() as txn:
        txn.replace(READER_OFFSETS, unchanged_offsets.union(end_offsets))
    return summary.drop("reader", "saved_offset")


def build_offset_report(job: AlertJob, store: Store) -> DataFrame:
    """Report messages consumed, alerts stored and the committed offset per partition and batch.

    Batches are numbered from 1. An alert belongs to the last batch that starts at or before its
    offset, which assumes that the source delivers each partition in order, as a broker does.
    """
    store = store.snapshot()
    batches = store.read(INTAKE).selectExpr(
        *PARTITION_KEY,
        "first_offset AS msg_offset",
        "-1 AS line_no",
        "int(batch_id + 1) AS opens",
        "messages",
        "end_offset",
    )
    events = union_all([batches, job.stored_alerts(store).select(*POSITION_COLUMNS)])
    return (
        Sequences.of(events, PARTITION_KEY, ["msg_offset", "line_no"], hot=True)
        .with_running_max("batch_no", "opens")
        .rows.groupBy(*PARTITION_KEY, "batch_no")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.sum("messages").alias("messages"),
            expr("count_if(opens IS NULL) AS alerts"),
            F.max("end_offset").alias("saved_offset"),
        )
    )


def process_backlog(
    job: FlowJob,
    backlog: MessageSource,
    store: Store,
    cap: int = DEFAULT_MAX_MESSAGES_PER_BATCH,
    fresh: bool = False,
    stop_after: int | None = None,
) -> Store:
    """Process a traffic backlog in batches of at most ``cap`` messages.

    ``stop_after`` limits the number of batches. A later call resumes where this one stopped,
    unless it sets ``fresh``. The ``intake`` table records how many messages each batch consumed.
    """
    start_mode = Start.FRESH if fresh else Start.CHECKPOINT
    return RunningJob(
        job,
        backlog,
        store,
        cap=BatchLimit(cap),
        start=start_mode,
        stop_after=stop_after,
    ).wait()


def audit_alert_tables(job: AlertJob, store: Store) -> DataFrame:
    """Return the stored alert count, linked record count and counter value per day and class."""
    store = store.snapshot()
    alert_class = (
        job.engine.classify("local_vtype") if job.engine.name == VDS.name else "attack"
    )
    link_counts = (
        job.record_links(store).groupBy("alert_id").agg(count("*").alias("records"))
    )
    alerts = (
        job.stored_alerts(store)
        .join(link_counts, "alert_id", "left")
        .select(
            lit(job.engine.name),
            floor_to("alert_time", DAY),
            alert_class,
            lit(1),
            "records",
        )
        .toDF("engine", "day_start", "alert_class", "alerts", "records")
    )
    counters = job.class_counts(store).withColumnRenamed("alerts", "counted")
    combined = union_all([alerts, counters]).fillna(0)
    return combined.groupBy("engine", "day_start", "alert_class").agg(
        *sum_columns("alerts", "records", "counted")
    )


def resume_alerts_from_stored_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the three alert jobs on the stored messages from the stored offsets."""
    return resume_alert_jobs(
        FileSource.of_tables(data_dir),
        read_table(spark, data_dir, "stored_offsets"),
        {engine.name: Store.scratch(spark, engine.name.lower()) for engine in ENGINES},
        Store.scratch(spark, "offsets"),
    )
