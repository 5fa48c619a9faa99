"""The netflow streaming job and its variants: bytes and connections per minute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, unhex, unix_seconds, when

from wireloom.domain.flows import (
    COUNTER_KEYS,
    FLOW_FIELDS,
    FLOW_TOPICS,
    rollup_counters,
    filter_finished_flows,
    aggregate_minute_counters,
)
from wireloom.functions.columns import sum_columns
from wireloom.functions.times import DAY, MINUTE
from wireloom.operators.skew import lookup_join
from wireloom.operators.unions import union_all
from wireloom.sinks.recall import read_rows_by_key
from wireloom.sinks.store import Store, Transaction
from wireloom.sinks.tables import (
    CyclicHourPartitioner,
    TimePartitioner,
    Table,
    combine_by_key,
)
from wireloom.sources.feeds import TRAFFIC
from wireloom.sources.fields import connection_fields
from wireloom.sources.records import POSITION_SCHEMA, parse_lines, split_lines
from wireloom.streaming.runner import StreamJob, run_job_on_stored_messages
from wireloom.workspace import checkpoint

_DAILY_PARTITIONING = TimePartitioner("minute_start", DAY)
_TOTALS_AGGREGATIONS = {"flow_up": "sum", "flow_down": "sum", "sessions": "sum"}
_TOTALS_SCHEMA = "flow_up bigint, flow_down bigint, sessions bigint"


def _build_counter_table(name: str, keys: Sequence[str]) -> Table:
    metrics = ["flow", "sessions"] if name == "netflow" else ["flow"]
    columns = [f"{key} string" for key in keys] + [
        f"{metric} bigint" for metric in metrics
    ]
    combine = combine_by_key("minute_start", *keys, **dict.fromkeys(metrics, "sum"))
    return Table(
        name, ", ".join(["minute_start bigint", *columns]), combine, _DAILY_PARTITIONING
    )


COUNTER_TABLES = {
    name: _build_counter_table(name, keys) for name, keys in COUNTER_KEYS.items()
}
PROTOCOL_MINUTES = Table(
    "protocol_minutes",
    f"minute_start bigint, proto string, {_TOTALS_SCHEMA}",
    combine_by_key("minute_start", "proto", **_TOTALS_AGGREGATIONS),
    _DAILY_PARTITIONING,
)
SEEN_MESSAGES = Table(
    "seen_messages",
    "topic string, digest binary, minute_start bigint",
    division=CyclicHourPartitioner("minute_start"),
)
CLOSED_MINUTES = Table(
    "closed_minutes",
    f"minute_start bigint, {_TOTALS_SCHEMA}",
    combine_by_key("minute_start", **_TOTALS_AGGREGATIONS),
    _DAILY_PARTITIONING,
)
UNTIMELY_RECORDS = Table(
    "untimely_records",
    f"{POSITION_SCHEMA}, timing string, minute_start bigint, arrived_at timestamp_ltz, "
    "flow_up bigint, flow_down bigint",
)


class FlowJob(StreamJob):
    """Base class for jobs that read flow records."""

    def __init__(self, topics: Sequence[str] = FLOW_TOPICS):
        self.topics = {TRAFFIC: topics}

    def parse(self, messages: DataFrame) -> DataFrame:
        return parse_lines(split_lines(messages), connection_fields(*FLOW_FIELDS))


class NetflowJob(FlowJob):
    """Maintains the seven counter tables. Late records count toward their event-time minute."""

    name = "netflow"
    label = "FLOW"
    tables = tuple(COUNTER_TABLES.values())

    @property
    def main_tables(self) -> Sequence[Table]:
        return [COUNTER_TABLES["netflow"]]

    def apply(self, records: DataFrame, txn: Transaction) -> None:
        counters = rollup_counters(
            aggregate_minute_counters(filter_finished_flows(records))
        )
        txn.route(self.tables[::-1], counters, "counter_table")

    def all_counters(self, store: Store) -> DataFrame:
        """Union the seven tables, tagged by ``counter_table``. Missing columns are null."""
        store = store.snapshot()
        return union_all(
            store.read(table).select(lit(table.name).alias("counter_table"), "*")
            for table in reversed(self.tables)
        )


class ProtocolMinutesJob(FlowJob):
    """Maintains only the totals per minute and protocol."""

    name = "protocol_minutes"
    tables = (PROTOCOL_MINUTES,)

    def apply(self, records: DataFrame, txn: Transaction) -> None:
        txn.add(
            PROTOCOL_MINUTES,
            filter_finished_flows(records).withColumn("sessions", lit(1)),
        )


class MessageDeduplicationJob(FlowJob):
    """Aggregates totals per minute and protocol after deduplicating resent messages.

    A duplicate's flows end in the same minutes as the original's. Digests are therefore stored by
    event-time minute, and a batch reads only the relevant hours, however old the original is.
    """

    name = "resend_filter"
    memory_tables = (SEEN_MESSAGES,)
    tables = (PROTOCOL_MINUTES, *memory_tables)

    def parse(self, messages: DataFrame) -> DataFrame:
        return super().parse(messages.withColumn("digest", unhex(sha2("payload", 256))))

    def apply(self, records: DataFrame, txn: Transaction) -> None:
        dedup_key = ["topic", "digest", "minute_start"]
        flows = filter_finished_flows(records).select(
            *dedup_key, "line_no", "proto", "flow_up", "flow_down"
        )
        deduped = checkpoint(flows.distinct())
        if not txn.store.is_new(SEEN_MESSAGES):
            seen = read_rows_by_key(
                txn.store, SEEN_MESSAGES, deduped.select(*dedup_key)
            )
            deduped = checkpoint(lookup_join(deduped, seen, dedup_key, "anti"))
        txn.add(SEEN_MESSAGES, deduped.select(*dedup_key).distinct())
        txn.add(PROTOCOL_MINUTES, deduped.withColumn("sessions", lit(1)))


class ClosedMinutesJob(FlowJob):
    """Aggregates per-minute totals that become final ``grace`` seconds after the minute ends.

    Each record is classified by its own message's arrival time. Records that arrive after the
    grace period, or more than ``lead`` seconds before their minute starts, go to a side table.
    """

    name = "closed_minutes"
    tables = (CLOSED_MINUTES, UNTIMELY_RECORDS)

    def __init__(
        self, topics: Sequence[str] = FLOW_TOPICS, grace: int = 120, lead: int = 60
    ):
        super().__init__(topics)
        self.grace = grace
        self.lead = lead

    def apply(self, records: DataFrame, txn: Transaction) -> None:
        delay = unix_seconds("arrived_at") - col("minute_start")
        timing = when(delay < -self.lead, "early").when(
            delay >= MINUTE + self.grace, "late"
        )
        flows = filter_finished_flows(records.where("end_time IS NOT NULL"))
        classified = flows.withColumns({"timing": timing, "sessions": lit(1)})
        txn.add(CLOSED_MINUTES, classified.where("timing IS NULL"))
        txn.add(UNTIMELY_RECORDS, classified.where("timing IS NOT NULL"))

    def report(self, store: Store) -> DataFrame:
        """Return each minute's on-time totals, late and early record counts, and late bytes."""
        store = store.snapshot()
        excluded = store.read(UNTIMELY_RECORDS).selectExpr(
            "minute_start",
            "if(timing = 'late', 1, 0) AS late_records",
            "if(timing = 'late', flow_up + flow_down, 0) AS late_bytes",
            "if(timing = 'early', 1, 0) AS early_records",
        )
        combined = union_all([store.read(CLOSED_MINUTES), excluded])
        return (
            combined.fillna(0)
            .groupBy("minute_start")
            .agg(*sum_columns(*combined.columns[1:]))
        )


def netflow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the netflow job over the stored messages and return its seven counter tables."""
    job = NetflowJob()
    return job.all_counters(run_job_on_stored_messages(job, spark, data_dir))


def stream_resend_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored traffic and return per-minute counters, excluding duplicate messages."""
    return run_job_on_stored_messages(MessageDeduplicationJob(), spark, data_dir).read(
        PROTOCOL_MINUTES
    )


def stream_closed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored traffic into minute totals, counting late and early records separately."""
    job = ClosedMinutesJob()
    return job.report(run_job_on_stored_messages(job, spark, data_dir))
