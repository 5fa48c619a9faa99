"""The three alert jobs, which write alerts and connection records and update daily counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wireloom.domain.alerts import (
    RECORD_TABLE_BY_TAG,
    alert_id,
    daily_class_counts,
    extract_linked_records,
    pivot_class_counts,
    parse_alerts,
)
from wireloom.domain.engines import ENGINES, IDS, VDS, WAF, Engine
from wireloom.domain.flat_records import LINKED_RECORD_SCHEMA
from wireloom.functions.columns import translate
from wireloom.functions.times import DAY, floor_to
from wireloom.operators.unions import union_all
from wireloom.sinks.store import Store, Transaction
from wireloom.sinks.tables import TimePartitioner, Table, combine_by_key
from wireloom.sources.feeds import ALERT, FileSource
from wireloom.sources.records import POSITION_COLUMNS, POSITION_SCHEMA
from wireloom.sources.tables import read_table
from wireloom.streaming.runner import RunningJob, StreamJob, run_job_on_stored_messages

_ALERT_BASE_SCHEMA = f"{POSITION_SCHEMA}, alert_id string, alert_time bigint"
_ENDPOINT_SCHEMA = (
    "src_ip string, dest_ip string, src_port bigint, dest_port bigint, proto string"
)
_GEO_SCHEMA = """src_country string, src_province string, src_longitude string, src_latitude string,
    dest_country string, dest_province string, dest_longitude string, dest_latitude string"""
_ALERT_SCHEMAS = {
    IDS.name: f"""{_ALERT_BASE_SCHEMA}, alert_class string, attack_type string, engine string,
        details string, severity bigint, {_ENDPOINT_SCHEMA}, {_GEO_SCHEMA}""",
    VDS.name: f"""{_ALERT_BASE_SCHEMA}, task_id string, threatname string, local_threatname string,
        local_vtype string, local_platfrom string, local_vname string, local_extent string,
        local_enginetype string, local_logtype string, local_engineip string, {_ENDPOINT_SCHEMA},
        app_file string, http_url string, {_GEO_SCHEMA}""",
    WAF.name: f"""{_ALERT_BASE_SCHEMA}, task_id string, attack string, tags string, severity bigint,
        hostname string, rev string, uri string, maturity bigint, version string, msg string,
        client string, ref string, unique_id string, accuracy bigint, rule_data string,
        rule_line bigint, rule_ver string, rule_id bigint, rule_file string, {_ENDPOINT_SCHEMA},
        request string, response string, {_GEO_SCHEMA}""",
}
# SQL expressions for output columns that are renamed or derived from the parsed columns.
_COLUMN_MAPPINGS = {
    IDS.name: {"engine": "sensor"},
    VDS.name: {},
    WAF.name: {"attack": "alert_class", "tags": "concat_ws('_', tags)"},
}

RECORD_TABLES = [
    Table(name, LINKED_RECORD_SCHEMA, division=TimePartitioner("time", DAY))
    for name in RECORD_TABLE_BY_TAG.values()
]

_COUNTER_KEY = ("engine", "day_start", "alert_class")
_COUNTER_SCHEMA = "engine string, day_start bigint, alert_class string, alerts bigint"
CUMULATIVE_CLASS_COUNTS = Table(
    "carried_class_counts",
    f"{_COUNTER_SCHEMA}, added bigint",
    combine_by_key(*_COUNTER_KEY, alerts="sum", added="sum"),
)


class AlertJob(StreamJob):
    """Processes one engine's alerts, routing each alert and its record to tables by tag."""

    def __init__(self, engine: Engine):
        self.engine = engine
        self.name = engine.name.lower()
        self.topics = {ALERT: engine.topics}
        schema = _ALERT_SCHEMAS[engine.name]
        by_day = TimePartitioner("alert_time", DAY)
        self.alert_tables = [
            Table(name, schema, division=by_day) for name in engine.table_names
        ]
        self.record_tables = RECORD_TABLES if engine.sends_connection else []
        classes = engine.classify.classes
        self.counter_table = Table(
            f"{self.name}_daily_counts",
            ", ".join(f"{name} bigint" for name in ("day_start", *classes)),
            combine_by_key("day_start", **dict.fromkeys(classes, "sum")),
        )
        self.tables = [*self.alert_tables, *self.record_tables, self.counter_table]

    @property
    def main_tables(self) -> list[Table]:
        return self.alert_tables

    def parse(self, messages: DataFrame) -> DataFrame:
        engine = self.engine
        return parse_alerts(
            messages,
            *engine.stored_fields,
            engines=[engine],
            with_record=engine.sends_connection,
        )

    def apply(self, records: DataFrame, txn: Transaction) -> None:
        if self.record_tables:
            self.store_records(records, txn)
        self.store_alerts(records, txn)
        self.count_alerts(records, txn)

    def store_alerts(self, alerts: DataFrame, txn: Transaction) -> None:
        columns = {
            name: F.expr(expr)
            for name, expr in _COLUMN_MAPPINGS[self.engine.name].items()
        }
        table_by_tag = {"online": self.engine.table, **self.engine.task_tables}
        target_table = translate("tag", table_by_tag, self.engine.table)
        df = alerts.withColumns(
            {**columns, "alert_id": alert_id(), "alert_table": target_table}
        )
        txn.route(self.alert_tables, df, "alert_table")

    def store_records(self, alerts: DataFrame, txn: Transaction) -> None:
        txn.route(self.record_tables, extract_linked_records(alerts), "record_table")

    def count_alerts(self, alerts: DataFrame, txn: Transaction) -> None:
        live_alerts = alerts.where("live").select(
            "engine", floor_to("alert_time", DAY).alias("day_start"), "alert_class"
        )
        counts = pivot_class_counts(
            live_alerts.withColumn("alerts", lit(1)), self.engine
        )
        txn.merge(self.counter_table, counts)

    def class_counts(self, store: Store) -> DataFrame:
        """Unpivot the daily counters to one row per ``engine``, day and class with ``alerts``."""
        counts = store.read(self.counter_table).unpivot(
            "day_start", None, "alert_class", "alerts"
        )
        return counts.where("alerts > 0").select(
            lit(self.engine.name).alias("engine"), "*"
        )

    def stored_alerts(self, store: Store) -> DataFrame:
        """Union the job's alert tables, adding the source table name as ``alert_table``."""
        return _union_tables(store, self.alert_tables, "alert_table", "*")

    def record_links(self, store: Store) -> DataFrame:
        """Return the ``alert_id`` and ``record_table`` of every stored connection record."""
        id_tables = [
            Table(table.name, "alert_id string") for table in self.record_tables
        ]
        return _union_tables(store, id_tables, "record_table", "alert_id")

    def linked_alerts(self, store: Store) -> DataFrame:
        """Return :meth:`stored_alerts` with the name of the table containing each one's record."""
        store = store.snapshot()
        joined = self.stored_alerts(store).join(
            self.record_links(store), "alert_id", "left"
        )
        id_cols = [*POSITION_COLUMNS, "alert_id", "alert_table", "record_table"]
        return joined.select(
            *id_cols, *(name for name in joined.columns if name not in id_cols)
        )


def _union_tables(
    store: Store, tables: list[Table], name_col: str, *columns: str
) -> DataFrame:
    dfs = [
        store.read(table).select(*columns, lit(table.name).alias(name_col))
        for table in tables
    ]
    return union_all(dfs)


class ClassCounterJob(StreamJob):
    """Upserts the daily counters of all engines; ``added`` counts alerts from the stream."""

    name = "class_counters"
    topics = {ALERT: [topic for engine in ENGINES for topic in engine.topics]}
    tables = (CUMULATIVE_CLASS_COUNTS,)

    def load(self, store: Store, stored_counts: DataFrame) -> None:
        """Seed the table with the existing counters. This operation is idempotent."""
        seed_counts = stored_counts.fillna({"alerts": 0}).withColumn("added", lit(0))
        store.apply_once(
            "stored counters", lambda txn: txn.merge(self.tables[0], seed_counts)
        )

    def parse(self, messages: DataFrame) -> DataFrame:
        return parse_alerts(messages)

    def apply(self, records: DataFrame, txn: Transaction) -> None:
        counts = daily_class_counts(records).withColumn("added", col("alerts"))
        txn.merge(CUMULATIVE_CLASS_COUNTS, counts)


def ids_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intrusion alert job over the stored messages and return its alert table."""
    job = AlertJob(IDS)
    return job.stored_alerts(run_job_on_stored_messages(job, spark, data_dir)).drop(
        "alert_table"
    )


def vds_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the virus alert job over the stored messages and return its alert tables."""
    job = AlertJob(VDS)
    return job.linked_alerts(run_job_on_stored_messages(job, spark, data_dir))


def waf_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the web firewall alert job over the stored messages and return its alert tables."""
    job = AlertJob(WAF)
    return job.linked_alerts(run_job_on_stored_messages(job, spark, data_dir))


def class_counter_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored alert messages and upsert their counts into the existing daily counters."""
    job = ClassCounterJob()
    store = Store.scratch(spark, job.name)
    job.load(store, read_table(spark, data_dir, "stored_class_counts"))
    return (
        RunningJob(job, FileSource.of_tables(data_dir), store)
        .wait()
        .read(CUMULATIVE_CLASS_COUNTS)
    )
