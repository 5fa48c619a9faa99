"""Watchdogs that monitor health checks and request job restarts.

A check shows *no progress* if the job's output table is empty or its maximum ID is unchanged
since the previous check. A job is *stalled* if this persists while its input offsets change, and
*idle* if it persists for a long time regardless of input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, upper, when

from wireloom.functions.times import now_seconds
from wireloom.operators.sequences import Sequences
from wireloom.plans.health import partition_by_watch, compute_offset_deltas
from wireloom.sinks.store import Store
from wireloom.sinks.tables import Table
from wireloom.sources.tables import read_table
from wireloom.workspace import checkpoint

RESTART_REQUESTS = Table(
    "restart_requests",
    "cause string, watch_id bigint, alarm_at timestamp_ltz, job string, requested_at bigint",
)

_CHECK_COLUMNS = ("watch_id", "checked_at", "job", "sink_max_id")
_IS_SINK_STALLED = "sink_max_id = 0 OR sink_max_id <=> earlier_id"


def find_stalls(checks: DataFrame, patience: int = 3) -> DataFrame:
    """Find runs of at least ``patience`` checks, each with an offset change but no progress."""
    checks, is_skewed = partition_by_watch(checks.fillna({"sink_max_id": 0}))
    flagged_checks = (
        compute_offset_deltas(checks, is_skewed)
        .groupBy(*_CHECK_COLUMNS)
        .agg(expr("bool_or(rise != 0) AS moved"))
    )
    triggers_alarm = col("run_length") == patience
    runs = _find_consecutive_runs(
        flagged_checks, f"moved <=> true AND ({_IS_SINK_STALLED})", is_skewed
    )
    stalls = (
        runs.where(col("run_length") >= patience)
        .with_running_sum("stall_no", triggers_alarm.cast("int"))
        .rows.groupBy("watch_id", "stall_no", "opening")
        .agg(
            F.min("checked_at").alias("alarm_at"),
            F.max("checked_at").alias("last_at"),
            F.max("run_length").alias("checks"),
        )
    )
    return stalls.selectExpr(
        "watch_id",
        "CAST(stall_no AS int) AS stall_no",
        "opening.job",
        "unix_seconds(opening.checked_at) AS first_check",
        "unix_seconds(alarm_at) AS alarm_check",
        "unix_seconds(last_at) AS last_check",
        "checks",
        "opening.sink_max_id",
        "alarm_at",
    )


def find_idle_alarms(checks: DataFrame, patience: int = 60) -> DataFrame:
    """Return one alarm for every ``patience`` consecutive checks with no progress."""
    checks, is_skewed = partition_by_watch(
        checks.select(*_CHECK_COLUMNS).fillna({"sink_max_id": 0})
    )
    runs = _find_consecutive_runs(checks.distinct(), _IS_SINK_STALLED, is_skewed)
    alarms = runs.where(col("run_length") % patience == 0).with_row_number("alarm_no")
    return alarms.rows.selectExpr(
        "watch_id",
        "CAST(alarm_no AS int) AS alarm_no",
        "job",
        "unix_seconds(checked_at) AS alarm_check",
        "unix_seconds(opening.checked_at) AS idle_since",
        "run_length AS idle_checks",
        "sink_max_id",
        "checked_at AS alarm_at",
    )


def request_restarts(alarms: DataFrame, cause: str, store: Store) -> DataFrame:
    """Write a restart request for each alarm that has none yet, and return the new requests."""
    requests = alarms.select(lit(cause).alias("cause"), "watch_id", "alarm_at", "job")
    new_requests = requests.join(
        store.read(RESTART_REQUESTS), ["cause", "watch_id", "alarm_at"], "anti"
    )
    with store.transaction() as txn:
        txn.add(
            RESTART_REQUESTS, new_requests.withColumn("requested_at", now_seconds())
        )
    return new_requests


def filter_by_jobs(checks: DataFrame, jobs: Sequence[str]) -> DataFrame:
    """Filter checks by job name, ignoring case. Return all checks if ``jobs`` is empty."""
    return (
        checks.where(upper("job").isin([job.upper() for job in jobs]))
        if jobs
        else checks
    )


def _find_consecutive_runs(
    checks: DataFrame, condition: str, is_skewed: bool
) -> Sequences:
    """Return checks matching ``condition``, with their run's first check and length so far."""
    run_start = when(
        expr("failing AND NOT failed_before <=> true"),
        struct("check_no", "checked_at", "job", "sink_max_id"),
    )
    return (
        Sequences.of(checks, ["watch_id"], ["checked_at"], is_skewed)
        .with_row_number("check_no")
        .with_previous(earlier_id="sink_max_id")
        .with_columns(failing=expr(condition))
        .with_previous(failed_before="failing")
        .where("failing")
        .with_running_max("opening", run_start)
        .with_columns(run_length=expr("check_no - opening.check_no + 1"))
    )


def _raise_alarms(alarms: DataFrame, cause: str) -> DataFrame:
    alarms = checkpoint(alarms)
    request_restarts(
        alarms, cause, Store.scratch(alarms.sparkSession, "restart_requests")
    )
    return alarms.drop("alarm_at")


def stall_watchdog(
    spark: SparkSession, data_dir: str, jobs: Sequence[str] = ()
) -> DataFrame:
    """Request a restart after three consecutive checks with offset changes but no new output."""
    checks = filter_by_jobs(read_table(spark, data_dir, "health_checks"), jobs)
    return _raise_alarms(find_stalls(checks), "stall")


def idle_watchdog(
    spark: SparkSession, data_dir: str, jobs: Sequence[str] = ()
) -> DataFrame:
    """Request a restart whenever a job's output is unchanged for 60 consecutive checks."""
    checks = filter_by_jobs(read_table(spark, data_dir, "health_checks"), jobs)
    return _raise_alarms(find_idle_alarms(checks), "idle")
