"""Run, monitor and report on the network telemetry jobs."""

import argparse
import logging
import signal
import threading
import tomllib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wireloom.catalog import discover_queries
from wireloom.functions.logs import LEVELS
from wireloom.plans.backfill import backfill
from wireloom.plans.watchdogs import (
    find_idle_alarms,
    find_stalls,
    filter_by_jobs,
    request_restarts,
)
from wireloom.session import build_session
from wireloom.settings import Settings, SettingsError, job_names
from wireloom.sinks.database import Database
from wireloom.sinks.store import Store
from wireloom.sources.feeds import FileSource, KafkaSource
from wireloom.sources.tables import read_table, stream_table
from wireloom.streaming import job_logs
from wireloom.streaming.launcher import Launcher
from wireloom.streaming.monitoring import JobLogTableHandler
from wireloom.streaming.netflow import NetflowJob
from wireloom.streaming.recovery import DEFAULT_MAX_MESSAGES_PER_BATCH, process_backlog
from wireloom.streaming.runner import Start
from wireloom.streaming.supervision import Watchdog

Arguments = argparse.Namespace


def run(spark: SparkSession, given: Arguments) -> int:
    """Run the specified jobs (all five by default) until they are stopped."""
    start_mode = Start.CHECKPOINT if given.checkpoint == "yes" else Start.SAVED_OFFSETS
    offsets = None
    if given.offsets_from:
        offsets = read_table(spark, given.offsets_from, "stored_offsets")
    launcher = Launcher(spark, given.config, follow=not given.once)
    with _attach_log_handler(JobLogTableHandler(spark, given.config.monitoring)):
        launcher.start(given.jobs, Start.FRESH if given.fresh else start_mode, offsets)
        if given.once:
            launcher.wait()
            return 0
        return 1 if launcher.supervise(_shutdown_on_signal()) else 0


def stop(spark: SparkSession, given: Arguments) -> None:
    """Request that running jobs stop after their current batch."""
    Launcher(spark, given.config).request("stop", given.jobs)


def restart(spark: SparkSession, given: Arguments) -> None:
    """Request a restart of the specified jobs, leaving the others running."""
    Launcher(spark, given.config).request("restart", given.jobs)


def status(spark: SparkSession, given: Arguments) -> None:
    """Show row counts for the jobs' main tables."""
    Launcher(spark, given.config).table_sizes().show(truncate=False)


def lag(spark: SparkSession, given: Arguments) -> None:
    """Show consumer lag, in messages per partition, for the specified jobs."""
    launcher = Launcher(spark, given.config)
    for name in job_names(given.jobs):
        for partition_lag in launcher.unread(name):
            print(
                name,
                partition_lag.topic,
                partition_lag.msg_partition,
                partition_lag.messages,
            )


def superseded(spark: SparkSession, given: Arguments) -> None:
    """List the data folders that the jobs' tables no longer use."""
    stores = Launcher(spark, given.config).stores
    for name in job_names(given.jobs):
        for folder in stores[name].superseded_folders():
            print(folder)


def export(spark: SparkSession, given: Arguments) -> None:
    """Incrementally export result tables (all by default) to a relational database."""
    launcher = Launcher(spark, given.config)
    database = Database(spark, given.url, given.properties or {})
    launcher.export(database, given.tables)
    if given.every:
        shutdown = _shutdown_on_signal()
        while not shutdown.wait(given.every):
            launcher.export(database, given.tables)


def watch(spark: SparkSession, given: Arguments) -> None:
    """Check the specified jobs and restart those with a new alarm. Run about once a minute."""
    launcher = Launcher(spark, given.config)
    if given.checks:
        failing_jobs = _evaluate_stored_health_checks(
            launcher, given.checks, job_names(given.jobs)
        )
    else:
        failing_jobs = Watchdog(launcher, given.jobs).check()
    if failing_jobs:
        print("restart requested:", *failing_jobs)


def publish_logs(spark: SparkSession, given: Arguments) -> None:
    """Publish log entries to one Kafka topic per job, or to folders that emulate the topics."""
    levels = job_logs.DEFAULT_LEVELS | dict(given.level)
    messages = job_logs.format_log_messages(
        stream_table(spark, given.data, "job_logs"), levels
    )
    if given.brokers:
        _follow(
            job_logs.build_kafka_log_writer(messages, given.brokers, given.output),
            given.once,
        )
    else:
        _follow(job_logs.publish_to_folders(messages, given.output), given.once)


def archive_logs(spark: SparkSession, given: Arguments) -> None:
    """Archive log entries by job, date and hour."""
    entries = stream_table(spark, given.data, "job_logs")
    _follow(job_logs.build_log_archive_writer(entries, given.output), given.once)


def collect_logs(spark: SparkSession, given: Arguments) -> None:
    """Archive messages from the log topics by topic, date and hour."""
    if bool(given.brokers) == bool(given.published):
        raise SettingsError("name exactly one of --brokers and --published")
    if given.brokers:
        messages = job_logs.read_log_stream_from_topics(
            spark, KafkaSource(given.brokers)
        )
    else:
        messages = job_logs.read_log_stream_from_folders(spark, given.published)
    _follow(job_logs.build_log_collector_writer(messages, given.output), given.once)


def backfill_flows(spark: SparkSession, given: Arguments) -> None:
    """Backfill the flow table from a JSON Lines archive for a range of hours."""
    if given.last < given.first:
        raise SettingsError("--last lies before --first")
    backfill(Store(spark, given.output), given.archive, given.first, given.last)


def catch_up_flows(spark: SparkSession, given: Arguments) -> None:
    """Aggregate the traffic backlog into the counter tables in size-limited batches."""
    backlog = FileSource.of_tables(given.data)
    process_backlog(
        NetflowJob(), backlog, Store(spark, given.output), given.cap, given.fresh
    )


def report(spark: SparkSession, given: Arguments) -> None:
    """Run one job or report over stored tables, and show or save its result."""
    result = discover_queries()[given.name](spark, given.data)
    if given.output:
        result.write.parquet(given.output)
    elif given.url:
        Database(spark, given.url, given.properties or {}).mirror(given.name, result)
    else:
        result.show(truncate=40)


def _evaluate_stored_health_checks(
    launcher: Launcher, data_dir: str, jobs: Sequence[str]
) -> list[str]:
    checks = filter_by_jobs(read_table(launcher.spark, data_dir, "health_checks"), jobs)
    store = Watchdog(launcher).store
    stalls = request_restarts(find_stalls(checks), "stall", store)
    idle_alarms = request_restarts(find_idle_alarms(checks), "idle", store)
    failing_jobs = sorted(
        job for (job,) in stalls.union(idle_alarms).select("job").distinct().collect()
    )
    if failing_jobs:
        launcher.request("restart", failing_jobs)
    return failing_jobs


def _shutdown_on_signal() -> threading.Event:
    shutdown = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: shutdown.set())
    return shutdown


@contextmanager
def _attach_log_handler(handler: logging.Handler) -> Iterator[None]:
    logger = logging.getLogger("wireloom")
    logger.addHandler(handler)
    try:
        yield
    finally:
        logger.removeHandler(handler)
        handler.close()


def _follow(writer: DataStreamWriter, once: bool) -> None:
    (writer.trigger(availableNow=True) if once else writer).start().awaitTermination()


def _as_argparse_type(convert: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap a converter so that argparse reports why a value is invalid."""

    def wrapper(text: str) -> object:
        try:
            return convert(text)
        except (ValueError, OSError) as exc:
            raise argparse.ArgumentTypeError(str(exc)) from exc

    return wrapper


def _job(text: str) -> str:
    return job_names([text])[0]


def _hour(text: str) -> int:
    return int(datetime.strptime(text, "%Y-%m-%dT%H").replace(tzinfo=UTC).timestamp())


def _job_level(text: str) -> tuple[str, str]:
    job, _, level = text.upper().partition("=")
    if level not in LEVELS:
        raise SettingsError(f"expected JOB=LEVEL with a level of {', '.join(LEVELS)}")
    return _job(job), level


def _properties(path: str) -> dict[str, str]:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


_OPTIONS = {
    "jobs": {
        "nargs": "*",
        "type": _as_argparse_type(_job),
        "help": "any of IDS VDS WAF FLOW SCAN",
    },
    "tables": {"nargs": "*", "help": "result tables, such as netflowp or class_counts"},
    "--config": {
        "required": True,
        "type": _as_argparse_type(Settings.load),
        "help": "TOML settings file",
    },
    "--data": {"required": True, "help": "folder of the stored input tables"},
    "--output": {"required": True, "help": "folder to write to"},
    "--checkpoint": {
        "choices": ("yes", "no"),
        "default": "yes",
        "help": "no: ignore the checkpoint and go on from the offsets saved with the tables",
    },
    "--fresh": {
        "action": "store_true",
        "help": "ignore saved progress; begin with empty tables",
    },
    "--once": {"action": "store_true", "help": "work off what has arrived, then end"},
    "--offsets-from": {
        "help": "folder with a stored_offsets table for jobs without a checkpoint"
    },
    "--checks": {
        "help": "judge the health_checks table in this folder instead of taking a check"
    },
    "--url": {"required": True, "help": "JDBC URL"},
    "--every": {"type": float, "help": "keep going, with a pause of this many seconds"},
    "--properties": {
        "type": _as_argparse_type(_properties),
        "help": "TOML file of JDBC login settings",
    },
    "--level": {
        "nargs": "*",
        "default": [],
        "type": _as_argparse_type(_job_level),
        "help": "JOB=LEVEL",
    },
    "--brokers": {"help": "Kafka servers; without them topics are folders"},
    "--published": {"help": "the folder that publish-logs writes to"},
    "--archive": {"required": True, "help": "folder of topic=*/arrival_hour=* folders"},
    "--first": {
        "required": True,
        "type": _as_argparse_type(_hour),
        "help": "UTC hour, as 2024-03-09T21",
    },
    "--last": {
        "required": True,
        "type": _as_argparse_type(_hour),
        "help": "UTC hour, included",
    },
    "--cap": {
        "type": int,
        "default": DEFAULT_MAX_MESSAGES_PER_BATCH,
        "help": "most messages in a batch",
    },
}
_COMMANDS = {
    run: ("jobs", "--config", "--checkpoint", "--fresh", "--once", "--offsets-from"),
    stop: ("jobs", "--config"),
    restart: ("jobs", "--config"),
    status: ("--config",),
    lag: ("jobs", "--config"),
    superseded: ("jobs", "--config"),
    export: ("tables", "--config", "--url", "--properties", "--every"),
    watch: ("jobs", "--config", "--checks"),
    publish_logs: ("--data", "--output", "--level", "--brokers", "--once"),
    archive_logs: ("--data", "--output", "--once"),
    collect_logs: ("--brokers", "--published", "--output", "--once"),
    backfill_flows: ("--archive", "--output", "--first", "--last"),
    catch_up_flows: ("--data", "--output", "--cap", "--fresh"),
    report: ("--data", "--properties"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wireloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, options in _COMMANDS.items():
        name = action.__name__.replace("_", "-")
        doc = action.__doc__
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, allow_abbrev=False
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    report_parser = subparsers.choices["report"]
    report_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    output_group = report_parser.add_mutually_exclusive_group()
    output_group.add_argument("--output", help="new folder for the result as Parquet")
    output_group.add_argument(
        "--url", help="JDBC URL; the result replaces the table of its name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wireloom").setLevel(logging.INFO)
    try:
        return (
            args.action(SparkSession.getActiveSession() or build_session(), args) or 0
        )
    except SettingsError as exc:
        parser.error(str(exc))
