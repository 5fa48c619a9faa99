"""Runs any of the five jobs concurrently in one Spark application.

Each job has its own stream, checkpoint and store, so jobs can stop or fail independently.
"""

import threading
import time
from collections.abc import Collection, Iterable
from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wireloom.domain.engines import ENGINES
from wireloom.operators.unions import union_all
from wireloom.settings import Settings, SettingsError, job_names
from wireloom.sinks.database import Database
from wireloom.sinks.export import export_changes
from wireloom.sinks.files import HadoopDirectory
from wireloom.sinks.store import Store
from wireloom.sinks.tables import TimePartitioner
from wireloom.sources.feeds import FileSource, PartitionBounds, Subscription
from wireloom.streaming.alert_jobs import AlertJob
from wireloom.streaming.intake import READER_OFFSETS
from wireloom.streaming.netflow import NetflowJob
from wireloom.streaming.port_scan import PortScanJob
from wireloom.streaming.runner import (
    METADATA_TABLES,
    RunningJob,
    Start,
    StreamJob,
    get_next_offsets,
    wait_for_all,
)
from wireloom.workspace import new_scratch_path

_REQUESTS_DIR = "_requests"


def create_job(settings: Settings, name: str) -> StreamJob:
    topics = tuple(settings.jobs[name].topics)
    if name == "FLOW":
        return NetflowJob(topics)
    if name == "SCAN":
        return PortScanJob(settings.scan, topics)
    (engine,) = (engine for engine in ENGINES if engine.name == name)
    return AlertJob(replace(engine, topics=topics))


class Launcher:
    """Starts and stops the configured jobs and reads their output.

    An empty ``names`` argument always selects all five jobs. With ``follow``, jobs keep running at
    their trigger intervals; otherwise they process the available messages and terminate.
    """

    def __init__(self, spark: SparkSession, settings: Settings, follow: bool = True):
        self.spark = spark
        self.settings = settings
        self._follow = follow
        self._output = HadoopDirectory(spark, settings.output)
        self._requests_seen = set(self._output.find(_REQUESTS_DIR, "[0-9]*"))
        self.jobs = {name: create_job(settings, name) for name in settings.jobs}
        self.stores = {
            name: Store(spark, settings.output_of(name)) for name in settings.jobs
        }
        self.running: dict[str, RunningJob] = {}

    @classmethod
    def over_tables(cls, spark: SparkSession, data_dir: str) -> "Launcher":
        """Create a launcher that replays stored messages into scratch space without rate limits."""
        settings = {
            "output": new_scratch_path(spark, "jobs"),
            "files": {"paths": FileSource.of_tables(data_dir).paths},
            "jobs": dict.fromkeys(job_names(), {"messages_per_second": 0}),
        }
        return cls(spark, Settings.parse(settings), follow=False)

    def start(
        self,
        names: Iterable[str] = (),
        start: Start = Start.CHECKPOINT,
        offset_table: DataFrame | None = None,
    ) -> None:
        """Start the jobs. ``offset_table`` gives new jobs a ``next_offset`` per ``reader_name``."""
        for name in job_names(names):
            if name in self.running:
                raise SettingsError(f"job {name} is already running")
            job = self.jobs[name]
            options = self.settings.jobs[name]
            self.running[name] = RunningJob(
                job,
                self.settings.source,
                self.stores[name],
                batch_seconds=options.batch_seconds if self._follow else None,
                cap=options.cap,
                start=start,
                offset_table=offset_table,
                fall_back_to=options.fall_back_to,
            )
            self.running[name].log.info("%s started", name)

    def stop(self, names: Iterable[str] = ()) -> None:
        for name in job_names(names):
            if running_job := self.running.pop(name, None):
                running_job.stop()
                running_job.log.info("%s stopped", name)

    def restart(self, names: Iterable[str] = ()) -> None:
        names = job_names(names)
        self.stop(names)
        self.start(names)

    def wait(self) -> None:
        """Block until all started jobs have terminated."""
        try:
            wait_for_all(self.running.values())
        finally:
            self.running.clear()

    def request(
        self, action: Literal["stop", "restart"], names: Iterable[str] = ()
    ) -> None:
        """Write stop or restart requests for the (possibly remote) application running the jobs."""
        for name in job_names(names):
            self._output.create_text(
                f"{_REQUESTS_DIR}/{time.time_ns()}.{action}.{name}", ""
            )

    def serve_requests(self, managed_jobs: Collection[str]) -> list[str]:
        """Handle pending requests for ``managed_jobs`` and return the names of restarted jobs."""
        restarted = []
        for action, name in self._new_requests():
            if name in managed_jobs and action == "restart":
                self.restart([name])
                restarted.append(name)
            elif name in managed_jobs:
                self.stop([name])
        return restarted

    def supervise(
        self, shutdown: threading.Event, poll_seconds: float = 2
    ) -> list[str]:
        """Handle requests until ``shutdown`` is set or no jobs remain. Return the failed jobs."""
        managed_jobs = set(self.running)
        failed_jobs = set()
        try:
            while self.running and not shutdown.wait(poll_seconds):
                for name, running_job in list(self.running.items()):
                    if not running_job.query.isActive:
                        if exc := self.running.pop(name).query.exception():
                            running_job.log.error("%s failed: %s", name, exc)
                            failed_jobs.add(name)
                failed_jobs.difference_update(self.serve_requests(managed_jobs))
        finally:
            self.stop()
        return sorted(failed_jobs)

    def read(
        self, table_name: str, time_range: tuple[int, int] | None = None
    ) -> DataFrame:
        """Read an output table by name. Some, such as ``xdr``, are written by several jobs.

        ``time_range`` is inclusive and in epoch seconds. Partitions for other days are pruned
        without being listed.
        """
        sources = [
            (self.stores[name], table)
            for name, job in self.jobs.items()
            for table in (*job.tables, *METADATA_TABLES)
            if table.name == table_name
        ]
        if not sources:
            raise SettingsError(f"no job writes a table {table_name}")
        if not time_range:
            return union_all(store.read(table) for store, table in sources)
        if not all(isinstance(table.division, TimePartitioner) for _, table in sources):
            raise SettingsError(f"{table_name} is not divided by time")
        return union_all(
            store.read_between(table, *time_range) for store, table in sources
        )

    def export(
        self, database: Database, table_names: Collection[str] = ()
    ) -> list[str]:
        """Incrementally export the given result tables (default: all); return the changed ones."""
        job_tables = {
            name: [*job.result_tables, READER_OFFSETS]
            for name, job in self.jobs.items()
        }
        known_names = {table.name for tables in job_tables.values() for table in tables}
        if unknown_names := sorted(set(table_names) - known_names):
            raise SettingsError(f"no job has a result table {', '.join(unknown_names)}")
        selected_names = table_names or known_names
        changed_names = set()
        for name in self.jobs:
            if tables := [
                table for table in job_tables[name] if table.name in selected_names
            ]:
                changed_names.update(
                    export_changes(self.stores[name], tables, database)
                )
        return sorted(changed_names)

    def unread(self, name: str) -> list[PartitionBounds]:
        """Return the bounds of each partition's backlog beyond the job's committed offsets."""
        job = self.jobs[name]
        committed_offsets = get_next_offsets(self.stores[name])
        return [
            bounds
            for feed, topics in job.topics.items()
            for bounds in self.settings.source.bounds(
                self.spark, Subscription(feed, topics, start_offsets=committed_offsets)
            )
            if bounds.messages
        ]

    def table_sizes(self) -> DataFrame:
        """Return the row counts of each job's main tables."""
        counts = [
            self.stores[name]
            .read(table)
            .select(
                lit(name).alias("job"),
                lit(table.name).alias("table_name"),
                count("*").alias("row_count"),
            )
            for name, job in self.jobs.items()
            for table in job.main_tables
        ]
        return union_all(counts)

    def _new_requests(self) -> list[list[str]]:
        pending = sorted(
            set(self._output.find(_REQUESTS_DIR, "[0-9]*")) - self._requests_seen
        )
        self._requests_seen.update(pending)
        return [request.split(".")[1:] for request in pending]


def launch_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five jobs concurrently over the stored messages and return their table row counts."""
    launcher = Launcher.over_tables(spark, data_dir)
    launcher.start()
    launcher.wait()
    return launcher.table_sizes()
