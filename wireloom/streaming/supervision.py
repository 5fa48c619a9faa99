"""The live watchdog, which restarts jobs whose output table has stopped growing.

It reads only the source and the jobs' tables, so it works while a job hangs and can run in another
application. Checks are incremental: each reads the new messages and the daily output partitions
written since the previous check, and never scans the check history.
"""

from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from wireloom.domain.offsets import collect_offsets, flatten_offsets, furthest
from wireloom.plans.watchdogs import RESTART_REQUESTS
from wireloom.settings import DEFAULT_JOBS, job_names
from wireloom.sinks.store import Store
from wireloom.sinks.tables import Table
from wireloom.sources.feeds import Offsets, Subscription
from wireloom.sources.tables import SCHEMAS, literal_dataframe
from wireloom.streaming.launcher import Launcher
from wireloom.streaming.runner import BATCHES_PER_SETTLING

HEALTH_CHECKS = Table(
    "health_checks",
    f"{SCHEMAS['health_checks']}, check_no int, table_name string, offered bigint, "
    "stuck boolean, restarted boolean",
)


@dataclass(frozen=True)
class JobHealthSnapshot:
    """A job's state at one health check, including its consecutive stuck and idle check counts."""

    check_no: int = 0
    newest: Offsets = field(default_factory=dict)
    offered: int = 0
    version: int = 0
    row_count: int = 0
    stuck_checks: int = 0
    idle_checks: int = 0


class Watchdog:
    """Monitors the named jobs, or all five by default.

    A job is *idle* if its main table's row count is unchanged since the last check, and also
    *stuck* if new messages arrived in that time. ``stall_checks`` consecutive stuck checks or
    ``idle_checks`` consecutive idle checks trigger one restart request and reset both counters.
    """

    def __init__(
        self,
        launcher: Launcher,
        names: Iterable[str] = (),
        stall_checks: int = 3,
        idle_checks: int = 60,
    ):
        self.store = Store(launcher.spark, f"{launcher.settings.output}/watchdog")
        self._launcher = launcher
        self._names = job_names(names)
        self._stall_checks = stall_checks
        self._idle_checks = idle_checks

    def check(self) -> list[str]:
        """Record a health check for each job and return those for which a restart was requested."""
        now, checks, requests = datetime.now(UTC), [], {}
        with self.store.transaction() as txn:
            for name in self._names:
                health = self._next_mark(
                    name, JobHealthSnapshot(**txn.notes.get(name, {}))
                )
                watch_id, table = list(DEFAULT_JOBS).index(name), self._main_table(name)
                is_stalled = health.stuck_checks >= self._stall_checks
                needs_restart = is_stalled or health.idle_checks >= self._idle_checks
                offsets_text = "\n".join(
                    ":".join(map(str, entry))
                    for entry in flatten_offsets(health.newest)
                )
                checks.append(
                    (
                        watch_id,
                        name,
                        now.isoformat(),
                        offsets_text,
                        health.row_count,
                        health.check_no,
                    )
                    + (
                        table.name,
                        health.offered,
                        health.stuck_checks > 0,
                        needs_restart,
                    )
                )
                if needs_restart:
                    cause = "stall" if is_stalled else "idle"
                    requests[name] = (
                        cause,
                        watch_id,
                        now.isoformat(),
                        name,
                        int(now.timestamp()),
                    )
                    health = replace(health, stuck_checks=0, idle_checks=0)
                txn.notes[name] = asdict(health)
            for table, rows in (
                (HEALTH_CHECKS, checks),
                (RESTART_REQUESTS, requests.values()),
            ):
                if rows:
                    txn.add(
                        table, literal_dataframe(self.store.spark, rows, table.schema)
                    )
        if requests:
            self._launcher.request("restart", requests)
        if len(self.store.latest().folders[HEALTH_CHECKS.name]) >= BATCHES_PER_SETTLING:
            self.store.settle([HEALTH_CHECKS, RESTART_REQUESTS])
        return list(requests)

    def checks(self) -> DataFrame:
        """Return the check history. ``sink_max_id`` is the row count of the job's main table."""
        return self.store.read(HEALTH_CHECKS)

    def _main_table(self, name: str) -> Table:
        return self._launcher.jobs[name].main_tables[0]

    def _next_mark(self, name: str, previous: JobHealthSnapshot) -> JobHealthSnapshot:
        launcher = self._launcher
        options = self._launcher.settings.jobs[name]
        (feed,) = launcher.jobs[name].topics
        topics = options.watched_topics or options.topics
        subscription = Subscription(feed, topics, start_offsets=previous.newest)
        bounds = launcher.settings.source.bounds(launcher.spark, subscription)
        new_message_count = sum(partition.messages for partition in bounds)
        output = launcher.stores[name].snapshot()
        row_count = _count_rows(output, self._main_table(name), previous)
        is_idle = row_count == previous.row_count
        return JobHealthSnapshot(
            check_no=previous.check_no + 1,
            newest=furthest(previous.newest, collect_offsets(bounds, "end_offset")),
            offered=previous.offered + new_message_count,
            version=output.latest().version,
            row_count=row_count,
            stuck_checks=(
                previous.stuck_checks + 1 if is_idle and new_message_count else 0
            ),
            idle_checks=previous.idle_checks + 1 if is_idle else 0,
        )


def _count_rows(output: Store, table: Table, previous: JobHealthSnapshot) -> int:
    """Count rows, rescanning only the partitions written since the last check when possible."""
    commit = output.latest()
    if commit.version == previous.version:
        return previous.row_count
    if not commit.cleared < previous.version < commit.version:
        return output.read(table).count()
    changed_partitions = table.parts_of(output.scan(table, since=previous.version))
    try:
        count_before = (
            output.snapshot(previous.version).read(table, changed_partitions).count()
        )
    except AnalysisException:
        # That version's directories were superseded and deleted, so fall back to a full count.
        return output.read(table).count()
    return (
        previous.row_count
        + output.read(table, changed_partitions).count()
        - count_before
    )
