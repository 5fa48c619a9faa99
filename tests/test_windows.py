"""Tests that windows are emitted on close and late records as corrections, with no data loss."""

import pytest

from tests.support import T0, make_connection, append_rows, message
from wireloom.domain.scans import ScanRules
from wireloom.sources import tables
from wireloom.sources.feeds import FileSource
from wireloom.streaming.runner import RunningJob
from wireloom.streaming.windows import FlowWindowJob, ScanWindowJob

JOBS = {
    "stream_watermarked_flows": FlowWindowJob(),
    "stream_watermarked_scans": ScanWindowJob(),
}
# Each batch's arrival time and the event times of its records.
BATCHES = [
    (T0, [T0 + 30, T0 + 86_400]),
    (T0 + 40, [T0 + 1]),
    (T0 + 600, [T0 + 600]),
    (T0 + 601, [T0, None]),
]


def collect_emitted_windows(job, data_dir, store):
    """Return the (window, count) pairs emitted by each batch and by the final flush."""
    emitted_per_batch = []
    for offset, (arrival_time, event_times) in enumerate([*BATCHES, (None, [])]):
        version_before = store.latest().version
        if event_times:
            records = [
                make_connection(dip=f"10.1.0.{offset}", time=time)
                for time in event_times
            ]
            append_rows(
                data_dir,
                "traffic_messages",
                [message(offset, *records, arrived=arrival_time)],
            )
            RunningJob(job, FileSource.of_tables(data_dir), store).wait()
        else:
            job.flush(store)
        new_rows = store.scan(job.emitted, since=version_before).collect()
        emitted_per_batch.append(sorted((row[0], row[-1]) for row in new_rows))
    return emitted_per_batch


def test_future_event_time_closes_no_windows_and_late_flows_emit_corrections(
    tmp_path, store
):
    assert collect_emitted_windows(FlowWindowJob(), tmp_path, store) == [
        [],
        [],
        [(T0, 2)],
        [(0, 1), (T0, 1)],
        [(T0 + 600, 1), (T0 + 86_400, 1)],
    ]


def test_late_probe_can_trigger_alert_for_window_closed_below_threshold(
    tmp_path, store
):
    job = ScanWindowJob(ScanRules(external_rate=2.5 / 30))
    assert collect_emitted_windows(job, tmp_path, store) == [[], [], [], [(T0, 3)], []]
