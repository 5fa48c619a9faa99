"""Tests for resuming from saved offsets, rate-limited backlog processing and idempotent writes."""

import pytest

from tests.support import (
    T0,
    assert_matches_sql,
    to_multiset,
    make_connection,
    append_rows,
    message,
    write_tables,
)
from wireloom.domain.engines import ENGINES, IDS
from wireloom.plans import upserts
from wireloom.plans.backfill import BACKFILLED_FLOWS, FILE_QUARANTINE, backfill
from wireloom.plans.quarantine import quarantine_lines, validate_lines
from wireloom.plans.watchdogs import (
    RESTART_REQUESTS,
    find_stalls,
    filter_by_jobs,
    request_restarts,
)
from wireloom.sinks.store import Store
from wireloom.sources.feeds import TRAFFIC, FileSource, BatchLimit, Subscription
from wireloom.sources.tables import SCHEMAS, literal_dataframe, read_table
from wireloom.streaming.alert_jobs import AlertJob
from wireloom.streaming.intake import INTAKE, READER_OFFSETS, SKIPPED_OFFSETS
from wireloom.streaming.launcher import Launcher
from wireloom.streaming.netflow import PROTOCOL_MINUTES, ProtocolMinutesJob
from wireloom.streaming.recovery import (
    process_backlog,
    build_offset_report,
    resume_alert_jobs,
)
from wireloom.streaming.runner import RunningJob
from wireloom.streaming.subscriptions import run_jobs_from_offsets


def get_batch_sizes(store):
    batches = store.read(INTAKE).groupBy("batch_id").sum("messages")
    return [size for _, size in sorted(batches.collect())]


def test_resuming_from_latest_offsets_writes_nothing(spark, awkward_dir, store, caplog):
    def resume(offsets):
        outputs = {engine.name: Store.scratch(spark, "alerts") for engine in ENGINES}
        source = FileSource.of_tables(awkward_dir)
        return resume_alert_jobs(source, offsets, outputs, store).collect()

    first_run = resume(read_table(spark, awkward_dir, "stored_offsets"))
    assert any(row.alerts for row in first_run)
    assert "wafwaf-alert1 cannot resume" in caplog.text
    saved_offsets = dict(store.read(READER_OFFSETS).collect())
    assert saved_offsets["gone0"] == 3
    for row in first_run:
        assert (
            saved_offsets[f"{row.topic[:3]}{row.topic}{row.msg_partition}"]
            == row.end_offset
        )
    second_run = resume(store.read(READER_OFFSETS))
    assert {(row.resumed, row.messages, row.alerts) for row in second_run} == {
        (True, 0, 0)
    }


def test_process_backlog_respects_batch_limit_and_resumes_after_stop(tmp_path, store):
    messages = [message(offset, make_connection()) for offset in range(7)]
    backlog = FileSource.of_tables(write_tables(tmp_path, traffic_messages=messages))
    job = ProtocolMinutesJob()
    assert get_batch_sizes(
        process_backlog(job, backlog, store, cap=3, stop_after=1)
    ) == [3]
    assert get_batch_sizes(process_backlog(job, backlog, store, cap=3)) == [3, 3, 1]
    assert get_batch_sizes(
        process_backlog(job, backlog, store, cap=100, fresh=True)
    ) == [7]
    assert store.read(PROTOCOL_MINUTES).collect() == [(T0, "tcp", 70, 140, 7)]


def make_ids_messages(partition, *offsets):
    return [
        message(offset, {"Time": T0}, topic="ids-alert", partition=partition)
        for offset in offsets
    ]


def test_per_partition_limit_counts_messages_and_saves_offsets_after_each_batch(
    tmp_path, store
):
    hot_partition_rows = [
        *make_ids_messages(0, 1, 50, 52),
        message(51, topic="ids-alert"),
    ]
    hot_partition_rows.append(
        message(90, {"Time": T0}, {"Time": T0}, topic="ids-alert")
    )
    other_rows = [
        row for partition in range(1, 6) for row in make_ids_messages(partition, 7, 8)
    ]
    source = FileSource.of_tables(
        write_tables(tmp_path, alert_messages=hot_partition_rows + other_rows)
    )
    job = AlertJob(IDS)
    for stop_after, expected_offset in ((1, 51), (None, 91)):
        RunningJob(
            job, source, store, cap=BatchLimit(2, True), stop_after=stop_after
        ).wait()
        saved_offsets = dict(store.read(READER_OFFSETS).collect())
        assert saved_offsets == {
            f"idsids-alert{n}": 9 if n else expected_offset for n in range(6)
        }
    assert get_batch_sizes(store) == [12, 2, 1]
    offset_report = build_offset_report(job, store).where("msg_partition = 0").collect()
    expected = [(1, 1, 2, 2, 51), (2, 51, 2, 1, 53), (3, 90, 1, 2, 91)]
    assert sorted(row[2:] for row in offset_report) == expected


def test_jobs_handle_valid_expired_too_high_and_missing_offsets(spark, tmp_path):
    alerts = [
        row
        for partition in range(4)
        for row in make_ids_messages(partition, 10, 11, 12)
    ]
    traffic = [message(offset, make_connection()) for offset in range(3)]
    data_dir = write_tables(tmp_path, alert_messages=alerts, traffic_messages=traffic)
    saved_offsets = [
        ("idsids-alert0", 11),
        ("idsids-alert1", 9),
        ("idsids-alert2", 14),
        ("netflowxdr0", 2),
    ]
    launcher = Launcher.over_tables(spark, data_dir)
    run_jobs_from_offsets(
        launcher, literal_dataframe(spark, saved_offsets, SCHEMAS["stored_offsets"])
    )
    stored_df = launcher.read("alert_ids").select("msg_partition", "msg_offset")
    assert sorted(stored_df.collect()) == [(0, 11), (0, 12)]
    assert launcher.read("netflowp").collect() == [(T0, "tcp", 30)]
    skipped_df = launcher.read("skipped_offsets")
    ranges_df = skipped_df.select(
        "reader", "msg_partition", "saved_offset", "start_offset"
    )
    assert sorted(ranges_df.collect()) == [
        ("ids", 1, 9, 13),
        ("ids", 2, 14, 13),
        ("ids", 3, None, 13),
        ("portscan", 0, None, 3),
    ]
    assert {row.next_offset for row in launcher.read("reader_offsets").collect()} == {
        3,
        13,
    }


@pytest.mark.parametrize(
    ("fallback", "read"), [("newest", [0, 9]), ("oldest", [0, 7, 8, 9])]
)
def test_records_offsets_that_expire_during_downtime(tmp_path, store, fallback, read):
    job = AlertJob(IDS)
    for subdir, offsets in (("before", [0]), ("after", [7, 8]), ("after", [9])):
        append_rows(tmp_path / subdir, "alert_messages", make_ids_messages(0, *offsets))
        source = FileSource.of_tables(tmp_path / subdir)
        RunningJob(job, source, store, fall_back_to=fallback).wait()
    assert sorted(row.msg_offset for row in job.stored_alerts(store).collect()) == read
    skipped_df = store.read(SKIPPED_OFFSETS).select("saved_offset", "start_offset")
    assert skipped_df.collect() == [(1, read[1])]


def test_start_offsets_are_pushed_down_to_parquet_scan(spark, awkward_dir, capsys):
    subscription = Subscription(TRAFFIC, start_offsets={"xdr": {"0": 5, "1": 9}})
    FileSource.of_tables(awkward_dir).retained(spark, subscription).explain("formatted")
    assert "GreaterThanOrEqual(msg_offset,9)" in capsys.readouterr().out


def test_flow_counter_upsert_is_idempotent(spark, awkward_dir, store):
    messages = read_table(spark, awkward_dir, "traffic_messages")
    assert upserts.upsert_flow_counters(store, messages, "monday")
    before = to_multiset(store.read(upserts.FLOW_COUNTERS).collect())
    assert not upserts.upsert_flow_counters(store, messages, "monday")
    assert to_multiset(store.read(upserts.FLOW_COUNTERS).collect()) == before


def test_scan_ids_are_stable_and_link_to_evidence(spark, awkward_dir, store):
    def read_scans_by_id():
        return {
            row.scan_id: row for row in store.read(upserts.NUMBERED_SCANS).collect()
        }

    messages = read_table(spark, awkward_dir, "traffic_messages")
    upserts.load_scan_alerts(
        store, read_table(spark, awkward_dir, "stored_scan_alerts")
    )
    for delivery_id in ("monday", "monday"):
        upserts.upsert_scan_alerts(store, messages, delivery_id)
    assert_matches_sql(
        store.read(upserts.NUMBERED_SCANS), "scan_alert_upsert", awkward_dir
    )
    initial_scans = read_scans_by_id()
    upserts.upsert_scan_alerts(store, messages, "tuesday")
    doubled_counts = {scan_id: 2 * row.added for scan_id, row in initial_scans.items()}
    assert {
        scan_id: row.added for scan_id, row in read_scans_by_id().items()
    } == doubled_counts
    evidence_counts = dict(
        store.read(upserts.EVIDENCE_POSITIONS).groupBy("scan_id").count().collect()
    )
    assert evidence_counts == {
        scan_id: added for scan_id, added in doubled_counts.items() if added
    }


def test_backfill_rerun_overwrites_only_requested_hour(tmp_path, store):
    def write_archive(hour, text):
        path = (
            tmp_path / "archive" / "topic=xdr" / f"arrival_hour={hour}" / "lines.json"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())

    def read_backfilled_flows():
        return sorted(
            store.read(BACKFILLED_FLOWS).select("arrival_hour", "flow_up").collect()
        )

    write_archive(T0, '{"ConnSt":{"FlowUp":1}}\r\ncut\rline\n{"ConnTime":{"End":0}}\n')
    write_archive(T0 + 3600, '{"ConnSt":{"FlowUp":2}}\n' * 2)
    backfill(store, str(tmp_path / "archive"), T0, T0 + 3600)
    assert read_backfilled_flows() == [(T0, 1), (T0 + 3600, 2), (T0 + 3600, 2)]
    (rejected,) = store.read(FILE_QUARANTINE).collect()
    assert rejected.line == "cut\rline"
    assert rejected.file_name.endswith(f"arrival_hour={T0}/lines.json")

    write_archive(T0, '{"ConnSt":{"FlowUp":5}}\n')
    write_archive(T0 + 3600, "")
    backfill(store, str(tmp_path / "archive"), T0, T0)
    assert read_backfilled_flows() == [(T0, 5), (T0 + 3600, 2), (T0 + 3600, 2)]
    assert store.read(FILE_QUARANTINE).count() == 0


def test_quarantine_partitions_by_reason_and_reports_counts(
    spark, awkward_dir, tmp_path
):
    feeds = [
        read_table(spark, awkward_dir, f"{feed}_messages")
        for feed in ("traffic", "alert")
    ]
    quarantine_lines(validate_lines(*feeds), str(tmp_path))
    reasons = (
        "bad_json blank empty_object no_alert no_payload no_time not_object".split()
    )
    assert sorted(path.name for path in tmp_path.glob("lines/reason=*")) == [
        f"reason={reason}" for reason in reasons
    ]
    line_counts_df = spark.read.parquet(f"{tmp_path}/line_counts")
    assert_matches_sql(line_counts_df, "topic_line_counts", awkward_dir)


def test_each_stall_gets_one_restart_request(spark, awkward_dir, store):
    stalls = find_stalls(
        filter_by_jobs(read_table(spark, awkward_dir, "health_checks"), ["scan"])
    )
    assert request_restarts(stalls, "stall", store).count() == stalls.count() > 0
    assert request_restarts(stalls, "stall", store).count() == 0
    assert (
        store.read(RESTART_REQUESTS).select("job").collect()
        == [("SCAN",)] * stalls.count()
    )
