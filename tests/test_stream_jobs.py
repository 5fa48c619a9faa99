"""Batch boundaries, input order, replays and restarts must not change a job's output."""

import threading
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    T0,
    assert_matches_sql,
    to_multiset,
    make_connection,
    append_rows,
    message,
    read_stored_rows,
)
from wireloom.domain.engines import IDS, VDS, WAF
from wireloom.domain.scans import ScanRules
from wireloom.sinks.store import Transaction
from wireloom.sources.feeds import FileSource, BatchLimit
from wireloom.sources.tables import read_table
from wireloom.streaming import hosts, matching, netflow, port_scan, runner
from wireloom.streaming.alert_jobs import (
    CUMULATIVE_CLASS_COUNTS,
    RECORD_TABLES,
    AlertJob,
    ClassCounterJob,
)
from wireloom.streaming.intake import INTAKE
from wireloom.streaming.runner import QUARANTINE, RunningJob, Start, get_next_offsets


def make_table_reader(table):
    return lambda job, store: store.read(table)


def make_raw_table_reader(table):
    """Return a reader for tables whose files must be up to date without merge-on-read."""
    return lambda job, store: store.scan(table).drop("class_bits")


JOBS = {
    "ids_alert_job": (
        AlertJob(IDS),
        lambda job, store: store.read(job.alert_tables[0]),
    ),
    "vds_alert_job": (AlertJob(VDS), AlertJob.linked_alerts),
    "waf_alert_job": (AlertJob(WAF), AlertJob.linked_alerts),
    "netflow_job": (netflow.NetflowJob(), netflow.NetflowJob.all_counters),
    "port_scan_job": (
        port_scan.PortScanJob(),
        port_scan.PortScanJob.alerts_with_evidence_counts,
    ),
    "class_counter_upsert": (
        ClassCounterJob(),
        make_table_reader(CUMULATIVE_CLASS_COUNTS),
    ),
    "stream_resend_filter": (
        netflow.MessageDeduplicationJob(),
        make_table_reader(netflow.PROTOCOL_MINUTES),
    ),
    "stream_closed_minutes": (
        netflow.ClosedMinutesJob(),
        netflow.ClosedMinutesJob.report,
    ),
    "stream_sliding_scan_alerts": (
        port_scan.SlidingScanJob(),
        make_table_reader(port_scan.SLIDING_WINDOW_ALERTS),
    ),
    "stream_alert_connection_match": (
        matching.AlertConnectionJob(),
        make_table_reader(matching.ALERT_CONNECTIONS),
    ),
    "stream_source_sessions": (
        hosts.SourceSessionJob(),
        make_raw_table_reader(hosts.SOURCE_SESSIONS),
    ),
    "stream_host_threat_state": (
        hosts.HostThreatJob(),
        make_raw_table_reader(hosts.HOST_THREATS),
    ),
}


@pytest.fixture
def source(tmp_path):
    return FileSource.of_tables(tmp_path)


def virus(offset, tag=""):
    record = make_connection(
        Offline_Tag=tag, Task_Id="7", Alert={"Local_vtype": "Worm"}
    )
    return message(offset, record, "not json", topic="vds-alert")


def sessions(store):
    return sum(row.sessions for row in store.read(netflow.PROTOCOL_MINUTES).collect())


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_incremental_runs_match_batch_result(
    spark, awkward_dir, tmp_path, store, monkeypatch, name
):
    monkeypatch.setattr(runner, "BATCHES_PER_SETTLING", 2)
    job, read_result = JOBS[name]
    if isinstance(job, ClassCounterJob):
        job.load(store, read_table(spark, awkward_dir, "stored_class_counts"))
    for run_index in range(3):
        for table in ("traffic_messages", "alert_messages"):
            append_rows(
                tmp_path, table, read_stored_rows(awkward_dir, table)[run_index::3]
            )
        RunningJob(job, FileSource.of_tables(tmp_path), store).wait()
    assert_matches_sql(read_result(job, store), name, awkward_dir)
    if isinstance(job, AlertJob):
        counters = store.scan(job.counter_table)
        assert_matches_sql(counters, f"{job.name}_daily_counts", awkward_dir)


def test_alert_job_stores_record_quarantined_line_and_offset(tmp_path, source, store):
    append_rows(tmp_path, "alert_messages", [virus(41, "rule")])
    RunningJob(AlertJob(VDS), source, store).wait()
    rows_by_table = {table.name: store.read(table).collect() for table in RECORD_TABLES}
    (record,) = rows_by_table.pop("xdr_offline_rule")
    assert not any(rows_by_table.values())
    assert (record.alert_id, record.alert_type, record.cst_fld) == (
        "vds-alert:0:41:1",
        "VDS",
        20,
    )
    assert not {"offline_tag", "task_id"} & set(record.asDict())
    assert store.read(QUARANTINE).collect() == [
        ("vds-alert", 0, 41, 2, "bad_json", "not json")
    ]
    assert get_next_offsets(store) == {"vds-alert": {"0": 42}}


def test_partially_written_batch_is_not_visible_to_readers(tmp_path, source, store):
    class FailingJob(AlertJob):
        def apply(self, records, txn):
            self.store_alerts(records, txn)
            self.store_records(records, txn)
            raise OSError("made-up outage")

    def get_output_counts():
        counter_total = sum(row.alerts for row in job.class_counts(store).collect())
        return (
            job.stored_alerts(store).count(),
            job.record_links(store).count(),
            counter_total,
        )

    job = AlertJob(VDS)
    append_rows(tmp_path, "alert_messages", [virus(1)])
    RunningJob(job, source, store).wait()
    append_rows(tmp_path, "alert_messages", [virus(2)])
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        RunningJob(FailingJob(VDS), source, store).wait()
    assert get_output_counts() == (1, 1, 1)
    RunningJob(job, source, store).wait()
    assert get_output_counts() == (2, 2, 2)


def test_batch_replay_is_idempotent(tmp_path, source, store):
    append_rows(tmp_path, "traffic_messages", [message(1, make_connection())])
    RunningJob(netflow.ProtocolMinutesJob(), source, store).wait()
    # Simulate a crash after the store commit but before Spark's checkpoint commit.
    commit_files = list(Path(store.folder.root).glob("_checkpoints/*/commits/*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    assert sessions(RunningJob(netflow.ProtocolMinutesJob(), source, store).wait()) == 1


def test_starts_from_checkpoint_saved_offsets_or_scratch(tmp_path, source, store):
    def run_job(start_mode):
        return sessions(
            RunningJob(
                netflow.ProtocolMinutesJob(), source, store, start=start_mode
            ).wait()
        )

    for offset, start_mode in enumerate(
        [Start.CHECKPOINT, Start.SAVED_OFFSETS, Start.CHECKPOINT], 1
    ):
        append_rows(tmp_path, "traffic_messages", [message(offset, make_connection())])
        assert run_job(start_mode) == offset
    assert run_job(Start.FRESH) == 3
    assert [row.messages for row in store.read(INTAKE).collect()] == [3]


def test_missing_checkpoint_falls_back_to_saved_offsets(tmp_path, source, store):
    append_rows(tmp_path, "traffic_messages", [message(1, make_connection())])
    RunningJob(netflow.ProtocolMinutesJob(), source, store).wait()
    with store.transaction() as txn:
        txn.notes["progress"] = txn.notes["progress"] | {
            "checkpoint": "_checkpoints/lost"
        }
    append_rows(tmp_path, "traffic_messages", [message(2, make_connection())])
    assert sessions(RunningJob(netflow.ProtocolMinutesJob(), source, store).wait()) == 2


def test_superseded_run_cannot_write(tmp_path, source, store):
    job = netflow.ProtocolMinutesJob()
    (tmp_path / "traffic_messages.parquet").mkdir()
    superseded_run = RunningJob(job, source, store, batch_seconds=0.1)
    RunningJob(job, source, store, start=Start.SAVED_OFFSETS).wait()
    append_rows(tmp_path, "traffic_messages", [message(1, make_connection())])
    with pytest.raises(StreamingQueryException, match="taken over"):
        superseded_run.wait()
    assert sessions(RunningJob(job, source, store).wait()) == 1


def test_hung_batch_is_cancelled_and_reprocessed(tmp_path, source, store):
    hang_started = threading.Event()

    class HangingJob(netflow.ProtocolMinutesJob):
        def apply(self, records, txn):
            super().apply(records, txn)
            hang_started.set()
            records.selectExpr(
                "java_method('java.lang.Thread', 'sleep', 600000L)"
            ).collect()

    append_rows(tmp_path, "traffic_messages", [message(1, make_connection())])
    hung_run = RunningJob(HangingJob(), source, store)
    assert hang_started.wait(60)
    hung_run.stop(grace_seconds=2)
    assert sessions(store) == 0
    assert sessions(RunningJob(netflow.ProtocolMinutesJob(), source, store).wait()) == 1


def test_scan_spanning_batches_keeps_alert_id_and_all_evidence(tmp_path, source, store):
    job = port_scan.PortScanJob(ScanRules(external_rate=0.1))
    alerts_per_batch = []
    for offset in range(3):
        probes = [make_connection(None, f"10.1.{offset}.{host}") for host in range(2)]
        append_rows(tmp_path, "traffic_messages", [message(offset, *probes)])
        RunningJob(job, source, store).wait()
        alerts_per_batch.append(
            [row[-3:] for row in job.alerts_with_evidence_counts(store).collect()]
        )
    alert_id = f"{T0}:allconn:source"
    assert alerts_per_batch == [[], [(alert_id, 4, 4)], [(alert_id, 6, 6)]]
    evidence = (
        store.read(port_scan.SCAN_EVIDENCE).select("alert_type", "conn_dip").collect()
    )
    assert to_multiset(evidence) == to_multiset(
        ("allconn", f"10.1.{a}.{b}") for a in range(3) for b in range(2)
    )


def test_null_time_probes_accumulate_across_batches_and_compactions(
    tmp_path, source, store, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_SETTLING", 1)
    probes = [
        message(n, make_connection(dip=f"10.1.0.{n}", time=None)) for n in range(200)
    ]
    append_rows(tmp_path, "traffic_messages", probes)
    job = port_scan.PortScanJob()
    RunningJob(job, source, store, cap=BatchLimit(100)).wait()
    assert job.alerts_with_evidence_counts(store).collect() == [
        (0, "allconn", "10.0.0.1", "source", "0:allconn:source:10.0.0.1", 200, 200)
    ]


def test_probe_is_buffered_only_while_one_of_its_groups_is_below_threshold(
    tmp_path, source, store
):
    targets = ["10.1.0.1", "10.1.0.1", "10.1.0.2"]
    append_rows(
        tmp_path,
        "traffic_messages",
        [message(0, *(make_connection(dip=dip) for dip in targets))],
    )
    RunningJob(
        port_scan.PortScanJob(ScanRules(external_rate=0.05)), source, store
    ).wait()
    assert [row.dip for row in store.read(port_scan.BUFFERED_PROBES).collect()] == [
        "10.1.0.2"
    ]
    assert store.read(port_scan.SCAN_EVIDENCE).count() == 5


@pytest.mark.parametrize(("broadcast_limit", "shuffles"), [("4k", False), ("1", True)])
def test_lines_are_shuffled_only_when_probe_groups_exceed_broadcast_threshold(
    spark, tmp_path, source, store, monkeypatch, capsys, broadcast_limit, shuffles
):
    original_add = Transaction.add

    def explain_and_add(txn, table, df):
        if table in (port_scan.BUFFERED_PROBES, port_scan.SCAN_EVIDENCE):
            df.explain()
        original_add(txn, table, df)

    monkeypatch.setattr(Transaction, "add", explain_and_add)
    job = port_scan.PortScanJob(ScanRules(external_rate=0.1))
    # Synthetic traffic: 200 half-open sources, and a scan that triggers an alert in batch two.
    flood = [
        make_connection(f"10.2.0.{n}", f"10.3.0.{n}", Tcp={"Handshake12": 1})
        for n in range(200)
    ]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    try:
        for offset in range(2):
            scan = [make_connection(dip=f"10.1.{offset}.{host}") for host in range(2)]
            append_rows(tmp_path, "traffic_messages", [message(offset, *flood, *scan)])
            RunningJob(job, source, store).wait()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

    alerts = job.alerts_with_evidence_counts(store)
    half_open = [("semiconn", f"10.2.0.{n}", 2, 2) for n in range(200)]
    actual = alerts.select("conntype", "host", "hits", "evidence_rows").collect()
    assert to_multiset(actual) == to_multiset(
        [("allconn", "10.0.0.1", 4, 4), *half_open]
    )
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") == 4
    assert ("Exchange" in plans.replace("BroadcastExchange", "")) == shuffles
