"""Tests against hand-computed results, covering both sides of each boundary."""

from tests.support import (
    T0,
    to_multiset,
    make_connection,
    message,
    to_utc_datetime,
    write_tables,
)
from wireloom.plans.concurrency import service_peak_connections
from wireloom.plans.hunting import beacon_pairs, dns_resolved_connections
from wireloom.plans.offsets import offset_start_plan, reader_lag
from wireloom.plans.watchdogs import idle_watchdog, stall_watchdog
from wireloom.streaming.alert_jobs import waf_alert_job
from wireloom.streaming.hosts import stream_source_sessions
from wireloom.streaming.netflow import netflow_job

EXTERNAL_IP = "203.0.113.9"


def checks(watch_id, *observations):
    """Build one health check row per minute from (offset listing, max sink ID) pairs."""
    return [
        {
            "watch_id": watch_id,
            "job": "IDS",
            "checked_at": to_utc_datetime(T0 + 60 * minute),
            "listing": listing,
            "sink_max_id": sink_max_id,
        }
        for minute, (listing, sink_max_id) in enumerate(observations)
    ]


def offsets(**saved_offsets):
    return [
        {"reader_name": name, "next_offset": offset}
        for name, offset in saved_offsets.items()
    ]


def test_stall_requires_three_checks_with_offset_changes_and_no_sink_progress(
    spark, tmp_path
):
    rows = [
        # The first observed offset does not count as a change, but a decrease does.
        *checks(1, *((f"t:0:{offset}", 7) for offset in (1, 2, 1, 3, 4)), ("t:0:5", 8)),
        *checks(2, ("t:0:1", 7), ("t:0:2", 7), ("t:0:3", 7), ("t:0:4", 6)),
        *checks(3, ("t:0:1", 7), ("t:0:2", 7), (None, 7), ("t:0:3", 7), ("t:0:4", 7)),
        # An empty sink table immediately counts as making no progress.
        *checks(4, ("t:0:1", 7), ("t:0:2", None), ("t:0:2\nt:0:3", 0), ("t:0:4", None))
        * 2,
    ]
    result_df = stall_watchdog(spark, write_tables(tmp_path, health_checks=rows))
    assert sorted(result_df.collect()) == [
        (1, 1, "IDS", T0 + 60, T0 + 180, T0 + 240, 4, 7),
        (4, 1, "IDS", T0 + 60, T0 + 180, T0 + 180, 3, 0),
    ]


def test_idle_watchdog_alerts_every_sixty_idle_checks(spark, tmp_path):
    rows = [
        *checks(1, *[(None, 5)] * 60),
        *checks(2, *[(None, 5)] * 121),
        *checks(3, *[(None, None)] * 60),
        *checks(4, *[(None, 5)] * 40, *[(None, 4)] * 40),
    ]
    result_df = idle_watchdog(spark, write_tables(tmp_path, health_checks=rows))
    assert sorted(result_df.collect()) == [
        (2, 1, "IDS", T0 + 3_600, T0 + 60, 60, 5),
        (2, 2, "IDS", T0 + 7_200, T0 + 60, 120, 5),
        (3, 1, "IDS", T0 + 3_540, T0, 60, 0),
    ]


def test_saved_offsets_are_clamped_inserted_or_kept(spark, tmp_path):
    saved_offsets = offsets(
        netflowxdr0=10, portscanxdr0=11, netflowxdr1=3, gone0=0, never0=None
    )
    data_dir = write_tables(
        tmp_path,
        traffic_messages=[message(9), message(20, partition=1)],
        stored_offsets=saved_offsets + offsets(netflowxdr1=2),
    )
    assert sorted(offset_start_plan(spark, data_dir).collect()) == [
        ("gone0", 0, -1, "clamp", -1),
        ("netflowxdr0", 10, 10, "keep", 10),
        ("netflowxdr1", 3, 21, "keep", 3),
        ("never0", -1, -1, "insert", 0),
        ("portscanxdr0", 11, 10, "clamp", 10),
        ("portscanxdr1", -1, 21, "insert", 21),
    ]


def test_lag_counts_messages_and_not_offsets(spark, tmp_path):
    messages = [
        message(offset, partition=partition, arrived=T0 + offset)
        for partition in (0, 1)
        for offset in (5, 20, 50)
    ]
    saved_offsets = offsets(netflowxdr0=20, portscanxdr0=51, netflowxdr1=4)
    data_dir = write_tables(
        tmp_path, traffic_messages=messages, stored_offsets=saved_offsets
    )
    assert sorted(reader_lag(spark, data_dir).collect()) == [
        ("netflowxdr0", 20, 51, 2, 30, False),
        ("netflowxdr1", 4, 51, 3, 45, True),
        ("portscanxdr0", 51, 51, 0, 0, False),
        ("portscanxdr1", None, 51, 3, 45, False),
    ]


def test_beacon_requires_10_contacts_30s_interval_and_80_percent_regularity(
    spark, tmp_path
):
    gaps_by_port = {
        1: [30] * 9,
        2: [30] * 8 + [0],
        3: [29] * 9,
        4: [100] * 6 + [90, 110, 111, 500],
        5: [100] * 6 + [89, 110, 111, 500],
        6: [100] * 5 + [104] * 5,
    }
    records = [
        make_connection(dip=EXTERNAL_IP, dport=port, time=T0 + sum(gaps[:i]))
        for port, gaps in gaps_by_port.items()
        for i in range(len(gaps) + 1)
    ]
    result_df = beacon_pairs(
        spark, write_tables(tmp_path, traffic_messages=[message(0, *records)])
    )
    assert sorted(row[2:] for row in result_df.collect()) == [
        (1, 10, 30, 9, T0, T0 + 270),
        (4, 11, 100, 8, T0, T0 + 1_411),
        (6, 11, 100, 10, T0, T0 + 1_020),
    ]


def test_connection_joins_latest_dns_answer_for_same_source_within_five_minutes(
    spark, tmp_path
):
    def make_dns_answer(domain, time, sip="10.0.0.1"):
        return make_connection(
            sip, time=time, Dns={"Domain": domain, "Ips": ["192.0.2.1", EXTERNAL_IP]}
        )

    connections = [
        make_connection(dip=EXTERNAL_IP, time=T0 + delta)
        for delta in (-1, 0, 9, 310, 311)
    ]
    answers = [
        make_dns_answer("Old.example", T0),
        make_dns_answer("B.example", T0 + 10),
        make_dns_answer("a.example", T0 + 10),
        make_dns_answer("elsewhere.example", T0 + 300, sip="10.0.0.9"),
    ]
    data_dir = write_tables(
        tmp_path, traffic_messages=[message(0, *connections, *answers)]
    )
    result_df = dns_resolved_connections(spark, data_dir).orderBy("line_no")
    assert result_df.select("domain", "answer_age").collect() == [
        (None, None),
        ("old.example", 0),
        ("old.example", 9),
        ("a.example", 300),
        (None, None),
    ]


def test_waf_alerts_are_classified_and_routed_by_exact_tag(spark, tmp_path):
    alert = {
        "Attack": "attack-reputation-crawler",
        "Tags": ["a", "b", "a"],
        "Rule": {"Id": 942},
    }
    lines = [
        make_connection(time=T0 * 10**6 + 999_999, Alert=alert, Task_Id="7"),
        {"Alert": {"Attack": "attack-dos"}, "Offline_Tag": "offline", "Task_Id": "7"},
        {"Alert": {"Attack": "Attack-XSS", "Tags": []}, "Offline_Tag": "rule"},
        {"Alert": {}, "Offline_Tag": "Offline"},
        {"Alert": {"Attack": "attack-injection-php"}, "Offline_Tag": "portscan"},
        {"Alert": "no object"},
    ]
    data_dir = write_tables(
        tmp_path, alert_messages=[message(0, *lines, topic="waf-alert")]
    )
    columns = (
        "alert_table record_table alert_time task_id attack tags rule_id proto".split()
    )
    assert waf_alert_job(spark, data_dir).orderBy("line_no").select(
        columns
    ).collect() == [
        ("alert_waf", "xdr", T0, None, "scaning", "a_b_a", 942, "tcp"),
        ("alert_waf_offline", "xdr_offline", 0, "7", "ddos", "", None, "udp"),
        (
            "alert_waf_offline_rule",
            "xdr_offline_rule",
            0,
            "0",
            "other",
            "",
            None,
            "udp",
        ),
        ("alert_waf", "xdr", 0, None, "other", "", None, "udp"),
        ("alert_waf", "portscan_xdr", 0, None, "injection_php", "", None, "udp"),
    ]


def test_netflow_job_computes_all_seven_counters(spark, tmp_path):
    host = "10.0.0.1"
    lines = [
        make_connection(time=T0, up=1, down=2),
        make_connection(time=T0 + 59, up=10, down=None),
        {"ConnSt": {"FlowUp": 100, "FlowDown": 200}},
        make_connection(time=0),
    ]
    messages = [message(0, *lines), message(0, make_connection(), topic="xdr-ssl")]
    result_df = netflow_job(spark, write_tables(tmp_path, traffic_messages=messages))
    assert to_multiset(result_df.collect()) == to_multiset(
        (table, minute, *rest)
        for minute, sip, proto, up, down, total, sessions in (
            (T0, host, "tcp", 11, 2, 13, 2),
            (0, None, "udp", 100, 200, 300, 1),
        )
        for table, *rest in (
            ("netflowd", "up", None, None, up, None),
            ("netflowd", "down", None, None, down, None),
            ("netflowp", None, None, proto, total, None),
            ("netflowdp", "up", None, proto, up, None),
            ("netflowdp", "down", None, proto, down, None),
            ("netflowip", None, sip, None, total, None),
            ("netflowipd", "up", sip, None, up, None),
            ("netflowipd", "down", sip, None, down, None),
            ("netflowipp", None, sip, proto, total, None),
            ("netflow", "up", sip, proto, up, sessions),
            ("netflow", "down", sip, proto, down, sessions),
        )
    )


def test_connection_intervals_are_inclusive_and_earliest_peak_is_reported(
    spark, tmp_path
):
    intervals = [
        ("a", 10, 20),
        ("b", 20, 25),
        ("a", 26, 30),
        (None, 40, 40),
        (None, 40, 41),
    ]
    intervals += [("c", 15, 14), ("c", 15, 0), ("c", None, 20)]
    lines = [
        make_connection(sip, ConnTime={"Start": start, "End": end})
        for sip, start, end in intervals
    ]
    lines.append(make_connection(None, dport=80, ConnTime={"Start": 1, "End": 10**14}))
    data_dir = write_tables(tmp_path, traffic_messages=[message(0, *lines)])
    assert sorted(service_peak_connections(spark, data_dir).collect()) == [
        ("10.0.0.2", 22, "tcp", 5, 2, 20, 2, 23),
        ("10.0.0.2", 80, "tcp", 1, 1, 1, 0, 10**14),
    ]


def test_five_minute_session_gap_applies_across_block_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wireloom.operators.sessions.CELLS_PER_BLOCK", 2)
    lines = [
        make_connection(time=time)
        for time in (-400, -101, 198, 497, 796, 1_096, 10**12)
    ]
    data_dir = write_tables(tmp_path, traffic_messages=[message(0, *lines)])
    result_df = stream_source_sessions(spark, data_dir)
    assert sorted(row[1:4] for row in result_df.collect()) == [
        (-400, 796, 5),
        (1_096, 1_096, 1),
        (10**12, 10**12, 1),
    ]
