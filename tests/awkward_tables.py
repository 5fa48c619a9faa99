"""Small edge-case input tables covering ties, boundary values, nulls and duplicates.

All data is synthetic, including the deliberately malformed lines.
"""

import itertools
import json
import random

from tests.support import T0, make_connection, message, to_utc_datetime

INTERNAL_IPS = [
    "10.0.0.1",
    "10.0.0.2",
    "10.0.1.3",
    "010.0.001.4",
    "172.16.0.5",
    "192.168.0.6",
]
EXTERNAL_IPS = [
    "172.32.0.1",
    "198.51.100.7",
    "2001:db8::1",
    "10.0.0",
    "10.0.0.256",
    "10.0.0.1\n",
]
ADDRESSES = [*INTERNAL_IPS, *INTERNAL_IPS, *EXTERNAL_IPS, "", None]
BAD_LINES = [
    "",
    " \t\r",
    "{}",
    "{ }",
    "17",
    "null",
    '"ping"',
    '[{"Time":1}]',
    "{'Time':1}",
]
BAD_LINES += [
    '{"Time":1',
    '{"Time":1,}',
    '{"Time":1} x',
    '{"Time":1}{"Time":2}',
    "heartbeat",
]
WORDS = ["Alpha", "alpha", "béta", "Ωmega", "𝒜", "it's", 'a "b"', "trailing ", "", None]


def generate_edge_case_tables():
    rng = random.Random(11)
    traffic = [_random_traffic_record(rng) for _ in range(1_200)]
    injected = [
        *_generate_threshold_scans(),
        *_generate_beacons(),
        *_generate_connection_chain(),
    ]
    topics = ["xdr", "xdr", "xdrHttp", "xdrFile", "xdr-ssl"]
    alerts = {
        "ids-alert": [_random_ids_alert(rng, rng.choice(traffic)) for _ in range(300)],
        "vds-alert": [_random_vds_alert(rng) for _ in range(200)],
        "waf-alert": [_random_waf_alert(rng) for _ in range(300)],
        "other-alert": [_random_vds_alert(rng) for _ in range(5)],
    }
    return {
        "traffic_messages": _messages(rng, traffic, topics)
        + _messages(rng, injected, ["xdr"], 2),
        "alert_messages": [
            row
            for topic, records in alerts.items()
            for row in _messages(rng, records, [topic])
        ],
        "job_logs": _generate_job_logs(rng),
        "health_checks": _generate_health_checks(rng),
        "host_labels": _rows(
            rng,
            30,
            host=INTERNAL_IPS + EXTERNAL_IPS,
            host_label=["scanner", "benign", "Scanner", None],
            labelled_at=[to_utc_datetime(T0), to_utc_datetime(T0 + 1)],
        ),
        **_generate_database_tables(rng),
    }


def _rows(rng, count, **choices):
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _random_partial_object(rng, **choices):
    """Return a dict with randomly omitted keys, or occasionally an empty or non-dict value."""
    if rng.random() < 0.03:
        return rng.choice(["", None, 7, [], {}])
    return {
        key: rng.choice(values)
        for key, values in choices.items()
        if rng.random() < 0.95
    }


def _random_time(rng):
    seconds = (
        T0
        + rng.choice([0, 60, 300, 301, 600, 900, 1800, 3600, 3900])
        + rng.choice([0, 0, 1, 29, 30, 31, 59])
    )
    edge_cases = [
        seconds * 1000,
        seconds - 365 * 86_400,
        0,
        -61,
        "n/a",
        None,
        10**15 - 1,
    ]
    return rng.choice([seconds, seconds * 10**6 + 42] * 15 + edge_cases)


def _random_geo(rng):
    degrees = ["12.50", "-3", "1e3", "4.", ""]
    return _random_partial_object(
        rng, Country=[*WORDS[:3], ""], Province=WORDS[-3:], Lng=degrees, Lat=degrees
    )


def _random_traffic_record(rng):
    flags = [True, True, 1, False, 0, None]
    sizes = [0, 199, 200, 5_000, 900_000, "n/a"]
    certificate = {"CommonName": WORDS, "NotAfter": [T0, T0 + 300]}
    record = {
        "Vendor": rng.choice(["", "north", "south"]),
        "Class": rng.choice([0, 100, 101, None]),
        "Time": _random_time(rng),
        "Conn": _random_partial_object(
            rng,
            Proto=[6, 6, 17, 1],
            Sip=ADDRESSES,
            Dip=ADDRESSES,
            Sport=[40_000, 40_001],
            Dport=[22, 80, 6, "n/a"],
            SipInfo=[_random_geo(rng)],
            DipInfo=[_random_geo(rng)],
        ),
        "ConnSt": _random_partial_object(
            rng, FlowUp=sizes, FlowDown=sizes, PktUp=[0, 3], PktDown=[0, 4]
        ),
        "ConnTime": _random_partial_object(
            rng, Start=[_random_time(rng)], End=[_random_time(rng)]
        ),
        "ServSt": _random_partial_object(
            rng, FlowUp=sizes, FlowDown=sizes, PktUp=[4, 5, 5, 5]
        ),
        "Tcp": _random_partial_object(
            rng,
            Handshake12=flags,
            Handshake23=flags,
            SynAckDelay=range(9),
            RetranUp=[0, 2],
        ),
        "Http": _random_partial_object(
            rng,
            Host=WORDS,
            Url=WORDS,
            UserAgent=WORDS,
            StateCode=[399, 400, 499, 500, 600],
            ContentLen=sizes,
        ),
        "App": _random_partial_object(
            rng, File=WORDS, FileLocation=[_random_partial_object(rng, Signature=WORDS)]
        ),
        "Ssl": {
            "Server": _random_partial_object(
                rng,
                Verfy=flags,
                Cert=[
                    _random_partial_object(
                        rng,
                        **certificate,
                        FileLocation=[_random_partial_object(rng, Signature=WORDS)],
                    )
                ],
            )
        },
    }
    if rng.random() < 0.3:
        record["Dns"] = _random_partial_object(
            rng, Domain=WORDS, Ips=[EXTERNAL_IPS[:2], EXTERNAL_IPS[1:] * 2, [], None]
        )
    if rng.random() < 0.03:
        record["Extra"] = {
            "a.b": None,
            "": [1, {"x": "é"}],
            "deep": _make_nested_object(9),
            "none": {},
        }
    return record


def _make_nested_object(depth):
    return (
        {"level": depth + 0.5, "below": _make_nested_object(depth - 1)} if depth else {}
    )


def _generate_threshold_scans():
    cases = [(150, 22), (151, 22), (600, 80), (601, 80)]
    for index, (probe_count, port) in enumerate(cases):
        for probe in range(probe_count):
            target = f"10.9.{index}.{probe % 120 if index < 2 else 1}"
            yield make_connection(
                INTERNAL_IPS[index], target, port, T0 - 600 + probe % 31
            )
    for probe in range(160):
        yield make_connection(None, "10.9.9.9", 1_000 + probe, T0 - 900)
        yield make_connection(EXTERNAL_IPS[probe % 2], "10.9.9.8", 23, T0 - 900)
        yield make_connection(
            "198.51.100.9", f"10.9.8.{probe}", 23, T0 - 1180 + probe % 20
        )


def _generate_beacons():
    for port, intervals in enumerate(
        [[30] * 9, [30] * 8, [29] * 9, [90, 110] * 4 + [100, 111, 89]]
    ):
        for timestamp in itertools.accumulate(intervals, initial=T0):
            yield make_connection("10.7.0.1", "203.0.113.5", port, timestamp)


def _generate_connection_chain():
    hosts = [INTERNAL_IPS[0], *(f"10.8.0.{index}" for index in range(6)), "10.8.0.0"]
    established = {"Handshake12": True, "Handshake23": True}
    for hop, (source, target) in enumerate(itertools.pairwise(hosts)):
        yield make_connection(
            source, target, 445, T0 + [0, 0, 5, 9, 8, 20, 30][hop], Tcp=established
        )


def _random_ids_alert(rng, traffic_record):
    conn = traffic_record["Conn"] if isinstance(traffic_record["Conn"], dict) else {}
    return _random_partial_object(
        rng,
        Time=[_random_time(rng), traffic_record["Time"]],
        Src_ip=[conn.get("Sip")],
        Dest_ip=[conn.get("Dip")],
        Src_port=[conn.get("Sport")],
        Dest_port=[conn.get("Dport")],
        Proto=[conn.get("Proto")],
        Vendor_type=["DDos", "ddos", "CandC", " CandC", "Misc-Attack"],
        Details=WORDS,
        Engine=WORDS,
        Severity=[1, 5],
        Offline_Tag=["offline"],
        Src_ip_info=[_random_geo(rng)],
        Dest_ip_info=[_random_geo(rng)],
    )


def _random_connection_with_alert(rng, alert):
    tag = rng.choice(["", "", None, "offline", "rule", "Offline", "portscan"])
    task_id = rng.choice(["", "7", "07"])
    return _random_traffic_record(rng) | {
        "Offline_Tag": tag,
        "Task_Id": task_id,
        "Alert": alert,
    }


def _random_vds_alert(rng):
    virus_types = ["Worm", "worm", "worm ", "JOKE", "grayware"]
    return _random_connection_with_alert(
        rng, _random_partial_object(rng, Local_vtype=virus_types, Threatname=WORDS)
    )


def _random_waf_alert(rng):
    alert = _random_partial_object(
        rng,
        Attack=[
            "attack-dos",
            "attack-reputation-crawler",
            "attack-sqli",
            "ATTACK-SQLI",
        ],
        Tags=[["a", "b_c", "a"], ["A", "", None], [""], [], None],
        Hostname=WORDS,
        Uri=WORDS,
        Msg=WORDS,
        Severity=[1, 4],
        Rule=[_random_partial_object(rng, Id=[1, 2], File=WORDS)],
    )
    return _random_connection_with_alert(rng, alert)


def _messages(rng, records, topics, first_partition=0):
    rows, offset = [], 0
    for start in range(0, len(records), 4):
        batch = records[start : start + 4]
        lines = [json.dumps(record) + rng.choice(["", "\r"]) for record in batch]
        if rng.random() < 0.2:
            lines.insert(rng.randrange(len(lines) + 1), rng.choice(BAD_LINES))
        topic = rng.choice(topics)
        is_resent = rng.random() < 0.1 and not first_partition
        for payload in [lines, lines, []] if is_resent else [lines]:
            offset += rng.choice([1, 1, 1, 3, 5_000])
            arrival_time = T0 + rng.choice(
                [-60.5, -60, 59.9, 60, 179.9, 180, 600, 4_000]
            )
            topic_partition = {
                "topic": topic,
                "partition": first_partition + rng.randrange(2),
            }
            rows.append(
                message(offset, *payload, arrived=arrival_time, **topic_partition)
            )
    rng.shuffle(rows)
    return rows


def _generate_job_logs(rng):
    valid = ["2024-03-10 02:30:00", "2024-03-10 02:59:59", "2024-02-29 00:00:00"]
    invalid = [
        "2024-02-30 01:00:00",
        "2024-03-10 24:00:00",
        "2024-3-10 02:30:00",
        f"{valid[0]}\n",
    ]
    special_chars = 'a "b" \\ \r \N{LINE SEPARATOR} \N{ARABIC-INDIC DIGIT THREE}'
    return _rows(
        rng,
        400,
        job=["IDS", "Flow", "SCAN", " WAF", "a/b=é", "x" * 300, "", None],
        logged_at=valid * 3 + invalid + ["", None],
        log_level=[
            "ERROR",
            "error",
            "Critical",
            "warning",
            " error",
            "warn",
            "debug",
            None,
        ],
        func=["save", "", None],
        message=["row 12 of 345", "row 6 of 7\nmore 8", special_chars, "", "\n", None],
    )


def _generate_health_checks(rng):
    rows = []
    for watch_id, check_count in enumerate([420, 130, 3, 1]):
        sink_max_id, offset = rng.choice([None, 5]), 100
        for index in range(check_count):
            if rng.random() < (0.3 if index < 40 else 0.005):
                sink_max_id = rng.choice([None, 0, 4, 5, 6])
            offset += rng.choice([0, 7, 7, 7, -3])
            lines = [f"xdr:0:{offset}", f"xdr:00:{offset - 1}", "xdr:1:5"]
            lines += ["xdr:1", ":1:2", "x:1:2\r"]
            listing = "\n".join(rng.sample(lines, 5)) if rng.random() < 0.95 else None
            check = {
                "watch_id": watch_id,
                "job": rng.choice(["IDS", "IDS", "FLOW"]) if watch_id else "SCAN",
                "checked_at": to_utc_datetime(T0 + index * 20.25),
                "listing": listing,
                "sink_max_id": sink_max_id,
            }
            rows += [check] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_database_tables(rng):
    def assign_ids(id_column, rows):
        return [{id_column: 3 * index + 1, **row} for index, row in enumerate(rows)]

    editable_fields = {"alert_class": WORDS, "severity": [1, 5, None]}
    edits = _rows(
        rng,
        400,
        alert_id=[1] * 40 + list(range(1, 300, 3)),
        alert_time=[T0 + 1, None],
        edit_kind=["insert", "update", "update", "delete", "Delete"],
        target_table=["alert_waf", None],
        **editable_fields,
    )
    edits = assign_ids("edit_id", edits)
    edits += edits[:50]
    rng.shuffle(edits)
    alerts = _rows(
        rng,
        80,
        target_table=["alert_ids", "alert_vds_offline", "ALERT_IDS", "x; --"],
        alert_time=[0, T0],
        src_ip=ADDRESSES,
        dest_ip=ADDRESSES,
        dest_port=[80, None],
        detail=[*WORDS, "long " * 9_000],
        verdict=["confirmed", "false_alarm", "Confirmed", None],
        **editable_fields,
    )
    counters = _rows(
        rng,
        200,
        minute_start=[T0, T0 + 60, T0 - 86_400, 0],
        direction=["up", "down", "UP"],
        sip=[*INTERNAL_IPS[:2], "", None],
        proto=["tcp", "udp"],
        flow=[7, None],
        sessions=[1, None],
    )
    scans = _rows(
        rng,
        40,
        bucket_start=[T0, T0 - 600, T0 - 900],
        conntype=["allconn", "semiconn"],
        host=[*INTERNAL_IPS[:2], None],
        scantype=["source"],
        hits=[1, 200],
    )
    readers = [
        "idsids-alert0",
        "vdsvds-alert0",
        "wafwaf-alert1",
        "netflowxdr0",
        "portscanxdr1",
    ]
    offsets = [20_000, -1, 10**12, None, 0]
    stored_offsets = list(zip(readers, offsets, strict=True))
    stored_offsets += [("idsids-alert0", None), ("gone0", 3), ("gone1", -1)]
    return {
        "stored_alerts": assign_ids("alert_id", alerts),
        "alert_edits": edits,
        "stored_flow_counters": assign_ids("counter_id", counters),
        "stored_scan_alerts": assign_ids("scan_id", scans),
        "stored_offsets": [
            {"reader_name": name, "next_offset": offset}
            for name, offset in stored_offsets
        ],
        "stored_class_counts": _rows(
            rng,
            30,
            engine=["IDS", "WAF", "ids"],
            day_start=[T0 - 7_200, 0],
            alert_class=["ddos", "other"],
            alerts=[3, None],
        ),
    }
