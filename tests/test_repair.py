"""Tests for recovering records from quarantined lines. The malformed lines are synthetic."""

import json

from tests.support import make_connection, message, read_stored_rows, write_tables
from wireloom.domain.flows import flows
from wireloom.plans.quarantine import quarantine_repair

RECORD = make_connection(
    Http={"Host": "bücher.example", "Cookie": "a\tb"}, Dns={"Ips": ["x", "y"]}
)
OTHER_RECORD = make_connection(up=7)
VALID_JSON = json.dumps(RECORD)


def run_repair(spark, data_dir, *lines):
    return quarantine_repair(
        spark, write_tables(data_dir, traffic_messages=[message(0, *lines)])
    )


def test_repair_recovers_original_records_from_malformed_lines(spark, tmp_path):
    malformed_lines = [
        VALID_JSON.replace('"', "'") + "\r",
        VALID_JSON.replace("\\t", "\t"),
        json.dumps([RECORD, 17, {}, None, OTHER_RECORD]),
        json.dumps([OTHER_RECORD]).replace('"', "'"),
        json.dumps(json.dumps(RECORD).replace(",", ",\n")),
    ]
    result_df = run_repair(spark, tmp_path, *malformed_lines)
    payloads = {
        (row.line_no, row.item_no, row.fault): row.payload
        for row in result_df.collect()
    }
    assert {key: json.loads(payload) for key, payload in payloads.items()} == {
        (1, 1, "bad_json"): RECORD,
        (2, 1, "bad_json"): RECORD,
        (3, 1, "not_object"): RECORD,
        (3, 5, "not_object"): OTHER_RECORD,
        (4, 1, "bad_json"): OTHER_RECORD,
        (5, 1, "not_object"): RECORD,
    }
    assert flows(result_df.select("topic", "payload")).count() == 6


def test_repair_skips_unrecoverable_and_valid_lines(spark, tmp_path):
    unrecoverable = [
        VALID_JSON[:-1],
        VALID_JSON[:40],
        f"[{VALID_JSON}",
        f"{VALID_JSON} x",
        f"{VALID_JSON}]}}",
        "ping",
    ]
    assert (
        run_repair(
            spark, tmp_path, VALID_JSON, *unrecoverable, '"ping"', "[]", "{}", ""
        ).collect()
        == []
    )


def test_repair_matches_python_reference_on_sample_data(spark, sample_dir):
    expected = {}
    for feed in ("traffic", "alert"):
        for row in read_stored_rows(sample_dir, f"{feed}_messages"):
            for line_no, line in enumerate((row["payload"] or "").split("\n"), 1):
                position = (
                    feed,
                    row["topic"],
                    row["msg_partition"],
                    row["msg_offset"],
                    line_no,
                )
                if line.startswith("[{"):
                    items = enumerate(json.loads(line), 1)
                    expected |= {
                        (*position, item_no): record for item_no, record in items
                    }
    repaired_rows = (
        quarantine_repair(spark, sample_dir).where("fault = 'not_object'").collect()
    )
    assert expected
    assert {row[:6]: json.loads(row.payload) for row in repaired_rows} == expected
