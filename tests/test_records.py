"""Test parsing and flattening against a pure-Python reference. Malformed lines are synthetic."""

import json
import random
from collections import Counter
from decimal import Decimal

import pytest

from tests.support import (
    to_multiset,
    make_connection,
    read_stored_records,
    parse_strict_json,
)
from wireloom.domain.flat_records import flatten, flatten_by_section
from wireloom.operators.json_leaves import explode_json_leaves
from wireloom.plans.records import (
    alert_linked_records,
    flat_records,
    record_path_census,
    sectioned_records,
)
from wireloom.sources.fields import FLAT_FIELDS, FieldKind, connection_fields
from wireloom.sources.records import (
    connections,
    parse_lines,
    split_lines,
    parse_variant_records,
)
from wireloom.sources.tables import literal_dataframe


def make_payload_df(spark, *payloads):
    rows = [("xdr", 0, offset, payload) for offset, payload in enumerate(payloads)]
    schema = "topic string, msg_partition int, msg_offset bigint, payload string"
    return literal_dataframe(spark, rows, schema)


def expected_reason(line):
    if not line.strip(" \t\r"):
        return "blank"
    try:
        value = parse_strict_json(line)
    except ValueError:
        return "bad_json"
    if not isinstance(value, dict):
        return "not_object"
    return None if value else "empty_object"


def expected_value(record, field):
    value = record
    for key in field.keys:
        value = value.get(key) if isinstance(value, dict) else None
    int_value = value if type(value) is int else None
    match field.kind:
        case FieldKind.TEXT:
            return value or None
        case FieldKind.FLAG:
            return None if value is None else int(value)
        case FieldKind.TEXT_LIST:
            return None if value is None else "__".join(value)
        case FieldKind.PROTOCOL:
            return "tcp" if value == 6 else "udp"
        case FieldKind.TIME if int_value is not None and len(str(int_value)) >= 16:
            return int(str(int_value)[:-6])
        case FieldKind.TIME if field.path == "Time":
            return int_value or 0
    return int_value


def leaves(node, path=()):
    if not isinstance(node, dict):
        kinds = {str: "text", bool: "flag", list: "list", type(None): "null"}
        yield "___".join(path), kinds.get(type(node), "number"), node
        return
    for key, child in node.items():
        yield from leaves(child, (*path, key))


def generate_mutated_lines(count):
    rng = random.Random(5)
    records = [
        make_connection(),
        make_connection(Conn="", ConnSt={"FlowUp": "n/a", "FlowDown": 3}, X=[{}]),
    ]
    for _ in range(count):
        chars = list(json.dumps(rng.choice(records)))
        for _ in range(rng.randint(1, 2)):
            index = rng.choice([rng.randrange(len(chars)), len(chars), 0])
            chars[index : index + rng.randint(0, 2)] = rng.choice(
                [*"{}[],:\"\\'\t 0", ""]
            )
        yield "".join(chars)


def test_parser_matches_strict_json_reference(spark):
    lines = [
        *generate_mutated_lines(4_000),
        '{"a":NaN}',
        '{"a":1}]}',
        '{"a":1},{"b":2}',
    ]
    lines += ["\N{ZERO WIDTH NO-BREAK SPACE}{}", "{ }", "1", ""]
    fields = connection_fields("dport", flow_down="ConnSt.FlowDown")
    messages_df = make_payload_df(spark, *lines)
    parsed_rows = parse_lines(split_lines(messages_df), fields).collect()
    expected = {line: expected_reason(line) for line in lines}
    assert {row.line: row.reason for row in parsed_rows} == expected
    valid_rows = [row for row in parsed_rows if row.reason is None]
    assert len(valid_rows) > 500
    for row in valid_rows:
        for name, field in fields.items():
            assert row[name] == expected_value(json.loads(row.line), field), row.line
    variant_rows = parse_variant_records(messages_df).select("msg_offset").collect()
    assert sorted(row.msg_offset for row in variant_rows) == sorted(
        row.msg_offset for row in valid_rows
    )


@pytest.mark.parametrize("forged", ["true", "0", "null", '""'])
def test_rejects_injected_end_of_line_marker(spark, forged):
    messages_df = make_payload_df(
        spark, f'{{"Time":1}},{{"wireloom_end_of_line":{forged}}}]}} junk'
    )
    (row,) = parse_lines(split_lines(messages_df), connection_fields("time")).collect()
    assert row.reason == "bad_json"
    assert parse_variant_records(messages_df).collect() == []


def test_parsers_accept_duplicate_keys_and_preserve_other_fields(spark):
    messages_df = make_payload_df(spark, '{"x":1,"x":2,"Time":5,"Dns":""}')
    for fields in (
        connection_fields("time"),
        connection_fields("time", domain="Dns.Domain"),
    ):
        row = parse_lines(split_lines(messages_df), fields).first()
        assert (row.reason, row.time) == (None, 5)
    leaves_df = explode_json_leaves(
        parse_variant_records(messages_df), "record"
    ).select("path", "leaf_value")
    assert sorted(leaves_df.collect()) == [("Dns", ""), ("Time", "5"), ("x", "2")]


def test_preserves_line_numbers_and_reports_null_payload(spark):
    parsed_df = parse_lines(
        split_lines(make_payload_df(spark, '\n{"a":1}\r\n', None)), {}
    )
    assert to_multiset(
        parsed_df.select("msg_offset", "line_no", "reason").collect()
    ) == to_multiset(
        [(0, 1, "blank"), (0, 2, None), (0, 3, "blank"), (1, 0, "no_payload")]
    )


def test_required_field_matches_unicode_escaped_key(spark):
    escaped_line = r'{"Http":{"\u0048ost":"a"}}'
    messages_df = make_payload_df(
        spark, escaped_line, '{"Http":{"Host":""}}', '{"Time":1}'
    )
    result_df = connections(messages_df, required=["host"], host="Http.Host")
    assert [row.host for row in result_df.collect()] == ["a"]


def test_numeric_filter_handles_whitespace_and_escaped_keys(spark):
    matching = ['{"Conn":{"Dport":22}}', '{"Conn":{"Dport"\t:\r 445 }}']
    matching.append(r'{"Conn":{"D\u0070ort":22}}')
    non_matching = [
        '{"Conn":{"Dport":2222}}',
        '{"Conn":{"Dport":80},"Other":{"Dport":22}}',
        '{"Id":22}',
    ]
    result_df = connections(
        make_payload_df(spark, *matching, *non_matching),
        "dport",
        among={"dport": [22, 445]},
    )
    assert sorted(row.line for row in result_df.collect()) == sorted(matching)


def test_flat_schema_has_227_distinct_fields():
    assert (
        len(FLAT_FIELDS) == len({field.path for field in FLAT_FIELDS.values()}) == 227
    )


def test_flattens_nested_sections_into_separate_columns(spark):
    record = {
        "Ftp": {"State": 1, "UserCount": 2, "CurrentDir": "/pub", "TransTm": 9},
        "Mail": {"MsgType": 3, "UserName": "ann", "AcsType": 8},
        "Dns": {"Ips": ["a", "b", "a"], "ReqCount": 4, "IpInfo": {"UTC": "UTC+1"}},
        "App": {"File": "x.exe", "FileLocation": {"File": "/captures/1"}},
        "Ssl": {
            "Server": {
                "Verfy": False,
                "Cert": {"FileLocation": {"Signature": "server"}},
            },
            "Client": {"Verfy": 1, "Cert": {"FileLocation": {"Signature": "client"}}},
        },
    }
    lines_df = literal_dataframe(spark, [(json.dumps(record),)], "line string")
    flat_record = flatten(lines_df).first().asDict()
    assert {
        name: value for name, value in flat_record.items() if value is not None
    } == {
        **{
            "time": 0,
            "conn_proto": "udp",
            "app_file": "x.exe",
            "app_flocfile": "/captures/1",
        },
        **{
            "ftp_state": 1,
            "ftp_usrcount": 2,
            "ftp_currentdir": "/pub",
            "ftp_transtm": 9,
        },
        **{"mail_msgtype": 3, "mail_usrname": "ann", "mail_acstype": 8},
        **{"dns_ips": "a__b__a", "dns_rspcount": 4, "dns_utc": "UTC+1"},
        **{
            "serv_vfy": 0,
            "sc_floc_sgnt": "server",
            "cli_vfy": 1,
            "cc_floc_sgnt": "client",
        },
    }
    sectioned_row = flatten_by_section(lines_df).first()
    assert sectioned_row.App_File == "/captures/1"
    assert (sectioned_row.Http_Host, sectioned_row.Tcp_Handshake12) == ("", 0)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_flat_records_match_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (*position, *(expected_value(record, field) for field in FLAT_FIELDS.values()))
        for position, record in read_stored_records(data_dir)
    ]
    assert to_multiset(flat_records(spark, data_dir).collect()) == to_multiset(expected)


def test_alert_linked_records_match_python_reference(spark, awkward_dir):
    table_by_tag = {
        "offline": "xdr_offline",
        "rule": "xdr_offline_rule",
        "portscan": "portscan_xdr",
    }
    output_fields = [
        field
        for field in FLAT_FIELDS.values()
        if field.path not in ("Offline_Tag", "Task_Id")
    ]
    expected = []
    for position, record in read_stored_records(awkward_dir, "alert_messages"):
        if position[0] in ("vds-alert", "waf-alert") and isinstance(
            record.get("Alert"), dict
        ):
            alert_ref = ":".join(map(str, position)), position[0][:3].upper()
            values = [expected_value(record, field) for field in output_fields]
            expected.append(
                (
                    *position,
                    *alert_ref,
                    table_by_tag.get(record["Offline_Tag"], "xdr"),
                    *values,
                )
            )
    assert to_multiset(
        alert_linked_records(spark, awkward_dir).collect()
    ) == to_multiset(expected)


def test_sectioned_records_match_python_reference(spark, awkward_dir):
    result_df = sectioned_records(spark, awkward_dir)
    fields_by_name = {"_".join(field.keys): field for field in FLAT_FIELDS.values()}
    fields_by_name["App_File"] = fields_by_name["App_FileLocation_File"]
    defaults = {FieldKind.TEXT: "", FieldKind.TEXT_LIST: "", FieldKind.FLAG: 0}

    def get_or_default(record, field):
        value = expected_value(record, field)
        return defaults.get(field.kind) if value is None else value

    expected = [
        (
            *position,
            *(
                get_or_default(record, fields_by_name[name])
                for name in result_df.columns[4:]
            ),
        )
        for position, record in read_stored_records(awkward_dir)
    ]
    assert to_multiset(result_df.collect()) == to_multiset(expected)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_json_path_counts_match_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts, empty_counts = Counter(), Counter()
    for _, record in read_stored_records(data_dir):
        for path, kind, value in leaves(record):
            key = record.get("Vendor") or None, path, kind
            counts[key] += 1
            empty_counts[key] += value in ("", [])
    known_paths = {field.path.replace(".", "___") for field in FLAT_FIELDS.values()}
    expected = [
        (*key, count, empty_counts[key], key[1] in known_paths)
        for key, count in counts.items()
    ]
    assert to_multiset(record_path_census(spark, data_dir).collect()) == to_multiset(
        expected
    )


def test_numeric_leaves_are_formatted_as_shortest_plain_decimal(spark):
    numbers = [
        "0",
        "100",
        "1.50",
        "100.0",
        "1e3",
        "-1.25E21",
        "2.5e-7",
        "0.000000010",
        "9" * 30,
    ]
    line = "{" + ",".join(f'"{number}":{number}' for number in numbers) + "}"
    leaves_df = explode_json_leaves(
        parse_variant_records(make_payload_df(spark, line)), "record"
    )

    def format_decimal(number):
        text = format(Decimal(number), "f")
        return text.rstrip("0").rstrip(".") if "." in text else text

    assert dict(leaves_df.select("path", "leaf_value").collect()) == {
        n: format_decimal(n) for n in numbers
    }


def test_extracts_deeply_nested_leaves(spark):
    line = '{"k":' * 20 + '[1, "é", {}]' + "}" * 20
    (leaf,) = explode_json_leaves(
        parse_variant_records(make_payload_df(spark, line)), "record"
    ).collect()
    assert leaf.path == "___".join("k" * 20)
    assert (leaf.leaf_kind, leaf.leaf_value) == ("list", '[1,"é",{}]')
