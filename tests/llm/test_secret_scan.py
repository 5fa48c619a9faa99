"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    generate_paragraphs,
    read_stored_texts,
    table,
)
from wireloom.llm.queries import document_secrets
from wireloom.llm.secret_scan import LITERAL, find_secrets, scan_secrets

FRAGMENTS = [
    *"\"'`=:+.,()[]{}<>$\\# \né",
    *("||", "|\n ", "[]", "${x:-", "://", "@", "name", "value", "string"),
    *(
        "'''",
        "PassWord",
        "api_key",
        "ſecret",
        "AKIA",
        "A1B2C3D4",
        "0123456789ab",
        "x",
        "setToken",
    ),
]
ASSIGNMENTS = [
    ('db_pwd = "t0p!fake"', ["t0p!fake"]),
    (
        'a = "fak3-"\nb = a + "half#2"\nother = "plain-1"\nconn.pwd = b',
        ["fak3-", "half#2"],
    ),
    ('def login():\n    connect(pwd=WORD)\nWORD = "l@ter-fake"', ["l@ter-fake"]),
    ('x = "old!fake"\nx = "new!fake"\npwd = x', ["new!fake"]),
    ('x = "old!fake"\nx = read()\npwd = x', []),
    ('pwd = "a!"\npwd += "fake2"', ["a!", "fake2"]),
    ('PART=f@ke-99\nexport SMTP_PASS="${PART}-tail"', ["f@ke-99", "-tail"]),
    ('{"clientSecret": "s3!fake", "user": "fake_user1"}', ["s3!fake"]),
    ("db:\n  passphrase: f@ke-phrase\n  host: db1.local", ["f@ke-phrase"]),
    ('signing_key: str = (\n  "f@ke-one"\n  "f@ke-two"\n)', ["f@ke-one", "f@ke-two"]),
    ("$conf['pwd'] = 'it\\'s-fake';", ["it\\'s-fake"]),
    ('#define WIFI_PASS "f@ke-wifi"\nENV DB_PWD f@ke-env', ["f@ke-wifi", "f@ke-env"]),
    ('ds.setPassword("f@ke-set"); m.put("pwd", "f@ke-put");', ["f@ke-set", "f@ke-put"]),
    ("<user>fake1</user><password>f@ke-xml</password>", ["f@ke-xml"]),
    ('privateKey := """f@ke\nlines"""', ["f@ke\nlines"]),
    ("login --password f@ke-flag", ["f@ke-flag"]),
    ('url = "postgres://ann:fake-url-1@db/shop"', ["fake-url-1"]),
    ("- name: DB_PWD\n  value: f@ke-pod\n- name: HOST\n  value: db-1", ["f@ke-pod"]),
    ('<add key="ApiSecret" value="f@ke-add"/>', ["f@ke-add"]),
    (
        'user, pwd = "fake_user1", "f@ke-pair"\na, b, pwd = "x!1234", "y!1234"',
        ["f@ke-pair"],
    ),
    ('pwd = os.getenv("DB", "f@ke-default")', ["f@ke-default"]),
    (
        'pwd = env.DB || "f@ke-js"\npwd = read("DB") or "f@ke-py"',
        ["f@ke-js", "f@ke-py"],
    ),
    ("DB_PWD=${GIVEN:-f@ke-shell}\nAPP_PWD=${GIVEN:?missing}", ["f@ke-shell"]),
    ("private_key: |\n  f@ke-one\n  f@ke-two\nport: 1", ["f@ke-one\n  f@ke-two"]),
    ("run: |\n  export DB_PWD=f@ke-script\n  make", ["f@ke-script"]),
    ('char pwd[16] = "f@ke-c";\nvar dbPwd string = "f@ke-go"', ["f@ke-c", "f@ke-go"]),
    ('pwd = decrypt("vault", "aes-256")\nurl = "https://ann:${PWD}@db:5432/shop"', []),
    ('pwd = os.environ["PWD"]\npwd = entered\nif pwd == "f@ke-guess": pass', []),
    ('pwd = "${FROM_ENV}"\npwd = "changeme"\npwd = "********"\npwd = ""', []),
    (
        'pwd_file = "f@ke.txt"\npass_count = "12345"\nkey = "name"\nmonkey = "f@ke-ape-123"',
        [],
    ),
    ("It's the secret: love, and that's that.", []),
]


def brute_force_secret_scan(text):
    name_pattern = "(password|passwd|secret|token|api_?key)"
    assign_pattern = name_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            (m, "assign")
            for m in re.finditer(assign_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *((m, "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        *((m, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    ]
    return [
        (kind, *m.span())
        for m, kind in sorted(matches, key=lambda pair: pair[0].start())
    ]


@pytest.mark.parametrize(("text", "expected"), ASSIGNMENTS)
def test_detects_literals_that_flow_into_credential_variables(text, expected):
    findings = find_secrets(text)
    assert [
        text[span.start : span.end] for span in findings if span.kind == LITERAL
    ] == expected


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_arbitrary_text_yields_valid_spans_and_expected_regex_matches(text):
    findings = find_secrets(text)
    assert [
        span[:3] for span in findings if span.kind != LITERAL
    ] == brute_force_secret_scan(text)
    assert all(0 <= span.start < span.end <= len(text) for span in findings)


@pytest.mark.parametrize(
    "line",
    [
        "a = a + a\n",
        'a += "x"\n',
        "b=",
        '\\"',
        "'''\n(",
        "c + ",
        "c,",
        "c || ",
        " b: |\n",
        "://b:",
    ],
)
def test_pathological_inputs_are_scanned_in_linear_time(line):
    text = f'a = "f@ke-start"\n{line * 20_000}\n\npwd = a'
    assert find_secrets(text)[0][:4] == (LITERAL, 5, 15, "pwd")


def test_sample_and_edge_case_texts_match_brute_force(spark, sample_dir, tmp_path):
    texts = read_stored_texts(sample_dir) | {
        -1: None,
        -2: "",
        -3: f"🙂 TOKEN: {'ab' * 12} AKIA{'1' * 24} secret=short",
        -4: generate_paragraphs(1, 200_000) + "\napikey='fake-at-the-end'",
    }
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        tmp_path / "documents.parquet",
    )
    actual = collect_by_id(document_secrets(spark, str(tmp_path)))
    for doc_id, text in texts.items():
        spans = brute_force_secret_scan(text or "")
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert actual[doc_id][1:5] == (*counts, digest)
        assert set(formatted_spans) <= set(actual[doc_id].spans.split(","))


def test_scans_every_row_including_duplicate_and_null_ids(spark):
    rows = [(1, 'pwd = "f@ke"'), (1, 'pwd = "f@ke"'), (None, None)]
    actual = scan_secrets(table(spark, rows)).collect()
    assert [(row.doc_id, len(row.findings)) for row in actual] == [
        (1, 1),
        (1, 1),
        (None, 0),
    ]
    assert scan_secrets(table(spark, [])).collect() == []
