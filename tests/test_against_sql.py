"""Check jobs and reports against reference SQL on edge-case data, and test empty inputs."""

import os

import pytest

from tests.support import assert_matches_sql
from wireloom.catalog import discover_queries
from wireloom.duckdb_sql import load_equivalent_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(load_equivalent_queries())
QUERIES_WITH_SKEW_HANDLING = [
    "alert_incidents",
    "beacon_pairs",
    "dns_resolved_connections",
    "idle_watchdog",
    "port_scan_job",
    "reader_lag",
    "scan_alert_upsert",
    "scan_evidence",
    "service_peak_connections",
    "service_tcp_quality",
    "stall_watchdog",
    "stream_alert_connection_match",
    "topic_intake_rates",
]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", QUERIES_WITH_SKEW_HANDLING)
def test_skew_handling_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", sorted(set(QUERIES).difference(QUERIES_WITH_SQL)))
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
