"""Check that estimates stay within their error bounds of the exact results."""

import bisect

import pytest

from tests.support import T0, make_connection, message, run_sql, write_tables
from wireloom.duckdb_sql import with_shared_ctes
from wireloom.plans.estimates import (
    approx_distinct_peers,
    approx_flow_quantiles,
    approx_heavy_destinations,
)
from wireloom.plans.graph import host_rank


@pytest.fixture(scope="module")
def wide_scan_dir(tmp_path_factory):
    """Write traffic from one source whose service cardinality far exceeds any sketch's capacity."""
    records = [
        make_connection(
            dport=80 if n % 150 == 0 else n % 20_000, time=T0 + n // 4, up=n * n % 9_973
        )
        for n in range(30_000)
    ]
    messages = [message(n, *records[n::500]) for n in range(500)]
    return write_tables(tmp_path_factory.mktemp("wide_scan"), traffic_messages=messages)


@pytest.fixture(params=["sample_dir", "awkward_dir", "wide_scan_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(sql, data_dir):
    return run_sql(with_shared_ctes(sql), data_dir)[1]


def test_distinct_service_counts_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT sip, hour_start, count(*), count(DISTINCT (dip, dport))
        FROM (SELECT *, floor(time / 3600)::BIGINT * 3600 AS hour_start FROM traffic)
        WHERE sip IS NOT NULL AND dip IS NOT NULL AND dport IS NOT NULL AND time IS NOT NULL
        GROUP BY sip, ROLLUP (hour_start)"""
    expected = {row[:3]: row[3] for row in run_exact_query(sql, data_dir)}
    actual = {
        row[:3]: row.services
        for row in approx_distinct_peers(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=0.04)


def test_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT topic, proto, measure, list(value ORDER BY value)
        FROM (SELECT *, unnest(['bytes', 'seconds']) AS measure,
                     unnest([up + down, end_time - start_time]) AS value FROM flows)
        WHERE value IS NOT NULL GROUP BY ALL"""
    values_by_group = {row[:3]: row[3] for row in run_exact_query(sql, data_dir)}
    actual = approx_flow_quantiles(spark, data_dir).collect()
    assert len(actual) == 3 * len(values_by_group)
    for row in actual:
        values = values_by_group[row[:3]]
        assert row.records == len(values)
        assert row.estimate in values
        rank = row.percent / 100 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert bisect.bisect_left(values, row.estimate) <= rank + tolerance
        assert bisect.bisect_right(values, row.estimate) >= rank - tolerance


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    sql = """
        SELECT dip, dport, count(*), (sum(count(*)) OVER ())::BIGINT AS total
        FROM traffic WHERE dip IS NOT NULL AND dport IS NOT NULL
        GROUP BY dip, dport QUALIFY 200 * count(*) >= total"""
    actual = approx_heavy_destinations(spark, data_dir).collect()
    assert sorted(actual) == sorted(run_exact_query(sql, data_dir))


def test_host_rank_matches_reference_pagerank(spark, awkward_dir):
    edges = run_exact_query(
        "SELECT DISTINCT sip, dip FROM flows WHERE sip != dip", awkward_dir
    )
    hosts = {endpoint for edge in edges for endpoint in edge}
    in_neighbors = {host: [src for src, dst in edges if dst == host] for host in hosts}
    out_degree = {host: sum(src == host for src, _ in edges) for host in hosts}
    scores = dict.fromkeys(hosts, 1 / len(hosts))
    for _ in range(20):
        teleport_mass = 0.15 + 0.85 * sum(
            scores[host] for host in hosts if not out_degree[host]
        )
        scores = {
            host: teleport_mass / len(hosts)
            + 0.85 * sum(scores[src] / out_degree[src] for src in in_neighbors[host])
            for host in hosts
        }
    actual = host_rank(spark, awkward_dir).collect()
    assert {row.address: row.score for row in actual} == pytest.approx(
        scores, rel=1e-12
    )
    assert all(
        row[1:3] == (len(in_neighbors[row.address]), out_degree[row.address])
        for row in actual
    )
