"""Tests for the physical plan properties that determine whether a report scales."""

import pytest

from wireloom.catalog import discover_queries
from wireloom.plans.health import measure_intake
from wireloom.plans.watchdogs import find_idle_alarms, find_stalls
from wireloom.sources.tables import read_table

QUERIES = discover_queries()
SINGLE_PASS_QUERIES = [
    "address_geo_merge",
    "address_inventory",
    "alert_local_times",
    "approx_flow_quantiles",
    "attack_geo_map",
    "flat_records",
    "flow_key_set_totals",
    "flow_records",
    "half_open_exposure",
    "http_host_profile",
    "scan_campaigns",
    "scan_signals",
    "scan_target_profiles",
    "slow_scans",
    "source_traffic_spikes",
    "sql_rule_report",
    "top_attackers",
    "top_talkers",
    "waf_rule_summary",
]


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name):
        QUERIES[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_query_parses_json_once_in_jvm_without_joins(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1
    for expensive_operator in ("Python", "Join", "CartesianProduct", "SinglePartition"):
        assert expensive_operator not in plan


def test_scan_pushes_down_topic_filter_and_prunes_columns(plan_of):
    plan = plan_of("top_talkers")
    assert "In(topic, [xdr,xdrFile,xdrHttp])" in plan
    assert "ReadSchema: struct<topic:string,payload:string>" in plan


def test_offset_progress_prunes_payload_column(plan_of):
    assert "payload" not in plan_of("offset_progress")


@pytest.mark.parametrize("name", ["top_talkers", "top_attackers"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert plan_of(name).count(") WindowGroupLimit") == 2


@pytest.mark.parametrize("report", [find_stalls, find_idle_alarms, measure_intake])
def test_health_checks_are_shuffled_once(spark, awkward_dir, capsys, report):
    report(read_table(spark, awkward_dir, "health_checks")).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
