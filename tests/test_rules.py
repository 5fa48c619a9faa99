"""Edge-case tests for the scalar rules, as Column functions and as SQL functions."""

import time

import pytest

from wireloom.functions import alert_classes, logs, network, times
from wireloom.functions.sql_rules import register_sql_rules
from wireloom.sources.tables import literal_dataframe

MINUTE = 1_504_493_400

SHARED_RULES = {
    "epoch_seconds": (
        times.epoch_seconds,
        {
            1_504_493_459_999_999: 1_504_493_459,
            1_504_493_459_000: 1_504_493_459_000,
            10**15 - 1: 10**15 - 1,
            10**15: 10**9,
            -(2**63): -9_223_372_036_854,
            0: 0,
            None: None,
        },
    ),
    "minute_start": (
        lambda column: times.floor_to(column, 60),
        {MINUTE: MINUTE, MINUTE + 59: MINUTE, -1: -60, None: 0},
    ),
    "scan_bucket": (
        times.scan_bucket,
        {
            MINUTE + 30: MINUTE,
            MINUTE + 31: MINUTE + 30,
            MINUTE + 59: MINUTE + 30,
            -1: -30,
            None: 0,
        },
    ),
    "protocol_name": (
        network.protocol_name,
        {6: "tcp", 17: "udp", 1: "udp", None: "udp"},
    ),
    "port_class": (
        network.port_class,
        {80: "internal", 6: "internal", 22: "external", None: "external"},
    ),
    "address_number": (
        network.address_number,
        {
            "0.0.0.0": 0,
            "1.2.3.004": 16_909_060,
            "255.255.255.255": 2**32 - 1,
            **dict.fromkeys(["1.2.3", "1.2.3.256", "1.2.3.0004", "1.2.3.4\n"]),
            **dict.fromkeys(["\N{ARABIC-INDIC DIGIT ONE}.2.3.4", "::1", None]),
        },
    ),
    "is_private": (
        network.is_private,
        dict.fromkeys(
            ["10.255.0.0", "010.0.0.1", "172.16.0.0", "172.031.9.9", "192.168.0.1"],
            True,
        )
        | dict.fromkeys(
            ["172.15.0.0", "172.32.0.0", "110.0.0.1", "10.0.0.256", "", None], False
        ),
    ),
    "ids_class": (
        alert_classes.ids_class,
        {"DDos": "ddos", "ddos": "other", None: "other"},
    ),
    "vds_class": (
        alert_classes.vds_class,
        {"WORM": "worm", "worm ": "other", None: "other"},
    ),
    "waf_class": (
        alert_classes.waf_class,
        {
            "attack-dos": "ddos",
            "attack-reputation-crawler": "scaning",
            "ATTACK-XSS": "other",
        },
    ),
}


def make_input_df(spark, cases):
    data_type = "string" if isinstance(next(iter(cases)), str) else "bigint"
    return literal_dataframe(spark, [(value,) for value in cases], f"sent {data_type}")


def assert_rule_outputs(spark, rule, cases):
    assert (
        dict(make_input_df(spark, cases).select("sent", rule("sent")).collect())
        == cases
    )


@pytest.fixture(scope="module")
def sql_rules(spark):
    register_sql_rules(spark)


@pytest.mark.usefixtures("sql_rules")
@pytest.mark.parametrize("name", SHARED_RULES)
def test_column_and_sql_functions_return_same_results(spark, name):
    rule, cases = SHARED_RULES[name]
    assert_rule_outputs(spark, rule, cases)
    assert (
        dict(make_input_df(spark, cases).selectExpr("sent", f"{name}(sent)").collect())
        == cases
    )


def test_address_zone_strips_leading_zeros(spark):
    cases = {
        "010.001.02.3": "10.1.2.0/24",
        "8.8.8.8": "outside",
        "::1": "other",
        None: "other",
    }
    assert_rule_outputs(spark, network.address_zone, cases)


def test_unknown_log_levels_default_to_info(spark):
    assert_rule_outputs(
        spark, logs.level_number, {"critical": 5, "NOTEST": 0, " error": 2, None: 2}
    )


def test_parses_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01T00:00:00",
        "2024-01-01",
    ]
    cases = {"2024-03-10 02:30:00": 1_710_037_800, None: None, **dict.fromkeys(invalid)}
    assert_rule_outputs(spark, times.parse_clock_text, cases)


def test_format_timestamp_supports_years_1970_to_9999(spark):
    max_seconds = times.MAX_CALENDAR_SECOND - 8 * 3600
    cases = {
        0: "1970-01-01 08:00:00",
        1_710_009_000: "2024-03-10 02:30:00",
        max_seconds: "9999-12-31 23:59:59",
        **dict.fromkeys([max_seconds + 1, -1, 10**15 - 1]),
    }
    assert_rule_outputs(
        spark, lambda column: times.format_timestamp(column, "+08:00"), cases
    )


def test_local_midnight_handles_daylight_saving_time(spark):
    cases = {"2024-03-31 12:00:00": 1_711_839_600, "2024-04-01 12:00:00": 1_711_922_400}
    assert_rule_outputs(
        spark, lambda column: times.local_midnight(column, "Europe/Berlin"), cases
    )


def test_now_seconds_returns_current_time(spark):
    (now,) = spark.range(1).select(times.now_seconds()).first()
    assert now == pytest.approx(time.time(), abs=60)
