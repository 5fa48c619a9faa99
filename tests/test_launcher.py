"""Tests for the configuration, launcher and CLI."""

import threading
import time
from pathlib import Path

import pytest

from tests.support import T0, make_connection, append_rows, message
from wireloom.cli import main
from wireloom.plans.watchdogs import RESTART_REQUESTS
from wireloom.settings import Settings, SettingsError
from wireloom.sources.feeds import FileSource, BatchLimit
from wireloom.sources.tables import read_table
from wireloom.streaming.launcher import Launcher
from wireloom.streaming.runner import Start
from wireloom.streaming.supervision import Watchdog

KAFKA_CONFIG = {"output": "out", "kafka": {"brokers": "broker.example:9092"}}


@pytest.fixture
def config(tmp_path):
    paths = FileSource.of_tables(tmp_path).paths
    config_path = tmp_path / "jobs.toml"
    config_path.write_text(f"""
        output = "{tmp_path}/out"
        files.paths = {{ traffic = "{paths["traffic"]}", alert = "{paths["alert"]}" }}
        jobs.ids = {{ topics = ["site-ids"], batch_seconds = 0.2 }}
        jobs.flow = {{ batch_seconds = 0.2, output = "{tmp_path}/counters" }}
    """)
    send_traffic_message(tmp_path, 0)
    return str(config_path)


def send_traffic_message(data_dir, offset):
    append_rows(
        data_dir, "alert_messages", [message(offset, {"Time": T0}, topic="site-ids")]
    )
    append_rows(
        data_dir,
        "traffic_messages",
        [message(offset, make_connection(time=T0 + 60 * offset))],
    )


def wait_until(condition):
    deadline = time.monotonic() + 90
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_example_config_matches_default_batch_limits():
    settings = Settings.load(Path(__file__).parents[1] / "wireloom.example.toml")
    file_source_settings = Settings.parse({"output": "out", "files": {"paths": {}}})
    limits = [
        *[BatchLimit(500, per_partition=True)] * 3,
        BatchLimit(24_000),
        BatchLimit(10_000),
    ]
    for jobs in (settings.jobs, file_source_settings.jobs):
        assert [job.cap for job in jobs.values()] == limits
    assert settings.output_of("WAF") == "hdfs:///telemetry/jobs/waf"


@pytest.mark.parametrize(
    "mistake",
    [
        {"outptu": "x"},
        {"jobs": {"DNS": {}}},
        {"jobs": {"IDS": {"batch": 5}}},
        {"jobs": {"IDS": {"topics": "ids-alert"}}},
        {"jobs": {"IDS": {"batch_seconds": 0}}},
        {"jobs": {"SCAN": {"fall_back_to": "anywhere"}}},
        {"scan": {"rate": 5}},
        {"kafka": {}},
        {"files": {"paths": {}}},
    ],
)
def test_rejects_invalid_settings(mistake):
    with pytest.raises(SettingsError):
        Settings.parse(KAFKA_CONFIG | mistake)


@pytest.mark.parametrize("mistake", [["DNS"], ["--checkpoint", "maybe"], ["--fast"]])
def test_cli_rejects_unknown_jobs_and_options(config, mistake):
    with pytest.raises(SystemExit) as exc_info:
        main(["run", "--config", config, *mistake])
    assert exc_info.value.code == 2


def test_jobs_restart_and_stop_independently(spark, tmp_path, config):
    launcher = Launcher(spark, Settings.load(config))
    launcher.start(["ids", "flow"])
    initial = dict(launcher.running)
    shutdown = threading.Event()
    supervisor = threading.Thread(target=launcher.supervise, args=(shutdown, 0.1))
    supervisor.start()
    try:
        main(["restart", "ids", "--config", config])
        wait_until(
            lambda: launcher.running.get("IDS", initial["IDS"]) is not initial["IDS"]
        )
        send_traffic_message(tmp_path, 1)
        wait_until(lambda: launcher.read("alert_ids").count() == 2)
        main(["stop", "ids", "--config", config])
        wait_until(lambda: "IDS" not in launcher.running)
        wait_until(lambda: launcher.read("netflowp").count() == 2)
        assert launcher.running == {"FLOW": initial["FLOW"]}
    finally:
        shutdown.set()
        supervisor.join()
    assert not spark.streams.active
    assert launcher.read("alert_ids").count() == 2


@pytest.mark.usefixtures("spark")
def test_watchdog_requests_restart_only_once(tmp_path, config, awkward_dir):
    for _ in range(2):
        main(["watch", "scan", "--config", config, "--checks", awkward_dir])
    (request,) = tmp_path.glob("out/_requests/[0-9]*")
    assert request.suffixes == [".restart", ".SCAN"]


def test_watchdog_detects_stopped_job_with_growing_lag(spark, tmp_path, config):
    main(["run", "ids", "--config", config, "--once"])
    monitoring_dir = Settings.load(config).monitoring
    logs_df = read_table(spark, monitoring_dir, "job_logs").select(
        "job", "log_level", "message"
    )
    assert (
        "IDS",
        "INFO",
        "IDS committed batch 0: 1 lines, 0 quarantined",
    ) in logs_df.collect()
    for offset in range(1, 5):
        assert not list(tmp_path.glob("out/_requests/*"))
        main(["watch", "ids", "--config", config])
        send_traffic_message(tmp_path, offset)
    checks_df = (
        Watchdog(Launcher(spark, Settings.load(config))).checks().orderBy("checked_at")
    )
    actual = checks_df.select("listing", "sink_max_id").collect()
    assert actual == [(f"site-ids:0:{end_offset}", 1) for end_offset in range(1, 5)]
    assert list(tmp_path.glob("out/_requests/*.restart.IDS"))


def test_consecutive_malformed_batches_trigger_one_stall_restart(
    spark, tmp_path, config
):
    launcher = Launcher(spark, Settings.load(config), follow=False)
    watchdog = Watchdog(launcher, ["waf"])
    restarts = []
    for offset in range(5):
        append_rows(
            tmp_path,
            "alert_messages",
            [message(offset, "made-up junk", topic="waf-alert")],
        )
        launcher.start(["waf"])
        launcher.wait()
        restarts.append(watchdog.check())
    assert restarts == [[], [], ["WAF"], [], []]
    (request,) = watchdog.store.read(RESTART_REQUESTS).collect()
    assert (request.cause, request.job) == ("stall", "WAF")


def test_watchdog_recounts_sink_rows_and_detects_idle_job(spark, tmp_path, config):
    launcher = Launcher(spark, Settings.load(config), follow=False)
    watchdog = Watchdog(launcher, ["flow"], idle_checks=2)
    for offset, event_times in enumerate([[T0 - 86_400], [T0, T0 + 60], [T0], []], 1):
        records = [make_connection(time=event_time) for event_time in event_times]
        append_rows(tmp_path, "traffic_messages", [message(offset, *records)])
        launcher.start(["flow"], Start.CHECKPOINT if event_times else Start.FRESH)
        launcher.wait()
        watchdog.check()
    checks_df = (
        watchdog.checks()
        .orderBy("check_no")
        .select("offered", "sink_max_id", "restarted")
    )
    assert checks_df.collect() == [
        (2, 4, False),
        (3, 6, False),
        (4, 6, False),
        (5, 6, True),
    ]


def test_superseded_command_lists_replaced_counter_directories(
    spark, tmp_path, config, capsys
):
    for offset in (1, 2):
        main(["run", "ids", "--config", config, "--once"])
        send_traffic_message(tmp_path, offset)
    main(["superseded", "ids", "--config", config])
    stdout = capsys.readouterr().out
    assert stdout.count("/ids/ids_daily_counts/") == 1 and "/alert_ids/" not in stdout
