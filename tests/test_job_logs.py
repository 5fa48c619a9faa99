"""Tests for publishing and archiving log entries across restarts."""

from tests.support import T0, assert_matches_sql, append_rows, message, read_stored_rows
from wireloom.cli import main
from wireloom.sources.feeds import FileSource
from wireloom.sources.tables import SCHEMAS, literal_dataframe, stream_table
from wireloom.streaming import job_logs


def run_once(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


def test_publish_and_archive_resume_without_loss_or_duplicates(
    spark, awkward_dir, tmp_path
):
    topics_dir = f"{tmp_path}/topics"
    archive_dir = f"{tmp_path}/archive"
    for batch in range(2):
        append_rows(
            tmp_path, "job_logs", read_stored_rows(awkward_dir, "job_logs")[batch::2]
        )
        entries_df = stream_table(spark, tmp_path, "job_logs")
        for writer in (
            job_logs.publish_to_folders(
                job_logs.format_log_messages(entries_df), topics_dir
            ),
            job_logs.build_log_archive_writer(entries_df, archive_dir),
        ):
            run_once(writer)
    assert_matches_sql(
        job_logs.read_published_logs(spark, topics_dir), "job_log_publish", awkward_dir
    )
    assert_matches_sql(
        job_logs.summarize_archive(spark, archive_dir), "job_log_archive", awkward_dir
    )
    assert (
        tmp_path / "archive/entries/job_folder=flow/log_date=2024-03-10/log_hour=2"
    ).is_dir()


def test_log_level_is_configurable_per_job(spark):
    entries = [(job, None, "debug", "f", 'a\n"b"') for job in ("ids", "VDS", "WAF")]
    entries_df = literal_dataframe(spark, entries, SCHEMAS["job_logs"])
    messages_df = job_logs.format_log_messages(
        entries_df, {"IDS": "debug", "VDS": "INFO"}
    )
    assert messages_df.collect() == [("ids-log", 1, r'" debug f a\n\"b\""')]


def test_collector_parses_lines_and_resumes_after_restart(spark, tmp_path):
    topics_dir = f"{tmp_path}/topics"
    archive_dir = f"{tmp_path}/archive"
    timestamp = "2024-03-10 02:00:00"
    batches = [
        [("WAF", timestamp, "debug", "f", "not published")],
        [("ids", timestamp, "Error", None, 'two "é"\nlines ')] * 2,
        [("SCAN", "2024-02-30 00:00:00", "ERROR", "f", "no such day")],
    ]
    for entries in batches:
        column_names = [column.split()[0] for column in SCHEMAS["job_logs"].split(", ")]
        append_rows(
            tmp_path,
            "job_logs",
            [dict(zip(column_names, row, strict=True)) for row in entries],
        )
        messages_df = job_logs.format_log_messages(
            stream_table(spark, tmp_path, "job_logs")
        )
        run_once(job_logs.publish_to_folders(messages_df, topics_dir))
        assert (
            main(
                [
                    "collect-logs",
                    "--published",
                    topics_dir,
                    "--output",
                    archive_dir,
                    "--once",
                ]
            )
            == 0
        )
    expected_fields = (
        "2024-03-10",
        2,
        T0,
        "Error",
        "",
        'two "é"\nlines ',
        f'{timestamp} Error  two "é"\nlines ',
    )
    assert job_logs.read_collected_logs(spark, archive_dir).orderBy(
        "log_topic"
    ).collect() == [
        ("ids-log", *expected_fields),
        ("ids-log", *expected_fields),
        ("scan-log", *[None] * 6, "2024-02-30 00:00:00 ERROR f no such day"),
    ]
    assert (
        tmp_path / "archive/entries/log_topic=ids-log/log_date=2024-03-10/log_hour=2"
    ).is_dir()


def test_messages_match_kafka_schema_and_round_trip_through_collector(spark, tmp_path):
    append_rows(
        tmp_path, "job_logs", [{"job": "IDS", "log_level": "ERROR", "message": "down"}]
    )
    messages_df = job_logs.format_log_messages(
        stream_table(spark, tmp_path, "job_logs")
    )
    writer = job_logs.build_kafka_log_writer(
        messages_df, "broker.example:9092", str(tmp_path), "parquet"
    )
    run_once(writer.option("path", f"{tmp_path}/sent"))
    (kafka_row,) = spark.read.parquet(f"{tmp_path}/sent").collect()
    assert kafka_row.asDict() == {
        "topic": "ids-log",
        "key": "4",
        "value": '" ERROR  down"',
    }

    append_rows(
        tmp_path,
        "alert_messages",
        [message(0, kafka_row.value, topic=kafka_row.topic), message(1, "x")],
    )
    source = FileSource({"log": f"{tmp_path}/alert_messages.parquet"})
    run_once(
        job_logs.build_log_collector_writer(
            job_logs.read_log_stream_from_topics(spark, source), f"{tmp_path}/kept"
        )
    )
    assert [
        row.line
        for row in job_logs.read_collected_logs(spark, f"{tmp_path}/kept").collect()
    ] == [" ERROR  down"]
