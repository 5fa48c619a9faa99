"""Writes log records to the ``job_logs`` table, which the log jobs read."""

import logging
from datetime import UTC, datetime
from logging.handlers import BufferingHandler

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from wireloom.sources.tables import SCHEMAS, literal_dataframe, table_path


class JobLogTableHandler(BufferingHandler):
    """A logging handler that flushes buffered records to ``job_logs`` about once a minute.

    Records must identify their job with ``extra={"job": ...}``; all others are ignored.
    """

    def __init__(self, spark: SparkSession, data_dir: str, flush_interval: float = 60):
        super().__init__(capacity=1_000)
        self.addFilter(lambda record: hasattr(record, "job"))
        self._spark = spark
        self._data_dir = data_dir
        self._longest_wait = flush_interval

    def shouldFlush(self, record: logging.LogRecord) -> bool:
        interval_elapsed = record.created - self.buffer[0].created >= self._longest_wait
        return (
            interval_elapsed
            or record.levelno >= logging.ERROR
            or super().shouldFlush(record)
        )

    def flush(self) -> None:
        with self.lock:
            records, self.buffer = self.buffer, []
            if not records:
                return
            try:
                entries = literal_dataframe(
                    self._spark, map(_to_log_row, records), SCHEMAS["job_logs"]
                )
                entries.write.mode("append").parquet(
                    table_path(self._data_dir, "job_logs")
                )
            except (Py4JError, PySparkException):
                # A logging failure must not stop the job.
                self.handleError(records[-1])


def _to_log_row(record: logging.LogRecord) -> tuple[str, ...]:
    logged_at = datetime.fromtimestamp(record.created, UTC).strftime(
        "%Y-%m-%d %H:%M:%S"
    )
    return record.job, logged_at, record.levelname, record.funcName, record.getMessage()
