"""Network security telemetry on Spark: streaming jobs, stored tables and reports."""

__version__ = "0.1.0"
