"""Column functions for job log entries."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, upper

from wireloom.functions.columns import ColumnOrName, translate

# Log levels by severity. The spelling "NOTEST" matches the log entries.
LEVELS = {"CRITICAL": 5, "ERROR": 4, "WARNING": 3, "INFO": 2, "DEBUG": 1, "NOTEST": 0}


def level_number(level: ColumnOrName) -> Column:
    """Return the severity of a case-insensitive level name; unknown or null defaults to INFO."""
    return translate(upper(level), LEVELS, LEVELS["INFO"])


def format_log_line(*parts: ColumnOrName) -> Column:
    """Join ``parts`` with single spaces, treating nulls as empty strings."""
    return array_join(array(*parts), " ", "")
