"""Time functions. Times are integer epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    current_timestamp,
    expr,
    lit,
    make_dt_interval,
    pmod,
    substring,
    unix_seconds,
    when,
    year,
)

from wireloom.functions.columns import ColumnOrName, as_column, coalesce_zero

MINUTE = 60
HOUR = 3_600
DAY = 86_400
BUCKET_SECONDS = 30
MICROS_PER_SECOND = 1_000_000

# The largest 15-digit value. Larger sensor timestamps are treated as microseconds.
MAX_TIME_AS_SECONDS = 999_999_999_999_999
# 9999-12-31 23:59:59, the last second that has a four-digit year.
MAX_CALENDAR_SECOND = 253_402_300_799

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def _is_microseconds(sent: Column) -> Column:
    return ~sent.between(-MAX_TIME_AS_SECONDS, MAX_TIME_AS_SECONDS)


def epoch_seconds(sent: ColumnOrName) -> Column:
    """Normalize a sensor timestamp to whole seconds, treating 16 or more digits as microseconds."""
    sent = as_column(sent)
    whole_seconds = call_function("div", sent, lit(MICROS_PER_SECOND))
    return when(_is_microseconds(sent), whole_seconds).otherwise(sent)


def microsecond_part(sent: ColumnOrName) -> Column:
    """Return the microseconds truncated by :func:`epoch_seconds`, or 0 if there are none."""
    sent = as_column(sent)
    return (
        when(_is_microseconds(sent), F.abs(sent % MICROS_PER_SECOND))
        .otherwise(0)
        .cast("int")
    )


def floor_to(time: ColumnOrName, seconds: int | Column) -> Column:
    """Round ``time`` down to a multiple of ``seconds``; return 0 if it is null."""
    time = as_column(time)
    return coalesce_zero(time - pmod(time, seconds))


def scan_bucket(time: ColumnOrName) -> Column:
    """Return the start of the 30-second scan bucket. Second 30 is in the minute's first bucket."""
    is_second_half = pmod(time, MINUTE) > BUCKET_SECONDS
    return floor_to(time, MINUTE) + when(is_second_half, BUCKET_SECONDS).otherwise(0)


def parse_clock_text(text: ColumnOrName, zone: str = "UTC") -> Column:
    """Parse a strict yyyy-MM-dd HH:mm:ss string in ``zone`` to epoch seconds; null if invalid."""
    text = as_column(text)
    timestamp = concat(text, lit(f" {zone}")).try_cast("timestamp_ltz")
    return when(text.rlike(_TIMESTAMP_PATTERN), unix_seconds(timestamp))


def format_timestamp(time: ColumnOrName, zone: str = "UTC") -> Column:
    """Format ``time`` as yyyy-MM-dd HH:mm:ss in ``zone``; null before 1970 or after 9999."""
    time = as_column(time)
    seconds = when(time.between(0, MAX_CALENDAR_SECOND + DAY), time)
    utc = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + make_dt_interval(secs=seconds)
    local = convert_timezone(lit("UTC"), lit(zone), utc)
    return when(year(local) <= 9999, local.cast("string"))


def local_midnight(text: ColumnOrName, zone: str = "UTC") -> Column:
    """Return the start of day in ``zone``, in epoch seconds, of a :func:`format_timestamp` value."""
    return parse_clock_text(concat(substring(text, 1, 10), lit(" 00:00:00")), zone)


def now_seconds() -> Column:
    """Return the start time of the query or micro-batch in epoch seconds."""
    return unix_seconds(current_timestamp())
