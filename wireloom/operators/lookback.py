"""Attach events within a lookback window to each row, without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, explode, struct

from wireloom.functions.times import floor_to
from wireloom.operators.skew import lookup_join


def with_recent_events(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback_seconds: int,
) -> DataFrame:
    """Add ``recent``: events with matching ``keys``, 0 to ``lookback_seconds`` before ``time_col``.

    ``events`` must have a ``time`` column and at most one row per key and second. Each event is
    assigned to its own time bucket of ``lookback_seconds`` and to the next one. A row therefore
    finds all its candidates in one array of at most ``2 * lookback_seconds`` events, and the join
    never fans out. ``recent`` holds structs sortable by time; it is null or empty if none match.
    """
    payload_cols = [name for name in events.columns if name not in (*keys, "time")]
    bucket_start = floor_to("time", lookback_seconds)
    event_buckets = (
        events.withColumn(
            "_slot", explode(array(bucket_start, bucket_start + lookback_seconds))
        )
        .groupBy(*keys, "_slot")
        .agg(collect_list(struct("time", *payload_cols)).alias("recent"))
    )
    bucketed = df.withColumn("_slot", floor_to(time_col, lookback_seconds))
    recent_events = F.filter(
        "recent",
        lambda event: (col(time_col) - event["time"]).between(0, lookback_seconds),
    )
    joined = lookup_join(bucketed, event_buckets, [*keys, "_slot"], "left")
    return joined.withColumn("recent", recent_events).drop("_slot")
