"""Sessionise events using an inactivity gap.

Events are pre-aggregated into time buckets (the ``cell`` column) as wide as the gap. All events in
a bucket belong to the same session, so the window step sees one row per bucket and scales with the
time range covered, not the number of events per key. Buckets are still processed in blocks,
because an incorrect clock can inflate that range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wireloom.functions.times import floor_to
from wireloom.operators.sequences import Sequences

CELLS_PER_BLOCK = 65_536


def session_bucket(time_col: str, session_gap: int) -> Column:
    return floor_to(time_col, session_gap).alias("cell")


def assign_session_numbers(
    buckets: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    session_gap: int,
) -> DataFrame:
    """Add ``session_no``, from 1 per key, to buckets spanning ``start_col`` to ``end_col``.

    A bucket begins a new session if it starts at least ``session_gap`` after all earlier ones end.
    """
    is_new_session = coalesce(
        col(start_col) - col("_reached_before") >= session_gap, lit(True)
    )
    return (
        Sequences.in_blocks(
            buckets,
            keys,
            [start_col],
            floor_to(start_col, session_gap * CELLS_PER_BLOCK),
        )
        .with_running_max("_reached", end_col)
        .with_previous(_reached_before="_reached")
        .with_running_sum("session_no", is_new_session.cast("int"))
        .rows.drop("_reached", "_reached_before")
    )


def merge_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    session_gap: int,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Merge ``intervals``, either single events or existing sessions, into one row per session.

    ``extra_aggs`` must keep their input column names, because they are applied twice: first per
    bucket, then per session.
    """
    aggregates = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *extra_aggs,
    ]
    buckets = intervals.groupBy(*keys, session_bucket(start_col, session_gap)).agg(
        *aggregates
    )
    sessionised = assign_session_numbers(buckets, keys, start_col, end_col, session_gap)
    return sessionised.groupBy(*keys, "session_no").agg(*aggregates).drop("session_no")
