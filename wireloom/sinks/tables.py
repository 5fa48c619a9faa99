"""Table definitions and partitioners for a :class:`~wireloom.sinks.store.Store`."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, lit, pmod, when, xxhash64

from wireloom.functions.times import HOUR, floor_to

_MAX_VALID_TIMESTAMP = 2**32


@dataclass(frozen=True)
class TimePartitioner:
    """Partitions a table by a time column, so a batch touches only the relevant periods.

    Sensors can send out-of-range timestamps. These all go to partition 0 instead of creating a
    directory each, unless the column comes from a ``trusted`` clock. This keeps the number of
    daily partitions under 50,000 regardless of the input.
    """

    column: str
    seconds: int
    trusted: bool = False

    def part(self) -> Column:
        is_valid = col(self.column).between(0, _MAX_VALID_TIMESTAMP) | self.trusted
        return when(is_valid, floor_to(self.column, self.seconds)).otherwise(0)

    def covering(self, start_time: int, end_time: int) -> list[int]:
        """Return the IDs (period starts) of the partitions covering an inclusive time range."""
        if self.trusted:
            return list(
                range(
                    start_time - start_time % self.seconds, end_time + 1, self.seconds
                )
            )
        valid_range = max(start_time, 0), min(end_time, _MAX_VALID_TIMESTAMP)
        fallback_ids = [] if valid_range == (start_time, end_time) else [0]
        return fallback_ids + replace(self, trusted=True).covering(*valid_range)


@dataclass(frozen=True)
class CyclicHourPartitioner:
    """Partitions job state by hour, cycling through a fixed number of partitions."""

    column: str
    parts: int = 1_024

    def part(self) -> Column:
        return floor(TimePartitioner(self.column, HOUR).part() / HOUR) % self.parts


@dataclass(frozen=True)
class HashPartitioner:
    """Hashes a key column into a fixed number of partitions."""

    column: str
    parts: int = 64

    def part(self) -> Column:
        return pmod(xxhash64(self.column), self.parts)


@dataclass(frozen=True)
class Table:
    """A table definition. ``combine`` merges rows by key; without it, all added rows are kept.

    ``combine`` must give the same result regardless of how rows are batched or ordered.
    """

    name: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    division: TimePartitioner | CyclicHourPartitioner | HashPartitioner | None = None

    def combined(self, rows: DataFrame) -> DataFrame:
        return self.combine(rows) if self.combine else rows

    def part(self) -> Column:
        return self.division.part() if self.division else lit(0)

    def parts_of(self, rows: DataFrame) -> set[int] | None:
        """Return the partition IDs of ``rows``, or None (the whole table) if unpartitioned."""
        if not self.division:
            return None
        return {
            partition_id
            for (partition_id,) in rows.select(self.part()).distinct().collect()
        }


@dataclass(frozen=True)
class KeyedCombine:
    keys: tuple[str, ...]
    aggregates: Mapping[str, str]

    def __call__(self, rows: DataFrame) -> DataFrame:
        agg_exprs = (
            f"{function}({name}) AS {name}"
            for name, function in self.aggregates.items()
        )
        return rows.groupBy(*self.keys).agg(*map(expr, agg_exprs))


def combine_by_key(*keys: str, **aggregates: str) -> KeyedCombine:
    """Build a ``combine`` with one aggregate per column: ``combine_by_key("day", hits="sum")``."""
    return KeyedCombine(keys, aggregates)
