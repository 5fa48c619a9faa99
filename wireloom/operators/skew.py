"""Hot key detection and skew-tolerant lookup joins."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wireloom.session import get_shuffle_partitions
from wireloom.workspace import CheckpointResult, measure

# A key with fewer rows than this fits easily in one task, regardless of its share of the table.
MIN_HOT_ROWS = 10_000
# This many samples estimate the row count of a key at that threshold to within about 10%.
_SAMPLES_PER_HOT_KEY = 100


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so both sides of a join agree even if numeric types differ."""
    return xxhash64(lit(0), *(col(key).cast("string") for key in keys))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that have more rows than an average shuffle partition.

    There are always fewer such keys than partitions, so the list is short at any scale. Counts
    are estimated from a sample to avoid shuffling all keys. Sampling error affects only
    partitioning, never query results.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / MIN_HOT_ROWS)
    sampled = (
        rows.select(*keys).sample(fraction, seed=0).select(_key_hash(keys).alias("key"))
    )
    counts = (
        sampled.rollup("key").count().where(col("count") >= MIN_HOT_ROWS * fraction)
    )
    counts_by_key = dict(counts.orderBy(desc("count")).take(num_partitions + 1))
    total = counts_by_key.pop(None, 0)
    return [
        key for key, count in counts_by_key.items() if count * num_partitions > total
    ]


def row_salt(rows: DataFrame) -> Column:
    """Return a per-row salt that is stable across retries.

    Hashing in the partition ID separates identical rows from different input partitions.
    """
    return F.hash(spark_partition_id(), *rows.columns)


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Whether ``size`` bytes are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return size <= int(amount) * 1024 ** "bkmgtp".index(unit or "b")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    non_null_keys: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality on ``keys``.

    ``non_null_keys`` are extra join keys compared with ``=``, which preserves partitioning on them.
    """
    operators = dict.fromkeys(non_null_keys, "=") | dict.fromkeys(keys, "<=>")
    aliases = {key: f"_other_{key}" for key in operators}
    condition = " AND ".join(
        f"`{key}` {op} `{aliases[key]}`" for key, op in operators.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


class Salting:
    """Partitions both sides of a join so that hot keys are distributed evenly.

    Rows of a key that is hot on one side are salted, and its rows on the other side are
    replicated to every partition. ``left_hot_keys`` and ``right_hot_keys`` come from
    :func:`find_hot_keys`; ``right_hot_keys`` is only valid for inner joins.

    Both sides gain the join keys in ``COLUMNS``. ``_task`` is the target partition ID itself,
    because hash-partitioned salts would collide. ``_hash`` comes first so that sorting can compare
    a single number instead of addresses with a common prefix.
    """

    COLUMNS = ("_hash", "_task")

    def __init__(
        self,
        keys: Sequence[str],
        left_hot_keys: Sequence[int],
        right_hot_keys: Sequence[int] = (),
    ):
        self._keys = keys
        self._left_hot = left_hot_keys
        self._right_hot = [key for key in right_hot_keys if key not in left_hot_keys]

    def left(self, rows: DataFrame) -> DataFrame:
        return self._send(rows, dealt=self._left_hot, copied=self._right_hot)

    def right(self, rows: DataFrame) -> DataFrame:
        return self._send(rows, dealt=self._right_hot, copied=self._left_hot).hint(
            "merge"
        )

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        joined = null_safe_join(
            self.left(left), self.right(right), self._keys, how, self.COLUMNS
        )
        return joined.drop(*self.COLUMNS)

    def _send(
        self, rows: DataFrame, dealt: Sequence[int], copied: Sequence[int]
    ) -> DataFrame:
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        key_hash = col("_hash")
        partition_id = pmod(
            when(key_hash.isin(*dealt), row_salt(rows)).otherwise(key_hash),
            num_partitions,
        )
        hashed = rows.withColumn("_hash", _key_hash(self._keys))
        salted = hashed.withColumn("_task", partition_id.cast("int"))
        if copied:
            all_partitions = sequence(lit(0), lit(num_partitions - 1))
            target_partitions = when(key_hash.isin(*copied), all_partitions).otherwise(
                array("_task")
            )
            salted = salted.withColumn("_task", explode(target_partitions))
        return salted.repartitionById(num_partitions, "_task")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | CheckpointResult,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, using null-safe equality.

    The lookup table is materialised and measured first, and broadcast only if it is small enough.
    Otherwise both sides are shuffled with the hot keys salted. Detecting those takes an extra
    pass over ``rows``, which should therefore be stored, cached or checkpointed.
    """
    checkpointed = lookup if isinstance(lookup, CheckpointResult) else measure(lookup)
    if fits_broadcast(rows.sparkSession, checkpointed.size):
        return null_safe_join(rows, broadcast(checkpointed.rows), keys, how)
    return Salting(keys, find_hot_keys(rows, keys)).join(rows, checkpointed.rows, how)


def two_sided_skew_join(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner :func:`lookup_join` where either side may have hot keys."""
    checkpointed = measure(small_df)
    if fits_broadcast(large_df.sparkSession, checkpointed.size):
        return lookup_join(large_df, checkpointed, keys)
    salting = Salting(
        keys, find_hot_keys(large_df, keys), find_hot_keys(checkpointed.rows, keys)
    )
    return salting.join(large_df, checkpointed.rows, "inner")
