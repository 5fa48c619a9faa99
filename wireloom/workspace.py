"""Shared scratch storage and reliable checkpoints that survive executor loss."""

import functools
import tempfile
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="wireloom-", ignore_cleanup_errors=True)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_scratch_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage for reuse without recomputation."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))
    return rows.checkpoint()


@dataclass(frozen=True)
class CheckpointResult:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    size: int
    metrics: dict[str, Any]


def measure(rows: DataFrame, **metrics: Column) -> CheckpointResult:
    """Checkpoint ``rows`` and collect row count, estimated bytes and ``metrics`` in one pass."""
    aggregates = {
        "_count": F.count("*"),
        "_size": F.sum(estimate_row_bytes(rows)),
        **metrics,
    }
    observation = Observation()
    observed_df = rows.observe(
        observation, *(agg.alias(name) for name, agg in aggregates.items())
    )
    checkpointed_df = checkpoint(observed_df)
    stats = observation.get
    return CheckpointResult(
        checkpointed_df, stats.pop("_count"), stats.pop("_size") or 0, stats
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Return an expression estimating in-memory row size in bytes from actual value lengths."""
    terms = [f"{16 * len(rows.schema)}L"]
    for column in rows.schema:
        if isinstance(column.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length(`{column.name}`), 0)")
        elif isinstance(column.dataType, ArrayType | MapType | StructType):
            terms.append(f"coalesce(2L * octet_length(to_json(`{column.name}`)), 0)")
    return expr(" + ".join(terms))
