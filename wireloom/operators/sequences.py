"""Lag and running aggregates over window partitions too large for one task.

A window partitioned by key sends all of a key's rows to one task. When there is a hot key, the
rows are instead range-partitioned into evenly sized *blocks*. Each block is processed
independently, and only its boundary rows are combined with those of the key's other blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
)

from wireloom.functions.columns import ColumnOrName, coalesce_zero
from wireloom.operators.skew import find_hot_keys
from wireloom.session import get_shuffle_partitions
from wireloom.workspace import checkpoint


@dataclass(frozen=True)
class Sequences:
    """Skew-tolerant window operations over ordered rows per key. The ordering must have no ties."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _blocked: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot: bool | None = None,
    ) -> "Sequences":
        """Build sequences from ``df``, splitting them into blocks if there is a hot key.

        ``hot`` indicates whether there is one. If omitted, detecting it takes an extra pass.
        """
        if hot is None:
            hot = bool(find_hot_keys(df, keys))
        if not hot:
            return cls(df.withColumn("_block", lit(0)), keys, order_by, False)
        partitioned = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *order_by
        )
        blocks = checkpoint(partitioned.withColumn("_block", spark_partition_id()))
        return cls(blocks, keys, order_by, True)

    @classmethod
    def in_blocks(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        block_id: Column,
    ) -> "Sequences":
        """Build sequences from ``df``, split into blocks by ``block_id``.

        ``block_id`` must be non-decreasing in sort order and bound the number of rows per block.
        """
        return cls(df.withColumn("_block", block_id), keys, order_by, True)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_block")

    def where(self, condition: ColumnOrName) -> "Sequences":
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **columns: Column) -> "Sequences":
        return replace(self, _rows=self._rows.withColumns(columns))

    def with_previous(self, **values: ColumnOrName) -> "Sequences":
        """Add a lag column for each keyword argument; it is null in a sequence's first row."""
        block_window = self._block().orderBy(*self._order)
        local_lags = {
            name: lag(value).over(block_window) for name, value in values.items()
        }
        if not self._blocked:
            return self.with_columns(**local_lags)
        boundary_window = self._across_blocks(col("_first") | col("_last"))
        corrected_lags = {
            name: when(col("_first"), lag(value).over(boundary_window)).otherwise(
                col(name)
            )
            for name, value in values.items()
        }
        flagged = self._rows.withColumns({**local_lags, **self._edge_marks()})
        return replace(
            self, _rows=flagged.withColumns(corrected_lags).drop("_first", "_last")
        )

    def with_running_sum(self, name: str, value: ColumnOrName) -> "Sequences":
        """Add the running sum of ``value``, including the current row."""
        return self._with_running(
            name,
            value,
            F.sum,
            lambda local_sum, offset: local_sum + coalesce_zero(offset),
        )

    def with_running_max(self, name: str, value: ColumnOrName) -> "Sequences":
        """Add the running maximum of ``value``, including the current row and ignoring nulls."""
        return self._with_running(name, value, F.max, greatest)

    def with_row_number(self, name: str) -> "Sequences":
        return self.with_running_sum(name, lit(1))

    def _with_running(
        self,
        name: str,
        value: ColumnOrName,
        aggregate: Callable[[ColumnOrName], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "Sequences":
        frame_start = Window.unboundedPreceding
        running_window = self._block().orderBy(*self._order).rowsBetween(frame_start, 0)
        local_aggs = {name: aggregate(value).over(running_window)}
        if not self._blocked:
            return self.with_columns(**local_aggs)
        prior_blocks_window = self._across_blocks(col("_last")).rowsBetween(
            frame_start, -1
        )
        prior_blocks_agg = when(col("_last"), aggregate(name).over(prior_blocks_window))
        df = (
            self._rows.withColumns({**local_aggs, **self._edge_marks()})
            .withColumn("_carried", prior_blocks_agg)
            .withColumn(name, combine(col(name), F.max("_carried").over(self._block())))
        )
        return replace(self, _rows=df.drop("_first", "_last", "_carried"))

    def _block(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, "_block")

    def _across_blocks(self, is_boundary: Column) -> WindowSpec:
        """Return a window that partitions boundary rows by key, and other rows by key and block."""
        block_id = when(~is_boundary, col("_block"))
        return Window.partitionBy(*self._keys, block_id).orderBy(*self._order)

    def _edge_marks(self) -> dict[str, Column]:
        block_window = self._block().orderBy(*self._order)
        return {
            "_first": lag("_block").over(block_window).isNull(),
            "_last": lead("_block").over(block_window).isNull(),
        }
