"""Top-N rows, modes and exact medians per group, without holding a whole group in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, struct, when

from wireloom.functions.columns import ColumnOrName
from wireloom.operators.sequences import Sequences
from wireloom.operators.skew import lookup_join


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``place``.

    Spark applies the limit within each task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(col("place") <= n)


def value_counts(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Count ``occurrences`` per group, column and value, for several columns in one pass.

    In each output row, the other counted columns are null. Grouping the result by ``keys``
    therefore gives distinct counts with ``count``, extremes with ``min`` and ``max``, and modes
    with :func:`most_frequent`. ``aggregates`` must be additive; ``sum`` gives their group totals.
    """
    is_first_grouping_set = grouping(columns[0]) == 0
    return rows.groupingSets(
        [[*keys, column] for column in columns], *keys, *columns
    ).agg(
        count("*").alias("occurrences"),
        *(
            when(is_first_grouping_set, agg).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def most_frequent(column: str) -> Column:
    """Aggregate :func:`value_counts` output to the non-null mode; ties go to the smallest value."""
    sort_key = when(col(column).isNotNull(), struct(-col("occurrences"), column))
    return F.min(sort_key)[column]


def lower_medians(counts: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the exact median of ``column`` per group, using the lower median for even counts.

    ``counts`` is a checkpointed result of :func:`value_counts`.
    """
    values = counts.where(col(column).isNotNull()).select(*keys, column, "occurrences")
    totals = values.groupBy(*keys).agg(F.sum("occurrences").alias("total"))
    cumulative = (
        Sequences.of(values, keys, [column])
        .with_running_sum("reached", "occurrences")
        .rows
    )
    upper_half = lookup_join(cumulative, totals, keys).where("2 * reached >= total")
    return upper_half.groupBy(*keys).agg(F.min(column).alias("median"))
