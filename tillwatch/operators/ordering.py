"""Running totals and row numbers that avoid moving a whole table or a large key into one task.

Rows are range-partitioned by the sort order. Each partition computes its own cumulative sum, offset
by the total of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillwatch.functions.money import null_to_zero
from tillwatch.session import materialize

SortOrder = Sequence[Column | str]

ROWS_PER_TASK = 50_000


def with_running_count(
    df: DataFrame, order_by: SortOrder, increment: Column, name: str
) -> DataFrame:
    """Add the global cumulative sum of ``increment``. ``order_by`` must be unique per row."""
    partitioned = _range_partition(df, order_by)
    subtotals = dict(partitioned.groupBy("_range").agg(F.sum(increment)).collect())
    partition_counts = [
        subtotals.get(partition_id, 0)
        for partition_id in range(max(subtotals, default=0))
    ]
    offset = F.lit(list(accumulate(partition_counts, initial=0)))[F.col("_range")]
    running_count = offset + F.sum(increment).over(
        _cumulative_window(["_range"], order_by)
    )
    return partitioned.withColumn(name, running_count).drop("_range")


def with_global_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a global row number, starting at 1, as the column ``position``."""
    return with_running_count(df, order_by, F.lit(1), "position")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: str,
    name: str,
    max_rows_per_key: int,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within ``keys``.

    Range partitioning is used only if ``max_rows_per_key`` is too large for a single task.
    """
    if max_rows_per_key <= ROWS_PER_TASK:
        return df.withColumn(
            name, F.sum(value).over(_cumulative_window(keys, order_by))
        )
    partitioned = _range_partition(df, [*keys, *order_by])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = partitioned.groupBy(*keys, "_range").agg(F.sum(value).alias("_before"))
    offsets = subtotals.withColumn(
        "_before", null_to_zero(F.sum("_before").over(preceding_window))
    )
    running_total = F.col("_before") + F.sum(value).over(
        _cumulative_window([*keys, "_range"], order_by)
    )
    return (
        partitioned.join(offsets, [*keys, "_range"])
        .withColumn(name, running_total)
        .drop("_range", "_before")
    )


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition ``df`` and checkpoint it, since the sampled bounds could change on reuse."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def _cumulative_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
