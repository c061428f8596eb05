"""Partition work whose cost Spark cannot infer from data size: model fitting and file creation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import join_dimension

# A task's sort buffers and hash tables hold all of its rows, at a few hundred bytes each.
ROWS_PER_TASK = 250_000


def estimate_task_count(n_rows: int | None) -> int:
    """Return the number of tasks for ``n_rows``, keeping task size bounded as the data grows."""
    return math.ceil((n_rows or 0) / ROWS_PER_TASK)


def repartition_by_keys(df: DataFrame, *keys: str, min_tasks: int = 0) -> DataFrame:
    """Repartition by ``keys`` across all cores, even if AQE would coalesce the data to one task."""
    spark = df.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    default_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    # Avoid the default partition count, or Spark would reuse a join's shuffle and then coalesce it.
    n_tasks = max(
        default_partitions - 1, 2 * spark.sparkContext.defaultParallelism - 1, min_tasks
    )
    return df.repartition(n_tasks + (n_tasks == default_partitions), *keys)


def compute_shard_counts(df: DataFrame, key: str, rows_per_shard: int) -> DataFrame:
    """Return the row count (``_rows``) and required shard count (``_shards``) per ``key``."""
    row_counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    return row_counts.withColumn("_shards", F.ceil(F.col("_rows") / rows_per_shard))


def repartition_by_shard(
    df: DataFrame, key: str, shard_counts: DataFrame, min_tasks: int = 0
) -> DataFrame:
    """Repartition by ``key`` and a new ``_shard`` column, so that only large keys are split.

    ``key`` must not be null. Shards are assigned by row hash, so ``df`` needs a column that
    distinguishes otherwise identical rows.
    """
    shard = F.pmod(F.xxhash64(*df.columns), "_shards").alias("_shard")
    sharded = join_dimension(df, shard_counts.select(key, "_shards"), key).select(
        *df.columns, shard
    )
    return repartition_by_keys(sharded, key, "_shard", min_tasks=min_tasks)
