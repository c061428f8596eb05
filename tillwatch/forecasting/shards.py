"""Cogroup models with their rows, sharding large keys to avoid data skew."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.operators.partitioning import (
    repartition_by_shard,
    compute_shard_counts,
    repartition_by_keys,
    estimate_task_count,
)
from tillwatch.session import as_table

ShardFn = Callable[[pa.Table, pa.Table], pa.Table]

COPIES_PER_TASK = 256


def apply_per_shard(
    rows: DataFrame,
    models: DataFrame,
    key: str,
    rows_per_shard: int | None,
    shard_fn: ShardFn,
    schema: StructType | str,
) -> DataFrame:
    """Call ``shard_fn(rows, model)`` on shards of about ``rows_per_shard`` rows of each ``key``.

    Each model is replicated to every shard of its rows. Both tables include the shard number as
    ``_shard``, and ``model`` is empty if the key has no model. Sizing the shards scans the rows a
    second time; pass ``rows_per_shard=None`` if each key is a single series that fits in one shard.
    """
    if rows_per_shard is None:
        n_tasks = 0
        shards = repartition_by_keys(rows.withColumn("_shard", F.lit(0)), key, "_shard")
        replicas = models.withColumn("_shard", F.lit(0))
    else:
        # Materialise the counts so Spark knows their size and can broadcast them to the wide models.
        counts = as_table(compute_shard_counts(rows, key, rows_per_shard))
        sizes = counts.agg(F.sum("_rows"), F.sum("_shards"), F.max("_shards")).first()
        n_rows, n_replicas, max_replicas = (size or 0 for size in sizes)
        n_tasks = max(estimate_task_count(n_rows), n_replicas // COPIES_PER_TASK)
        shards = repartition_by_shard(rows, key, counts, n_tasks)
        replicas = _replicate_models(
            models.join(counts.drop("_rows"), key), key, max_replicas
        )
    # toDF assigns new attribute IDs, because cogroup rejects inputs that share any.
    replicas = repartition_by_keys(
        replicas.toDF(*replicas.columns), key, "_shard", min_tasks=n_tasks
    )
    cogrouped = shards.groupBy(key, "_shard").cogroup(replicas.groupBy(key, "_shard"))
    return cogrouped.applyInArrow(shard_fn, schema)


def _replicate_models(models: DataFrame, key: str, max_replicas: int) -> DataFrame:
    """Replicate in two steps, so no single task writes every replica of a heavily used model."""
    last_shard = F.col("_shards") - 1
    chunk_starts = F.sequence(F.lit(0), last_shard, F.lit(COPIES_PER_TASK))
    chunks = models.withColumn("_first", F.explode(chunk_starts))
    if max_replicas > COPIES_PER_TASK:
        chunks = repartition_by_keys(chunks, key, "_first")
    shard_ids = F.sequence(
        "_first", F.least(F.col("_first") + COPIES_PER_TASK - 1, last_shard)
    )
    return chunks.withColumn("_shard", F.explode(shard_ids)).drop("_first", "_shards")
