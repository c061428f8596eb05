"""Materialize intermediate tables for operators that span multiple Spark jobs."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import get_checkpoint_dir
from tillwatch.sources.locations import HadoopPath

MaterializeFn = Callable[[DataFrame], DataFrame]

# Shuffle checksums let Spark detect when a retried task partitioned its rows differently, so it
# does not mix output from both attempts. Small Arrow batches limit the memory that Python workers
# use alongside the JVM.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``STEP_SETTINGS`` to the session and restore the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in STEP_SETTINGS}
    for name, value in STEP_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that writes a DataFrame to the shared checkpoint directory and reads it back.

    A materialized step survives executor loss, so its shuffle files are released immediately and
    local disks hold only one step's shuffle data at a time. The tables are deleted on exit; use
    :func:`tillwatch.session.as_table` for results that must outlive the block.

    Spark splits skewed join keys only if neither side was just aggregated by those keys.
    Materializing an aggregate before joining it back therefore also keeps a hot key from landing
    in a single task.
    """
    step_ids = itertools.count()
    checkpoint_dir = HadoopPath(spark, get_checkpoint_dir(spark))
    with step_settings(spark), checkpoint_dir.draft_folder("steps") as temp_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{temp_dir.path}/{next(step_ids)}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize
