"""Deterministic, size-bounded sampling for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, max_rows: int, n_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` of the ``n_rows`` rows in hash order, regardless of partitioning.

    With a limit alone, every task would return ``max_rows`` rows, so a hash filter first reduces
    the input to about twice that many in total.
    """
    row_hash = F.xxhash64(*df.columns)
    candidates = df.where(F.pmod(row_hash, max(n_rows, 1)) < 2 * max_rows)
    return candidates.orderBy(row_hash, *df.columns).limit(max_rows)
