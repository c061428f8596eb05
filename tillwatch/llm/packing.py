"""Pack document pieces into training sequences using best-fit decreasing vector bin packing.

Each sequence has three capacities: token count, piece count, and attention cost (the sum of its
pieces' squared lengths). Pieces are placed longest first, each into the best-fitting open sequence
that has enough capacity in all three dimensions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import hint_shuffle_hash, get_unique_column_name
from tillwatch.llm.steps import step_settings
from tillwatch.operators.partitioning import repartition_by_keys
from tillwatch.session import as_table


class FitStrategy(Enum):
    """Heuristic for ranking candidate sequences by their normalized residual capacity."""

    RESIDUAL_NORM = "the smallest weighted norm of what would be left"
    DOT_PRODUCT = (
        "the largest weighted dot product of the piece's needs with what is in use"
    )


@dataclass(frozen=True)
class SequenceLimits:
    """Sequence capacity. ``pieces`` and ``attention`` default to the maximum ``tokens`` allows.

    ``weights`` sets the relative weight of tokens, pieces and attention when choosing a sequence.
    """

    tokens: int = 2048
    pieces: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    @property
    def capacity(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.pieces or self.tokens, self.attention or self.tokens**2]
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.capacity[2]))


def pack(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    strategy: FitStrategy = FitStrategy.RESIDUAL_NORM,
    pieces_per_shard: int = 8192,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to each row based on its ``length``.

    Rows are hash-partitioned, regardless of length, into shards of about ``pieces_per_shard``, and
    each shard is packed in one task. This costs at most a few underfilled sequences per few
    thousand. Pieces of equal length are placed in input order, and ties between sequences go to
    the one opened first. Duplicate rows are all placed. Rows whose length is null, negative or too
    large for an empty sequence are kept, with nulls in both columns.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_column = get_unique_column_name(pieces, "serial")
    with step_settings(pieces.sparkSession):
        indexed_pieces = as_table(
            pieces.withColumn(row_id_column, F.monotonically_increasing_id())
        )
    n_shards = max(1, math.ceil(indexed_pieces.count() / pieces_per_shard))

    def pack_shard(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), (row_id_column, "ascending")])
        sequence_ids, offsets = best_fit(
            rows["length"].fill_null(-1).to_numpy(), limits, strategy
        )
        columns = [
            rows[row_id_column],
            sequence_ids * n_shards + key[0].as_py(),
            offsets,
        ]
        return pa.table(columns, [row_id_column, "sequence_id", "offset"]).filter(
            sequence_ids >= 0
        )

    shard = F.pmod(F.xxhash64(row_id_column), n_shards).alias("shard")
    lengths = repartition_by_keys(
        indexed_pieces.select(row_id_column, F.col("length").cast("long"), shard),
        "shard",
    )
    schema = f"{row_id_column} long, sequence_id long, offset long"
    assignments = lengths.groupBy("shard").applyInArrow(pack_shard, schema)
    return indexed_pieces.join(
        hint_shuffle_hash(assignments), row_id_column, "left"
    ).drop(row_id_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``token_ids``, document ids and lengths."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def best_fit(
    lengths: np.ndarray, limits: SequenceLimits, strategy: FitStrategy
) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces in the given order and return their sequence ids and offsets.

    Both are -1 for a piece that cannot fit in any sequence.
    """
    capacity = limits.capacity[:, None]
    weights = np.array(limits.weights) / limits.capacity.astype(float) ** 2
    residual = np.repeat(capacity, len(lengths), axis=1)
    sequence_ids, offsets = np.full((2, len(lengths)), -1)
    n_open = 0
    for i in np.flatnonzero((lengths >= 0) & (lengths <= limits.longest_piece)):
        demand = np.array([[lengths[i]], [1], [lengths[i] ** 2]])
        candidates = np.flatnonzero((residual[:, :n_open] >= demand).all(axis=0))
        if not len(candidates):
            sequence_id, n_open = n_open, n_open + 1
        elif strategy is FitStrategy.RESIDUAL_NORM:
            sequence_id = candidates[
                np.argmin(
                    weights @ np.square(residual[:, candidates] - demand, dtype=float)
                )
            ]
        else:
            sequence_id = candidates[
                np.argmax(
                    (weights * demand[:, 0]) @ (capacity - residual[:, candidates])
                )
            ]
        sequence_ids[i], offsets[i] = (
            sequence_id,
            limits.tokens - residual[0, sequence_id],
        )
        residual[:, sequence_id] -= demand[:, 0]
    return sequence_ids, offsets
