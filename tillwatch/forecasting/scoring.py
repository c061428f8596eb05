"""Batch inference: score each row with the network that its key references.

A small set of networks is broadcast, so rows are scored without a shuffle. A larger set is
cogrouped with the rows in shards, so a model that scores most of the rows does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.forecasting.batches import (
    to_matrix,
    to_list_array,
    extend_schema,
    make_null_vectors,
)
from tillwatch.forecasting.network import Network
from tillwatch.forecasting.shards import apply_per_shard
from tillwatch.forecasting.weights import WEIGHT_COLUMNS, network_from_row, weight_count
from tillwatch.operators.joins import aggregate_measures
from tillwatch.operators.partitioning import repartition_by_keys

# Limits for a single broadcast. This many weights take 16 MB, or 140 networks of typical size.
BROADCAST_WEIGHTS = 2_000_000
MAX_BROADCAST_NETWORKS = 200
ROWS_PER_SHARD = 50_000

# Maps a network and a matrix with one row per input to a matrix or vector of outputs.
InferenceFn = Callable[[Network, np.ndarray], np.ndarray]


class NetworkScorer:
    """Scores rows that have ``key`` and ``features``, using a table with one network per ``key``.

    Set ``per_series`` only if each network scores a single series, which fits in one task.
    """

    def __init__(
        self, models: DataFrame, key: str = "model_name", per_series: bool = False
    ):
        self.table = models.select(key, *WEIGHT_COLUMNS)
        self.key = key
        self.rows_per_shard = None if per_series else ROWS_PER_SHARD

    def with_prediction(self, rows: DataFrame) -> DataFrame:
        """Add the scaled ``prediction``, which is null if the model or any input is missing."""
        prediction = F.get("outputs", 0)
        scored = self.with_outputs(rows, Network.predict)
        return scored.withColumn(
            "prediction", F.when(~F.isnan(prediction), prediction)
        ).drop("outputs")

    def with_outputs(self, rows: DataFrame, inference_fn: InferenceFn) -> DataFrame:
        """Add an ``outputs`` array by applying ``inference_fn`` to the model and ``features``."""
        if self._weights is None:
            return _score_sharded(rows, self, inference_fn)
        return _score_broadcast(rows, self._weights, self.key, inference_fn)

    def squared_errors(self, rows: DataFrame) -> DataFrame:
        """Sum ``n_rows`` and the ``squared_error`` against ``label`` per network and ``series_id``.

        Each task scores its rows with many networks and emits only partial sums. Above the
        broadcast limit, networks are split into blocks and each block is paired with each shard.
        """
        if self._weights is None:
            sums = _sum_squared_errors_cogrouped(rows, self.table, self.key)
        else:
            sums = _sum_squared_errors_broadcast(rows, self._weights, self.key)
        return aggregate_measures(
            sums, ["series_id", self.key], {"n_rows": F.sum, "squared_error": F.sum}
        )

    @cached_property
    def _weights(self) -> Broadcast | None:
        sizes = self.table.select(weight_count()).take(MAX_BROADCAST_NETWORKS + 1)
        can_broadcast = (
            len(sizes) <= MAX_BROADCAST_NETWORKS
            and sum(n for (n,) in sizes) <= BROADCAST_WEIGHTS
        )
        return _broadcast_weights(self.table, self.key) if can_broadcast else None


def probe_models(models: DataFrame, inputs: Sequence[float]) -> DataFrame:
    """Replace each model's weight columns with its ``prediction`` for ``inputs``."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            networks = (network_from_row(batch, row) for row in range(len(batch)))
            outputs = [network.predict(np.array([inputs]))[0] for network in networks]
            yield batch.drop_columns(WEIGHT_COLUMNS).append_column(
                "prediction", pa.array(outputs)
            )

    return models.mapInArrow(
        predict_batches,
        extend_schema(models.drop(*WEIGHT_COLUMNS), "prediction DOUBLE"),
    )


def _broadcast_weights(models: DataFrame, key: str) -> Broadcast:
    """Collect and broadcast the weights. Callers must check the broadcast limits first."""
    table = models.toArrow()
    weights = {
        name.as_py(): network_from_row(table, row).weights
        for row, name in enumerate(table[key])
    }
    return models.sparkSession.sparkContext.broadcast(weights)


def _score_broadcast(
    rows: DataFrame, weights: Broadcast, key: str, inference_fn: InferenceFn
) -> DataFrame:
    @F.arrow_udf("array<double>")
    def score_batch(names: pa.Array, features: pa.Array) -> pa.Array:
        inputs = to_matrix(features)
        encoded = names.dictionary_encode(null_encoding="encode")
        codes = encoded.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        indices_by_model = np.split(order, np.cumsum(np.bincount(codes)))
        outputs = [
            (
                to_list_array(
                    inference_fn(Network(weights.value[name]), inputs[indices])
                )
                if name in weights.value
                else make_null_vectors(len(indices))
            )
            for name, indices in zip(encoded.dictionary.to_pylist(), indices_by_model)
        ]
        return pa.concat_arrays(outputs).take(np.argsort(order))

    return rows.withColumn("outputs", score_batch(key, "features"))


def _score_sharded(
    rows: DataFrame, networks: NetworkScorer, inference_fn: InferenceFn
) -> DataFrame:
    def score_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
        outputs = make_null_vectors(shard.num_rows)
        if shard.num_rows and model.num_rows:
            outputs = to_list_array(
                inference_fn(network_from_row(model), to_matrix(shard["features"]))
            )
        return shard.drop_columns(["_model", "_shard"]).append_column(
            "outputs", outputs
        )

    # Use a null-safe join key so that rows without a model are preserved.
    join_key = F.coalesce(F.concat(F.lit("="), networks.key), F.lit(""))
    keyed_dfs = (df.withColumn("_model", join_key) for df in (rows, networks.table))
    schema = extend_schema(rows, "outputs ARRAY<DOUBLE>")
    return apply_per_shard(
        *keyed_dfs, "_model", networks.rows_per_shard, score_shard, schema
    )


def _sum_squared_errors_broadcast(
    rows: DataFrame, weights: Broadcast, key: str
) -> DataFrame:
    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        networks = {name: Network(matrices) for name, matrices in weights.value.items()}
        for batch in batches:
            yield from _iter_error_sums(batch, networks, key)

    repartitioned = repartition_by_keys(rows, *rows.columns).select(
        "series_id", "features", "label"
    )
    return repartitioned.sortWithinPartitions("series_id").mapInArrow(
        sum_errors, _error_schema(key)
    )


def _sum_squared_errors_cogrouped(
    rows: DataFrame, models: DataFrame, key: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_error_schema(key)))

    def sum_errors(shard: pa.Table, block: pa.Table) -> pa.Table:
        networks = {
            name.as_py(): network_from_row(block, row)
            for row, name in enumerate(block[key])
        }
        batches = filter(len, shard.combine_chunks().to_batches())
        sums = [
            result
            for batch in batches
            for result in _iter_error_sums(batch, networks, key)
        ]
        return pa.Table.from_batches(sums, schema)

    def salt_and_group(
        df: DataFrame, hash_cols: Sequence[str], salt_col: str, replica_col: str
    ) -> GroupedData:
        salted = df.withColumn(salt_col, F.pmod(F.hash(*hash_cols), counts[salt_col]))
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(counts[replica_col] - 1)))
        )
        return repartition_by_keys(replicated, *counts).groupBy(*counts)

    counts = {
        "_shard": 1 + rows.count() // ROWS_PER_SHARD,
        "_block": 1 + models.agg(F.sum(weight_count())).first()[0] // BROADCAST_WEIGHTS,
    }
    shards = salt_and_group(rows, rows.columns, "_shard", "_block")
    blocks = salt_and_group(models, [key], "_block", "_shard")
    return shards.cogroup(blocks).applyInArrow(sum_errors, _error_schema(key))


def _iter_error_sums(
    rows: pa.RecordBatch, networks: Mapping[str, Network], key: str
) -> Iterator[pa.RecordBatch]:
    inputs = to_matrix(rows["features"])
    labels = rows["label"].to_numpy()
    groups = rows["series_id"].dictionary_encode()
    codes = groups.indices.to_numpy()
    for name, network in networks.items():
        errors = network.predict(inputs) - labels
        sums = {
            "series_id": groups.dictionary,
            key: pa.repeat(name, len(groups.dictionary)),
            "n_rows": np.bincount(codes),
            "squared_error": np.bincount(codes, errors * errors),
        }
        yield pa.record_batch(sums)


def _error_schema(key: str) -> str:
    return f"series_id STRING, {key} STRING, n_rows BIGINT, squared_error DOUBLE"
