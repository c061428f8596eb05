"""Serialise networks to and from table rows.

A layer's kernel is indexed ``[input][column]``, and its columns are four equal blocks: the input,
forget, candidate and output gates. The forget gate has no effect on a single time step.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.forecasting.network import Network
from tillwatch.functions.scaling import MODEL_INPUTS
from tillwatch.sources.stored import TransactionalTable

LAYER_COLUMNS = [(f"kernel_{number}", f"bias_{number}") for number in (1, 2, 3)]
WEIGHT_COLUMNS = [
    *(name for layer in LAYER_COLUMNS for name in layer),
    "dense_kernel",
    "dense_bias",
]


class ModelTable(TransactionalTable):
    """A table with one network per row. Rows are wide, so files and read batches are kept small."""

    write_options = {"maxRecordsPerFile": "256", "parquet.enable.dictionary": "false"}


def network_from_row(models: pa.Table | pa.RecordBatch, row_index: int = 0) -> Network:
    """Deserialise a network from the weight columns of one row."""
    weights = []
    for kernel_name, bias_name in LAYER_COLUMNS:
        bias = models[bias_name][row_index].values.to_numpy()
        kernel = (
            models[kernel_name][row_index]
            .values.flatten()
            .to_numpy()
            .reshape(-1, len(bias))
        )
        in_gate, _, candidate, out_gate = np.split(np.column_stack([kernel.T, bias]), 4)
        weights.append(
            np.ascontiguousarray(np.concatenate([in_gate, out_gate, candidate]))
        )
    dense = [
        *models["dense_kernel"][row_index].as_py(),
        models["dense_bias"][row_index].as_py(),
    ]
    return Network([*weights, np.array([dense])])


def append_weight_columns(row: pa.Table, network: Network) -> pa.Table:
    """Append the weight columns of ``network`` to a single-row table."""
    for (kernel_name, bias_name), layer in zip(LAYER_COLUMNS, network.weights):
        in_gate, out_gate, candidate = np.split(layer, 3)
        *kernel, bias = np.concatenate(
            [in_gate, np.zeros_like(in_gate), candidate, out_gate]
        ).T
        row = row.append_column(kernel_name, pa.array([kernel]))
        row = row.append_column(bias_name, pa.array([bias]))
    *dense_kernel, dense_bias = network.weights[-1][0]
    row = row.append_column("dense_kernel", pa.array([dense_kernel]))
    return row.append_column("dense_bias", pa.array([dense_bias]))


def from_layer_weights(name: str, arrays: Sequence[np.ndarray]) -> tuple:
    """Build a ``forecast_models`` row from the weights of an externally trained network.

    ``arrays`` are in the order of Keras' ``get_weights``: kernel, recurrent kernel and bias of each
    LSTM layer, then the kernel and bias of the output layer.
    """
    *lstm, dense_kernel, dense_bias = arrays
    if len(lstm) != 3 * len(LAYER_COLUMNS):
        raise ValueError(
            f"Model {name!r} does not have three LSTM layers and one output layer."
        )
    layers = [array.tolist() for pair in zip(lstm[0::3], lstm[2::3]) for array in pair]
    return name, *layers, dense_kernel.ravel().tolist(), dense_bias.item()


def weight_count() -> Column:
    """Return the number of parameters in a row's kernels and biases."""
    layer_sizes = [
        f"(size({kernel}) + 1L) * size({bias})" for kernel, bias in LAYER_COLUMNS
    ]
    return F.expr(" + ".join([*layer_sizes, "size(dense_kernel) + 1"]))


def has_valid_shapes(n_inputs: int = len(MODEL_INPUTS)) -> Column:
    """Check that every kernel is rectangular and matches the previous layer's output size."""
    input_dims = [F.lit(n_inputs), *[F.size(bias) / 4 for _, bias in LAYER_COLUMNS]]
    checks = [F.size("dense_kernel") == input_dims[-1]]
    for (kernel, bias), input_dim in zip(LAYER_COLUMNS, input_dims):
        row_lengths = F.array_distinct(F.transform(kernel, F.size))
        checks += [F.size(kernel) == input_dim, row_lengths == F.array(F.size(bias))]
    return reduce(operator.and_, checks).eqNullSafe(True)


def check_shapes(models: DataFrame) -> None:
    """Raise ``ValueError``, naming the model, if any of ``models`` has mismatched layer shapes."""
    invalid_model = models.where(~has_valid_shapes()).select("model_name").first()
    if invalid_model:
        raise ValueError(
            f"The layers of model {invalid_model.model_name!r} do not fit together."
        )
