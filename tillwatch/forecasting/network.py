"""NumPy implementation of the forecasting network: three LSTM layers and a linear output.

An input is a single time step from zero state, so the recurrent weights and the forget gate have
no effect and a layer reduces to ``sigmoid(o) * tanh(sigmoid(i) * tanh(c))`` (Hochreiter and
Schmidhuber 1997). Only the input, output and candidate gates are held in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate

import numpy as np

# Adam's decay rates and numerical stability constant (Kingma and Ba 2015).
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-7

# Predict in fixed-size blocks. A block fits in the CPU cache, and a row's floating-point rounding
# does not depend on the size of the Spark batch it arrives in.
BLOCK_ROWS = 64
GRADIENT_BLOCK_ROWS = 128

# One multiplicative dropout mask per layer output, or None for no dropout.
DropoutMasks = Sequence[np.ndarray | None]
NO_DROPOUT = (None, None, None)


@dataclass(frozen=True)
class TrainingSettings:
    """Architecture and training hyperparameters. ``dropout`` holds one rate per layer output.

    With ``decay``, the learning rate decays linearly to zero, which helps short runs converge.
    """

    units: tuple[int, int, int] = (90, 30, 15)
    dropout: tuple[float, float, float] = (0.0, 0.1, 0.05)
    epochs: int = 100
    batch_size: int = 1
    learning_rate: float = 0.001
    decay: bool = False
    seed: int = 42


@dataclass
class Network:
    """Weight matrices, one per layer and one for the output, each with its bias as last column.

    A layer's rows are its input, output and candidate gates, in that order.
    """

    weights: list[np.ndarray]

    @classmethod
    def untrained(
        cls, n_inputs: int, settings: TrainingSettings, output_bias: float = 0.0
    ) -> Network:
        """Initialise Glorot-uniform kernels and zero LSTM biases. Fan-out counts all four gates.

        Set ``output_bias`` to the target mean to avoid spending training steps learning it.
        """
        rng = np.random.default_rng(settings.seed)
        fan_ins = (n_inputs, *settings.units)
        output_dims = [(3 * units, 4 * units) for units in settings.units] + [(1, 1)]
        weights = []
        for fan_in, (n_rows, fan_out) in zip(fan_ins, output_dims):
            limit = np.sqrt(6 / (fan_in + fan_out))
            kernel = rng.uniform(-limit, limit, (n_rows, fan_in))
            weights.append(np.column_stack([kernel, np.zeros(n_rows)]))
        weights[-1][0, -1] = output_bias
        return cls(weights)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return one prediction per row of ``inputs``."""
        padded = np.pad(
            _append_bias_column(inputs), ((0, -len(inputs) % BLOCK_ROWS), (0, 0))
        )
        blocks = padded.reshape(-1, BLOCK_ROWS, padded.shape[1])
        propagator = _BlockPropagator(self, BLOCK_ROWS)
        outputs = np.empty(blocks.shape[:2])
        for block, block_output in zip(blocks, outputs):
            block_output[:] = propagator.forward(block)[0]
        return outputs.ravel()[: len(inputs)]

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray, masks: DropoutMasks = NO_DROPOUT
    ) -> list:
        """Return the gradient of the mean squared error, shaped like ``weights``."""
        gradient = _BlockPropagator(self, len(labels)).gradient(
            _append_bias_column(inputs), labels, masks
        )
        return _unflatten(self.weights, gradient)

    def gradient_sum(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the flattened gradient of the sum of squared errors over any number of rows."""
        total = np.zeros(sum(matrix.size for matrix in self.weights))
        rows = _append_bias_column(inputs)
        get_propagator = cache(partial(_BlockPropagator, self, by_powers=True))
        with np.errstate(over="ignore"):
            for start in range(0, len(labels), GRADIENT_BLOCK_ROWS):
                block = slice(start, start + GRADIENT_BLOCK_ROWS)
                n_rows = len(labels[block])
                total += (
                    get_propagator(n_rows).gradient(rows[block], labels[block]) * n_rows
                )
        return total

    def fitted(
        self, inputs: np.ndarray, labels: np.ndarray, settings: TrainingSettings
    ) -> Network:
        """Return a copy trained further with Adam on shuffled batches, in single precision."""
        rng = np.random.default_rng(settings.seed)
        rows = _append_bias_column(inputs.astype(np.float32))
        labels = labels.astype(np.float32)
        steps_per_epoch = math.ceil(len(labels) / settings.batch_size)
        adam = Adam(self, settings, steps_per_epoch, np.float32)
        get_propagator = cache(partial(_BlockPropagator, adam.network))
        for batch in _iter_batch_indices(
            len(labels), steps_per_epoch, settings.epochs, rng
        ):
            masks = [
                _make_dropout_mask((len(layer) // 3, len(batch)), rate, rng)
                for layer, rate in zip(self.weights, settings.dropout)
            ]
            adam.step(
                get_propagator(len(batch)).gradient(
                    rows.take(batch, 0), labels[batch], masks
                )
            )
        return Network([matrix.astype(np.float64) for matrix in adam.network.weights])


class _BlockPropagator:
    """Runs forward and backward passes on blocks of ``n_rows`` using preallocated buffers.

    Allocating arrays for each block costs as much as the arithmetic, so buffers are reused and a
    result is valid only until the next call. Rows and activations end in a constant 1 for the bias.
    """

    def __init__(self, network: Network, n_rows: int, by_powers: bool = False):
        *kernels, self.dense = network.weights
        self.flat = np.empty(
            sum(matrix.size for matrix in network.weights), self.dense.dtype
        )
        *gradients, self.dense_gradient = _unflatten(network.weights, self.flat)
        layer_cls = _Exp2Layer if by_powers else _LayerBuffers
        self.layers = [
            layer_cls(*args, n_rows)
            for args in zip(kernels, network.weights[1:], gradients)
        ]

    def forward(self, rows: np.ndarray, masks: DropoutMasks = NO_DROPOUT) -> np.ndarray:
        x = rows.T
        for layer, mask in zip(self.layers, masks):
            x = layer.forward(x, mask)
        return self.dense @ x

    def gradient(
        self, rows: np.ndarray, labels: np.ndarray, masks: DropoutMasks = NO_DROPOUT
    ):
        """Return the flattened gradient of the mean squared error."""
        grad = (self.forward(rows, masks) - labels) * (2 / len(labels))
        np.matmul(grad, self.layers[-1].output.T, self.dense_gradient)
        for layer, mask in zip(self.layers[::-1], masks[::-1]):
            grad = layer.backward(grad, mask)
        return self.flat


class _LayerBuffers:
    """Activation and gradient buffers for one layer, with one column per row of the block."""

    def __init__(
        self,
        weights: np.ndarray,
        next_weights: np.ndarray,
        gradient: np.ndarray,
        n_rows: int,
    ):
        units, dtype = len(weights) // 3, weights.dtype
        self.weights = weights
        self.above = next_weights.T[:-1]
        self.gradient = gradient
        self.one = np.array(1, dtype)
        self.half = np.array(0.5, dtype)
        gates, gate_grads, scratch = np.empty((3, 3, units, n_rows), dtype)
        self.gates = gates.reshape(-1, n_rows)
        self.slopes = gate_grads.reshape(-1, n_rows)
        self.sigmoids = gates[:2]
        self.sigmoid_slopes = gate_grads[:2]
        self.in_gate, self.out_gate, self.candidate = gates
        self.in_slope, self.out_slope, self.candidate_slope = gate_grads
        self.cell, self.passed, self.admitted = scratch
        self.output = np.ones((units + 1, n_rows), dtype)
        self.x, self.hidden = None, self.output[:-1]

    def forward(self, x: np.ndarray, mask: np.ndarray | None) -> np.ndarray:
        self.x = x
        self.activate()
        np.multiply(self.out_gate, self.cell, self.hidden)
        if mask is not None:
            self.hidden *= mask
        return self.output

    def activate(self) -> None:
        np.matmul(self.weights, self.x, self.gates)
        # sigmoid(z) = (1 + tanh(z / 2)) / 2, so one tanh call covers all gates and never overflows.
        self.sigmoids *= self.half
        np.tanh(self.gates, self.gates)
        self.sigmoids += self.one
        self.sigmoids *= self.half
        np.tanh(np.multiply(self.in_gate, self.candidate, self.cell), self.cell)

    def backward(
        self, upstream_grad: np.ndarray, mask: np.ndarray | None
    ) -> np.ndarray:
        """Fill ``gradient`` and return the gate gradients. Overwrites the forward activations."""
        one = self.one
        cell = self.cell
        candidate = self.candidate
        cell_grad = np.matmul(self.above, upstream_grad, self.passed)
        cell_grad *= self.out_gate
        if mask is not None:
            cell_grad *= mask
        candidate_grad = np.subtract(one, np.square(cell, self.admitted), self.admitted)
        candidate_grad *= cell_grad
        candidate_grad *= self.in_gate
        np.subtract(
            one, np.square(candidate, self.candidate_slope), self.candidate_slope
        )
        self.candidate_slope *= candidate_grad
        np.subtract(one, self.sigmoids, self.sigmoid_slopes)
        self.in_slope *= np.multiply(candidate_grad, candidate, candidate)
        self.out_slope *= np.multiply(cell_grad, cell, cell)
        np.matmul(self.slopes, self.x.T, self.gradient)
        return self.slopes


class _Exp2Layer(_LayerBuffers):
    """A fixed-weight layer that activates with exp2, which is cheaper than tanh in float64.

    Uses tanh(z) = 2 * sigmoid(2 * z) - 1. If exp2 overflows, the result is the correct limit.
    """

    def __init__(
        self,
        weights: np.ndarray,
        next_weights: np.ndarray,
        gradient: np.ndarray,
        n_rows: int,
    ):
        exponent_scales = np.repeat([-1, -1, -2], len(weights) // 3) / math.log(2)
        super().__init__(
            weights * exponent_scales[:, None], next_weights, gradient, n_rows
        )

    def activate(self) -> None:
        np.exp2(np.matmul(self.weights, self.x, self.gates), self.gates)
        self.gates += self.one
        np.divide(self.one, self.sigmoids, self.sigmoids)
        np.divide(2.0, self.candidate, self.candidate)
        self.candidate -= self.one
        np.multiply(self.in_gate, self.candidate, self.cell)
        self.cell *= -2 / math.log(2)
        np.exp2(self.cell, self.cell)
        self.cell += self.one
        np.divide(2.0, self.cell, self.cell)
        self.cell -= self.one


class Adam:
    """Optimises ``network``, a copy of ``start``. Restore ``moments`` and ``n_steps`` to resume."""

    def __init__(
        self,
        start: Network,
        settings: TrainingSettings,
        steps_per_epoch: int,
        dtype: type = float,
    ):
        self._flat = np.concatenate(start.weights, axis=None, dtype=dtype)
        self.network = Network(_unflatten(start.weights, self._flat))
        self.moments = np.zeros((2, len(self._flat)), dtype)
        self.n_steps = 0
        self._settings = settings
        self._all_steps = settings.epochs * steps_per_epoch
        self._scratch = np.empty_like(self._flat), np.empty_like(self._flat)

    def step(self, gradient: np.ndarray) -> None:
        first_moment = self.moments[0]
        second_moment = self.moments[1]
        update, denom = self._scratch
        first_moment += np.multiply(
            np.subtract(gradient, first_moment, update), 1 - BETA_1, update
        )
        np.subtract(np.square(gradient, update), second_moment, update)
        second_moment += np.multiply(update, 1 - BETA_2, update)
        step_size = self._settings.learning_rate
        if self._settings.decay:
            step_size *= 1 - self.n_steps / self._all_steps
        self.n_steps += 1
        step_size *= (1 - BETA_2**self.n_steps) ** 0.5 / (1 - BETA_1**self.n_steps)
        np.add(np.sqrt(second_moment, denom), EPSILON, denom)
        self._flat -= np.divide(
            np.multiply(first_moment, step_size, update), denom, update
        )


def _unflatten(matrices: Sequence[np.ndarray], flat: np.ndarray) -> list[np.ndarray]:
    """Split ``flat`` into consecutive views shaped like ``matrices``."""
    ends = accumulate(matrix.size for matrix in matrices)
    return [flat[end - m.size : end].reshape(m.shape) for m, end in zip(matrices, ends)]


def _append_bias_column(inputs: np.ndarray) -> np.ndarray:
    return np.concatenate([inputs, np.ones((len(inputs), 1), inputs.dtype)], axis=1)


def _iter_batch_indices(
    n_rows: int, steps_per_epoch: int, epochs: int, rng: np.random.Generator
):
    """Yield each batch's row indices. Sizes are balanced to avoid a small, noisy final batch."""
    for _ in range(epochs):
        yield from np.array_split(rng.permutation(n_rows), steps_per_epoch)


def _make_dropout_mask(shape: tuple[int, int], rate: float, rng: np.random.Generator):
    if not rate:
        return None
    keep_mask = rng.random(shape, np.float32) >= rate
    return keep_mask.astype(np.float32) / np.float32(1 - rate)
