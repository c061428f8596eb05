from dataclasses import replace

import numpy as np
import pytest

from tests.builders import make_seasonal_volumes
from tillwatch.forecasting.network import Adam, Network, TrainingSettings

SMALL_SETTINGS = TrainingSettings(
    units=(5, 4, 3), epochs=30, batch_size=16, learning_rate=0.02
)


@pytest.fixture
def rows() -> tuple[np.ndarray, np.ndarray]:
    inputs = np.random.default_rng(0).random((200, 3))
    return inputs, inputs[:, 0] * inputs[:, 2]


def test_gradients_match_finite_differences(rows):
    inputs, labels = (array[:7] for array in rows)
    rng = np.random.default_rng(1)
    network = Network(
        [rng.normal(size=m.shape) for m in Network.untrained(3, SMALL_SETTINGS).weights]
    )
    gradients = network.gradients(inputs, labels)

    for matrix, gradient in zip(network.weights, gradients, strict=True):
        for index in np.ndindex(matrix.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                matrix[index] += delta
                losses.append(np.mean((network.predict(inputs) - labels) ** 2))
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("size", [1, 1e6])
def test_gradient_sum_matches_full_batch_even_with_saturated_gates(rows, size):
    inputs, labels = rows[0] * size, rows[1]
    network = Network.untrained(3, SMALL_SETTINGS)
    expected = np.concatenate(network.gradients(inputs, labels), axis=None) * len(
        labels
    )
    np.testing.assert_allclose(
        network.gradient_sum(inputs, labels), expected, atol=1e-14 * size
    )


def test_unit_masked_by_dropout_has_zero_gradient(rows):
    inputs, labels = rows
    mask = np.ones((4, len(labels)))
    mask[1] = 0
    gradients = Network.untrained(3, SMALL_SETTINGS).gradients(
        inputs, labels, (None, mask, None)
    )
    has_gradient = gradients[1].any(axis=1).reshape(3, 4)
    assert has_gradient.tolist() == [[True, False, True, True]] * 3


def test_first_optimizer_step_changes_each_weight_by_learning_rate(rows):
    one_step_settings = replace(
        SMALL_SETTINGS, epochs=1, batch_size=200, dropout=(0, 0, 0)
    )
    initial_network = Network.untrained(3, SMALL_SETTINGS)
    weight_delta = (
        initial_network.fitted(*rows, one_step_settings).weights[-1]
        - initial_network.weights[-1]
    )
    np.testing.assert_allclose(
        weight_delta, -0.02 * np.sign(initial_network.gradients(*rows)[-1]), rtol=0.05
    )


def test_training_converges_deterministically_without_mutating_initial_network(rows):
    inputs, labels = rows
    initial_network = Network.untrained(3, SMALL_SETTINGS)
    first, second = (
        initial_network.fitted(inputs, labels, SMALL_SETTINGS).predict(inputs)
        for _ in range(2)
    )
    assert np.mean((first - labels) ** 2) < 0.2 * labels.var()
    assert first.tolist() == second.tolist()


def test_default_settings_fit_a_200_row_series():
    volumes = make_seasonal_volumes(214, 1) / 2000
    inputs = np.column_stack([volumes[14 - lag : -lag] for lag in (14, 7, 1)])
    labels = volumes[14:]
    settings = TrainingSettings()
    network = Network.untrained(3, settings).fitted(inputs, labels, settings)
    assert sum(matrix.size for matrix in network.weights) == 10_681
    assert np.mean((network.predict(inputs) - labels) ** 2) < 0.1 * labels.var()


@pytest.mark.parametrize(("n_rows", "per_epoch"), [(1, 1), (16, 1), (200, 13)])
def test_training_runs_configured_epochs_for_any_series_length(
    rows, monkeypatch, n_rows, per_epoch
):
    steps = []
    monkeypatch.setattr(Adam, "step", steps.append)
    Network.untrained(3, SMALL_SETTINGS).fitted(
        *(array[:n_rows] for array in rows), SMALL_SETTINGS
    )
    assert len(steps) == SMALL_SETTINGS.epochs * per_epoch


def test_predictions_are_independent_of_batch_size(rows):
    network = Network.untrained(3, TrainingSettings())
    batch_predictions = network.predict(rows[0])
    assert [
        network.predict(row[None])[0] for row in rows[0]
    ] == batch_predictions.tolist()
    assert network.predict(rows[0][:0]).shape == (0,)
