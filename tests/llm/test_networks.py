"""Tests for the analytic gradients of both networks against finite differences."""

import numpy as np
import pytest

from supplytrace.llm.block_network import BlockNetwork
from supplytrace.llm.byte_network import WINDOW_SIZE, ByteNetwork


def assert_gradients(weights, gradients, loss_fn, rng):
    for name, values in weights.items():
        perturbation = rng.normal(size=values.shape) * (gradients[name] != 0) * 1e-7
        baseline_loss = loss_fn()
        values += perturbation
        assert perturbation.any() and loss_fn() - baseline_loss == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-2
        ), name


def test_byte_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(3, 4, rng)
    network.weights.update(
        {name: values.astype(float) for name, values in network.weights.items()}
    )
    windows = rng.integers(0, 256, (5, WINDOW_SIZE), np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    assert_gradients(
        network.weights, network.gradients(windows, labels), compute_loss, rng
    )


@pytest.fixture
def recurrent():
    rng = np.random.default_rng(0)
    initial_weights = BlockNetwork.untrained(6, rng).weights
    return BlockNetwork(
        {
            name: rng.normal(0, 0.3, values.shape)
            for name, values in initial_weights.items()
        }
    )


def test_block_network_gradients_match_finite_differences(recurrent):
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 7, 1])
    vectors = rng.normal(size=(11, 6))
    labels = rng.random(11) < 0.5

    def compute_loss():
        return -np.log(
            np.abs(recurrent.probabilities(vectors, lengths) - ~labels)
        ).mean()

    assert_gradients(
        recurrent.weights,
        recurrent.gradients(vectors, lengths, labels),
        compute_loss,
        rng,
    )


def test_block_affects_all_predictions_on_its_page_only(recurrent):
    vectors = np.zeros((9, 6))
    lengths = np.array([2, 5, 2])
    baseline = recurrent.probabilities(vectors, lengths)
    vectors[4] = 1
    assert list(
        np.flatnonzero(recurrent.probabilities(vectors, lengths) != baseline)
    ) == [2, 3, 4, 5, 6]
