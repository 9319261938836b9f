"""Activation functions, weight initialization and the optimizer shared by the two small neural networks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

# Adam's decay rates for the first and second moment estimates (Kingma and Ba, 2015).
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Sample float32 weights from a zero-mean normal distribution."""
    return rng.normal(0, scale, shape).astype(np.float32)


def optimize_with_adam(
    weights: Weights,
    compute_gradients: Callable[[], Weights],
    steps: int,
    rate: float,
    decay: float = 0,
) -> None:
    """Update ``weights`` in place using Adam with weight decay ``decay``. The learning rate decays linearly to zero."""
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        learning_rate = rate * (1 - (step - 1) / steps)
        step_size = (
            learning_rate * (1 - ADAM_BETA2**step) ** 0.5 / (1 - ADAM_BETA1**step)
        )
        for name, gradient in compute_gradients().items():
            first_moments[name] += (1 - ADAM_BETA1) * (gradient - first_moments[name])
            second_moments[name] += (1 - ADAM_BETA2) * (
                gradient**2 - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
                + learning_rate * decay * weights[name]
            )
