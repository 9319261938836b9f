"""A bidirectional LSTM for sequence labelling, trained with backpropagation through time.

Sequences are concatenated without padding. Time step t processes all sequences longer than t, in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from supplytrace.llm.arrays import lengths_to_offsets
from supplytrace.llm.learning import Weights, optimize_with_adam, init_weights, sigmoid

EMBEDDING_SIZE = 24
STATE_SIZE = 12
SEQUENCES_PER_BATCH = 48
# Prevents overfitting to the words of individual examples.
WEIGHT_DECAY = 0.1
_DIRECTIONS = np.arange(2)[:, None]


class _StepCache(NamedTuple):
    """Element indices, previous states and cell activations for one time step in both directions."""

    elements: np.ndarray
    hidden: np.ndarray
    cell: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    squashed: np.ndarray


@dataclass(frozen=True)
class BlockNetwork:
    """Binary classifier that labels each element from its dense embedding and both LSTM hidden states."""

    weights: Weights

    @classmethod
    def untrained(cls, input_size: int, rng: np.random.Generator) -> BlockNetwork:
        """Create a randomly initialized network that predicts the positive class for every element."""
        return cls(
            {
                "embedding": init_weights(rng, 0.1, input_size, EMBEDDING_SIZE),
                "embedding_bias": np.zeros(EMBEDDING_SIZE, np.float32),
                "input": init_weights(rng, 0.2, 2, EMBEDDING_SIZE, 4 * STATE_SIZE),
                "recurrent": init_weights(rng, 0.2, 2, STATE_SIZE, 4 * STATE_SIZE),
                "gate_bias": np.zeros((2, 1, 4 * STATE_SIZE), np.float32),
                "output": np.zeros(EMBEDDING_SIZE + 2 * STATE_SIZE, np.float32),
                "output_bias": np.full(1, 0.1, np.float32),
            }
        )

    def train(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Minimize cross-entropy loss on ``examples``, which holds one (vectors, labels) pair per sequence."""

        def compute_batch_gradients() -> Weights:
            vectors, labels = zip(
                *(
                    examples[i]
                    for i in rng.integers(len(examples), size=SEQUENCES_PER_BATCH)
                )
            )
            return self.gradients(
                np.concatenate(vectors),
                np.array(list(map(len, labels))),
                np.concatenate(labels),
            )

        optimize_with_adam(
            self.weights, compute_batch_gradients, steps, rate=0.02, decay=WEIGHT_DECAY
        )

    def probabilities(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each element of sequences with the given ``lengths``."""
        return self._forward(vectors, lengths)[1]

    def gradients(
        self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss."""
        weights, step_caches = self.weights, []
        features, probabilities = self._forward(vectors, lengths, step_caches)
        embedded = features[:, :EMBEDDING_SIZE]
        d_logits = (probabilities - labels) / len(labels)
        d_features = d_logits[:, None] * weights["output"]
        d_states = np.stack(np.split(d_features[:, EMBEDDING_SIZE:], 2, axis=1))
        d_preactivations = np.zeros((2, len(vectors), 4 * STATE_SIZE), features.dtype)
        prev_hidden = np.zeros_like(d_states)
        d_hidden, d_cell = np.zeros((2, 2, len(lengths), STATE_SIZE), features.dtype)
        for step in reversed(step_caches):
            num_active = step.elements.shape[1]
            input_gate, forget_gate, output_gate = _split_gates(step.gates)
            d_output = d_hidden[:, :num_active] + d_states[_DIRECTIONS, step.elements]
            d_new_cell = d_cell[:, :num_active] + d_output * output_gate * (
                1 - step.squashed**2
            )
            d_gates = np.dstack(
                (
                    d_new_cell * step.candidate,
                    d_new_cell * step.cell,
                    d_output * step.squashed,
                )
            )
            d_candidate = d_new_cell * input_gate * (1 - step.candidate**2)
            d_preactivation = np.dstack(
                (d_gates * step.gates * (1 - step.gates), d_candidate)
            )
            (
                d_preactivations[_DIRECTIONS, step.elements],
                prev_hidden[_DIRECTIONS, step.elements],
            ) = (d_preactivation, step.hidden)
            d_hidden[:, :num_active], d_cell[:, :num_active] = (
                d_preactivation @ weights["recurrent"].mT,
                d_new_cell * forget_gate,
            )
        d_embedded = d_features[:, :EMBEDDING_SIZE] + (
            d_preactivations @ weights["input"].mT
        ).sum(axis=0)
        d_embedded *= 1 - embedded**2
        return {
            "embedding": vectors.T @ d_embedded,
            "embedding_bias": d_embedded.sum(axis=0),
            "input": embedded.T @ d_preactivations,
            "recurrent": prev_hidden.mT @ d_preactivations,
            "gate_bias": d_preactivations.sum(axis=1, keepdims=True),
            "output": d_logits @ features,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _forward(
        self,
        vectors: np.ndarray,
        lengths: np.ndarray,
        step_caches: list[_StepCache] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the output layer's input features and probabilities. Append each step to ``step_caches`` if given."""
        weights = self.weights
        embedded = np.tanh(vectors @ weights["embedding"] + weights["embedding_bias"])
        input_projection = embedded @ weights["input"] + weights["gate_bias"]
        states = np.zeros((2, len(vectors), STATE_SIZE), embedded.dtype)
        hidden = cell = np.zeros((2, len(lengths), STATE_SIZE), embedded.dtype)
        for indices in _iter_step_indices(lengths):
            hidden = hidden[:, : indices.shape[1]]
            cell = cell[:, : indices.shape[1]]
            preactivation = (
                input_projection[_DIRECTIONS, indices] + hidden @ weights["recurrent"]
            )
            gates = sigmoid(preactivation[..., :-STATE_SIZE])
            candidate = np.tanh(preactivation[..., -STATE_SIZE:])
            input_gate, forget_gate, output_gate = _split_gates(gates)
            new_cell = forget_gate * cell + input_gate * candidate
            cell_tanh = np.tanh(new_cell)
            if step_caches is not None:
                step_caches.append(
                    _StepCache(indices, hidden, cell, gates, candidate, cell_tanh)
                )
            hidden, cell = output_gate * cell_tanh, new_cell
            states[_DIRECTIONS, indices] = hidden
        features = np.hstack((embedded, *states))
        return features, sigmoid(features @ weights["output"] + weights["output_bias"])


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        gates[..., :STATE_SIZE],
        gates[..., STATE_SIZE:-STATE_SIZE],
        gates[..., -STATE_SIZE:],
    )


def _iter_step_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward element indices for each time step, longest sequence first."""
    offsets = lengths_to_offsets(lengths)
    order = np.argsort(-lengths, kind="stable")
    endpoints = np.stack((offsets[order], offsets[order + 1] - 1))
    directions = np.array([[1], [-1]])
    for step, num_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield endpoints[:, :num_active] + step * directions
