"""A byte-level convolutional classifier: embedding, filters of several widths, max pooling and softmax.

Texts are split into fixed-size windows that overlap just enough to apply every filter at every position.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from supplytrace.llm.arrays import lengths_to_segment_ids, concat_ranges
from supplytrace.llm.learning import Weights, optimize_with_adam, init_weights, softmax

FILTER_WIDTHS = (2, 3, 4)
EMBEDDING_SIZE = 8
STRIDE = 128
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
WINDOW_SIZE = STRIDE + MAX_FILTER_WIDTH - 1
# Pads a window past the end of its text. This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF
WINDOWS_PER_BATCH = 64
# Fraction of training windows to truncate, so that the network also learns to classify short texts.
TRUNCATION_RATE = 0.3
LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Windows(NamedTuple):
    """Each window's bytes, source text index, and length in bytes excluding overlap and padding."""

    data: np.ndarray
    text: np.ndarray
    length: np.ndarray


def split_into_windows(data: np.ndarray, offsets: np.ndarray) -> Windows:
    """Split the concatenated texts in ``data`` into windows, lowercasing ASCII letters."""
    window_counts = -(-np.diff(offsets) // STRIDE)
    text_ids = lengths_to_segment_ids(window_counts)
    starts = offsets[text_ids] + STRIDE * concat_ranges(0, window_counts)
    remaining = offsets[text_ids + 1] - starts
    windows = sliding_window_view(
        np.pad(LOWERCASE_TABLE[data], (0, WINDOW_SIZE)), WINDOW_SIZE
    )[starts]
    return Windows(
        _pad_windows(windows, remaining), text_ids, np.minimum(remaining, STRIDE)
    )


def _pad_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(
        np.arange(WINDOW_SIZE) < lengths[:, None], windows, np.uint8(PAD_BYTE)
    )


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN. Filters are columns of one matrix, and ``mask`` zeroes the rows beyond each filter's width."""

    weights: Weights
    mask: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> ByteNetwork:
        """Create a randomly initialized network."""
        widths = np.repeat(FILTER_WIDTHS, filters_per_width)
        mask = (
            np.arange(MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None]
            < widths * EMBEDDING_SIZE
        )
        weights = {
            "embedding": init_weights(rng, 0.5, 256, EMBEDDING_SIZE),
            "filters": init_weights(rng, 0.2, *mask.shape) * mask,
            "filter_bias": np.zeros(len(widths), np.float32),
            "output": init_weights(rng, 0.1, len(widths), num_classes),
            "output_bias": np.zeros(num_classes, np.float32),
        }
        return cls(weights, mask)

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Minimize cross-entropy loss using class-balanced batch sampling."""
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = iter(
            rng.choice(
                len(labels),
                (steps, WINDOWS_PER_BATCH),
                p=sample_weights / sample_weights.sum(),
            )
        )

        def compute_batch_gradients() -> Weights:
            batch = next(batches)
            lengths = np.where(
                rng.random(len(batch)) < TRUNCATION_RATE,
                rng.integers(2, 48, len(batch)),
                WINDOW_SIZE,
            )
            return self.gradients(_pad_windows(windows[batch], lengths), labels[batch])

        optimize_with_adam(self.weights, compute_batch_gradients, steps, rate=0.03)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        pooled = np.empty(
            (len(windows), self.mask.shape[1]), self.weights["filters"].dtype
        )
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            pooled[batch] = self._convolve(windows[batch])[2].max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute mean cross-entropy gradients. Max pooling routes them only to each filter's argmax position."""
        ngrams, patches, feature_maps = self._convolve(windows)
        argmax_indices = feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        features, d_logits = self._classify(feature_maps.max(axis=0))
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_pooled = d_logits @ self.weights["output"].T * (features > 0)
        d_embedded = (d_pooled[:, :, None] * self.weights["filters"].T).reshape(
            -1, EMBEDDING_SIZE
        )
        argmax_bytes = ngrams[argmax_indices].ravel()
        return {
            "embedding": np.column_stack(
                [np.bincount(argmax_bytes, d_column, 256) for d_column in d_embedded.T]
            ),
            "filters": np.einsum("wfp,wf->pf", patches[argmax_indices], d_pooled)
            * self.mask,
            "filter_bias": d_pooled.sum(axis=0),
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and the feature maps, indexed by position and window."""
        ngrams = sliding_window_view(windows.T, MAX_FILTER_WIDTH, axis=0)
        patches = (
            self.weights["embedding"]
            .take(ngrams, axis=0)
            .reshape(STRIDE * len(windows), -1)
        )
        output_shape = STRIDE, len(windows), -1
        return (
            ngrams,
            patches.reshape(output_shape),
            (patches @ self.weights["filters"]).reshape(output_shape),
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        return features, softmax(
            features @ self.weights["output"] + self.weights["output_bias"]
        )
