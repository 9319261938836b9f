"""Maximum inner product search using a kd-tree over Gaussian random projections (SRS: Sun et al., 2014).

An extra coordinate maps all vectors onto a sphere, where maximizing the inner product minimizes the distance.
Gaussian projections are 2-stable: a squared distance after projecting to m dimensions is the true one times a
chi-square variable with m degrees of freedom. The search therefore terminates early once the next leaf's projected
distance is large enough, relative to the k-th best true distance, that a better vector is unlikely to remain.
"""

from __future__ import annotations

import io
import math
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np

from supplytrace.llm.arrays import latest, lengths_to_offsets, mark_run_starts

LEAF_SIZE = 32
# A generous bound on the rounding difference between a matrix product and the sequential sum reported as the score.
ROUNDING_TOLERANCE = 1e-9


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at ``probability``. The degrees of freedom, ``dof``, must be even."""

    def cdf(value: float) -> float:
        return 1 - math.exp(-value / 2) * sum(
            (value / 2) ** i / math.factorial(i) for i in range(dof // 2)
        )

    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class Matches(NamedTuple):
    """Parallel arrays with each match's query index within its block, vector id and inner product."""

    query: np.ndarray
    id: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class ProjectedTree:
    """Vectors stored in leaf order, with each leaf's offset and its bounding box in the projected space."""

    ids: np.ndarray
    vectors: np.ndarray
    radius: np.ndarray
    projection: np.ndarray
    leaf_offsets: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, dimensions: int, seed: int
    ) -> ProjectedTree:
        """Project the vectors to ``dimensions`` and recursively split them at the median of the widest axis."""
        squared_norms = (vectors**2).sum(axis=1)
        projection = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1] + 1, dimensions)
        )
        points = (
            np.column_stack((vectors, np.sqrt(squared_norms.max() - squared_norms)))
            @ projection
        )
        leaves = _split_into_leaves(points, np.argsort(ids, kind="stable"))
        order = np.concatenate(leaves)
        offsets = lengths_to_offsets(list(map(len, leaves)))
        bounds = (
            ufunc.reduceat(points[order], offsets[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        return cls(
            ids[order],
            vectors[order],
            np.sqrt(squared_norms.max()),
            projection,
            offsets,
            *bounds,
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree in numpy's ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(buffer, *astuple(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, serialized: bytes) -> ProjectedTree:
        """Deserialize a tree written by :meth:`to_bytes`."""
        return cls(*np.load(io.BytesIO(serialized)).values())

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, confidence: float
    ) -> tuple[Matches, int]:
        """Return each query's top ``k`` matches, excluding its own id, and the number of pairs verified.

        Each query visits leaves in order of projected distance, in batches that double in size, and checks the
        stopping condition after each batch. All queries that visit a leaf in a batch share one matrix product.
        """
        query_norms = np.sqrt((queries**2).sum(axis=1))
        distances = self._leaf_distances(
            queries * (self.radius / query_norms)[:, None] @ self.projection[:-1]
        )
        leaf_rank = distances.argsort(axis=1).argsort(axis=1)
        quantile = chi_square_quantile(confidence, self.projection.shape[1])
        top_k = Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        kth_score = np.full(len(queries), -np.inf)
        num_verified = 0
        start_rank = 0
        while True:
            kth_distance = (
                2
                * self.radius
                * (self.radius * (1 + ROUNDING_TOLERANCE) - kth_score / query_norms)
            )
            visit_mask = (
                (start_rank <= leaf_rank)
                & (leaf_rank <= 2 * start_rank)
                & (distances <= quantile * kth_distance[:, None])
            )
            if not visit_mask.any():
                return top_k, num_verified
            min_scores = kth_score - ROUNDING_TOLERANCE * self.radius * query_norms
            leaves = np.flatnonzero(visit_mask.any(axis=0))
            leaf_matches = [
                self._verify(
                    leaf,
                    np.flatnonzero(visit_mask[:, leaf]),
                    query_ids,
                    queries,
                    min_scores,
                )
                for leaf in leaves
            ]
            top_k, rank = _select_top_k(
                Matches(*map(np.concatenate, zip(top_k, *leaf_matches))), k
            )
            kth_score[top_k.query[rank == k - 1]] = top_k.score[rank == k - 1]
            num_verified += int(visit_mask.sum(axis=0) @ np.diff(self.leaf_offsets))
            start_rank = 2 * start_rank + 1

    def _leaf_distances(self, points: np.ndarray) -> np.ndarray:
        """Compute the squared distance from every point to every leaf's bounding box."""
        distances = np.zeros((len(points), len(self.lows)))
        for coordinate, low, high in zip(
            points.T[:, :, None], self.lows.T, self.highs.T
        ):
            distances += (coordinate - np.clip(coordinate, low, high)) ** 2
        return distances

    def _verify(
        self,
        leaf: int,
        active_indices: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
    ) -> Matches:
        start, end = self.leaf_offsets[leaf : leaf + 2]
        meets_threshold = (
            queries[active_indices] @ self.vectors[start:end].T
            >= min_scores[active_indices, None]
        )
        query_indices, vector_indices = np.nonzero(
            meets_threshold & (query_ids[active_indices, None] != self.ids[start:end])
        )
        query_indices = active_indices[query_indices]
        vector_indices = start + vector_indices
        # Sum sequentially so that identical vectors get identical scores, regardless of where they are stored.
        return Matches(
            query_indices,
            self.ids[vector_indices],
            np.cumsum(queries[query_indices] * self.vectors[vector_indices], axis=1)[
                :, -1
            ].copy(),
        )


def _split_into_leaves(points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    if len(indices) <= LEAF_SIZE:
        return [indices]
    split_axis = np.ptp(points[indices], axis=0).argmax()
    halves = np.array_split(
        indices[np.argsort(points[indices, split_axis], kind="stable")], 2
    )
    return [leaf for half in halves for leaf in _split_into_leaves(points, half)]


def _select_top_k(matches: Matches, k: int) -> tuple[Matches, np.ndarray]:
    order = np.lexsort((matches.id, -matches.score, matches.query))
    rank = np.arange(len(order)) - latest(mark_run_starts(matches.query[order]))
    return Matches(*(values[order[rank < k]] for values in matches)), rank[rank < k]
