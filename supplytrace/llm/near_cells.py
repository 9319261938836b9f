"""Pairwise comparison within a *cell*: a bounded group of documents processed by a single task.

Candidate pairs are first filtered using odd sketches, without reading any text. The remaining pairs are then
verified on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from supplytrace.llm.sketches import (
    MinHashConfig,
    compute_hamming_distances,
    hash_shingles,
)

# Band value for cells that do not correspond to a single LSH bucket.
ANY_BAND = 0


@dataclass(frozen=True)
class SimilarityConfig:
    """The Jaccard threshold, shingle size and MinHash settings used to compare documents."""

    threshold: Fraction
    shingle_words: int
    sketching: MinHashConfig

    def screen(self, cells: Iterable[Iterable]) -> Iterator[tuple]:
        """Yield the cell, node, component and nodes to verify against for each member of a candidate pair.

        A candidate pair is a ``left`` and a ``right`` member from different components with similar sketches.
        Pairs that share a bucket in an earlier band than the cell's are skipped, since that band's cell handles them.
        """
        max_distance = self.sketching.most_differing_bits(float(self.threshold))
        for members in map(list, cells):
            cell, band = members[0].cell, members[0].band
            nodes, components, is_left, is_right = np.array(
                [(m.node, m.component, m.left, m.right) for m in members]
            ).T
            sketches = np.frombuffer(
                b"".join(m.sketch for m in members), np.int64
            ).reshape(len(members), -1)
            buckets = np.array([m.buckets for m in members])
            left_indices = np.flatnonzero(is_left)
            right_indices = np.flatnonzero(is_right)
            candidate_pairs = np.nonzero(
                compute_hamming_distances(
                    sketches[left_indices], sketches[right_indices]
                )
                <= max_distance
            )
            src = left_indices[candidate_pairs[0]]
            dst = right_indices[candidate_pairs[1]]
            is_symmetric_duplicate = (is_right[src] & is_left[dst] == 1) & (src > dst)
            needs_comparison = (
                components[src] != components[dst]
            ) & ~is_symmetric_duplicate
            src = src[needs_comparison]
            dst = dst[needs_comparison]
            is_first_collision = (buckets[src, :band] != buckets[dst, :band]).all(
                axis=1
            )
            src = src[is_first_collision]
            dst = dst[is_first_collision]
            for index in {*src.tolist(), *dst.tolist()}:
                yield cell, members[index].node, members[index].component, nodes[
                    dst[src == index]
                ].tolist()

    def confirm(self, cells: Iterable[Iterable]) -> Iterator[tuple[int, int]]:
        """Yield the component pairs connected by verified matches, skipping pairs that are already connected."""
        for members in map(list, cells):
            shingle_sets = {
                member.node: hash_shingles(member.body, self.shingle_words)
                for member in members
            }
            component_by_node = {member.node: member.component for member in members}
            parents = {}
            for member in members:
                for candidate in member.partners.tolist():
                    low, high = sorted(
                        _root(parents, component_by_node[node])
                        for node in (member.node, candidate)
                    )
                    if low != high and self.linked(
                        shingle_sets[member.node], shingle_sets[candidate]
                    ):
                        parents[high] = low
            for high in list(parents):
                yield high, _root(parents, high)

    def linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the Jaccard similarity of two sets meets the threshold, using exact arithmetic."""
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return (
            intersection_size * self.threshold.denominator
            >= (len(left) + len(right) - intersection_size) * self.threshold.numerator
        )


def _root(parents: dict[int, int], component: int) -> int:
    root = component
    while root in parents:
        root = parents[root]
    if root != component:
        parents[component] = root
    return root
