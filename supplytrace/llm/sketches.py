"""Word shingles, MinHash signatures, and the LSH bands and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples common to two sets
cancel when their sketches are XORed, so all bits are available to estimate the few that differ. This makes it
most precise for highly similar sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from supplytrace.llm.arrays import GOLDEN_RATIO_64, mix64, mark_run_starts

SHINGLES_PER_CHUNK = 512
# How many standard deviations a pair's estimate may fall below the threshold before it is pruned unverified.
MARGIN_STDDEVS = 5


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of ``shingle_size`` words.

    A text with fewer words forms one shingle. Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(len(words) - shingle_size + 1, 1)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(shingle_size, len(words))):
        shingles = (
            shingles * GOLDEN_RATIO_64 + word_hashes[offset : offset + num_shingles]
        )
    shingles = np.sort(shingles)
    return shingles[mark_run_starts(shingles)]


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH parameters. A pair with similarity s shares no band with probability (1 - s**rows)**bands.

    With the defaults, this false negative rate is 2 in a million at 0.75, and 5 in a billion at 0.8.
    """

    bands: int = 48
    rows: int = 5
    bits: int = 1024

    @property
    def samples(self) -> int:
        """The number of MinHash samples per set."""
        return self.bands * self.rows

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            mix64(
                np.arange(1, self.samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).astype(np.uint32)
            | 1
        )

    def minhash(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a set's MinHash signature: its minimum under each of ``samples`` permutations."""
        hashes = (mix64(shingles) >> 32).astype(np.uint32)[:, None]
        signature = np.full(self.samples, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
            np.minimum(
                signature,
                (hashes[start : start + SHINGLES_PER_CHUNK] * self._multipliers).min(
                    axis=0
                ),
                out=signature,
            )
        return signature

    def summarize(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH bucket per band and the odd sketch, packed into 64-bit words, for each signature row."""
        num_sets = len(signatures)
        sample_hashes = mix64(
            signatures.astype(np.uint64)
            | np.arange(self.samples, dtype=np.uint64) << 32
        )
        buckets = sample_hashes.reshape(num_sets, self.bands, self.rows).sum(axis=2)
        parities = np.zeros((num_sets, self.bits), np.uint8)
        for bit_positions in (sample_hashes % np.uint64(self.bits)).T:
            parities[np.arange(num_sets), bit_positions] ^= 1
        return buckets.view(np.int64), np.packbits(parities, axis=1).view(np.int64)

    def similarity(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between odd sketches."""
        parity_bias = np.maximum(1 - 2 * hamming_distances / self.bits, 1e-9)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(parity_bias), 0)

    def most_differing_bits(self, threshold: float) -> int:
        """Return the maximum Hamming distance at which a pair may still meet the similarity ``threshold``."""
        symmetric_diff_size = 2 * self.samples * (1 - threshold)
        scaled_load = 4 * symmetric_diff_size / self.bits
        sketch_variance = (
            self.bits
            * (math.expm1(scaled_load) - scaled_load)
            / (4 * self.samples) ** 2
        )
        sampling_variance = threshold * (1 - threshold) / self.samples
        min_similarity = threshold - MARGIN_STDDEVS * math.sqrt(
            sampling_variance + sketch_variance
        )
        return (
            int(
                np.count_nonzero(
                    self.similarity(np.arange(self.bits + 1)) >= min_similarity
                )
            )
            - 1
        )


def compute_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the sketches in ``left`` and those in ``right``."""
    return np.bitwise_count((left[:, None] ^ right[None]).view(np.uint64)).sum(axis=2)
