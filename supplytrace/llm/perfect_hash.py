"""A minimal perfect hash function for 128-bit keys, using about three bits per key (Limasset et al., 2017).

Each level is a bit array in which a bit is set if exactly one key hashes to it. Colliding keys are rehashed at
the next level. A key's slot is the rank of its bit, that is, the number of set bits before it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from supplytrace.llm.arrays import mix64, lengths_to_offsets

KEYS_PER_WORD = 32
# Distinct keys are all placed long before this level, so reaching it indicates duplicate keys.
MAX_LEVELS = 200
NO_SLOT = -1


@dataclass(frozen=True)
class PerfectHash:
    """The bit arrays of all levels concatenated as 64-bit ``words``, and the number of words in each level."""

    words: np.ndarray
    level_words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for distinct ``keys``, given as rows of two uint64 values."""
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("The keys are not distinct.")
            num_bits = -(-len(keys) // KEYS_PER_WORD) * 64
            bit_positions = _hash_to_bit_positions(keys, len(levels), num_bits)
            is_unique = np.bincount(bit_positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bit_positions]]
        return cls(
            np.concatenate([np.empty(0, np.uint64), *levels]),
            np.array(list(map(len, levels)), np.int64),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key.

        The n known keys map to unique slots from 0 to n - 1. Unknown keys map to an arbitrary slot or ``NO_SLOT``.
        """
        slots = np.full(len(keys), NO_SLOT)
        pending = np.arange(len(keys))
        for level, (offset, num_words) in enumerate(
            zip(lengths_to_offsets(self.level_words), self.level_words)
        ):
            word_index, bit_index = np.divmod(
                _hash_to_bit_positions(keys[pending], level, num_words * 64), 64
            )
            prefix_bits = self.words[offset + word_index] << (63 - bit_index).astype(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._ranks[offset + word_index] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
        return slots

    @cached_property
    def _ranks(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))


def _hash_to_bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (
        mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level))) % np.uint64(num_bits)
    ).astype(np.int64)
