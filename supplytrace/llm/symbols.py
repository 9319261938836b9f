"""Represent texts as symbol sequences, so the same search can find byte-level and word-level duplicates."""

from __future__ import annotations

from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from supplytrace.llm.arrays import unpack_binary_array


class ByteSequences:
    """Texts as byte sequences, concatenated in ``symbols`` with text boundaries in ``offsets``."""

    def __init__(self, texts: pa.Array) -> None:
        self.symbols, self.offsets = unpack_binary_array(texts)

    def numbered(self) -> list[np.ndarray]:
        """Return each text as an array of small integer ids, where equal symbols share an id."""
        return [
            self.symbols[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def in_bytes(
        self, text_index: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol ranges to byte ranges. Both are relative to the start of the text at ``text_index``."""
        return start, end


class WordSequences:
    """Like :class:`ByteSequences`, but each symbol is a word's 64-bit hash. Words are split on ASCII whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self._byte_offsets = data, offsets = unpack_binary_array(texts)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        self._first = np.flatnonzero(in_word & ~continues_word[:-1])
        self._last = np.flatnonzero(in_word & ~continues_word[1:])
        self.offsets = np.searchsorted(self._first, offsets)

    @cached_property
    def symbols(self) -> np.ndarray:
        """The hashes of all words."""
        words = (
            self._data[start:end].tobytes().split()
            for start, end in pairwise(self._byte_offsets.tolist())
        )
        return np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(words)),
            np.uint64,
            len(self._first),
        )

    def numbered(self) -> list[np.ndarray]:
        """See :meth:`ByteSequences.numbered`."""
        _, symbol_ids = np.unique(self.symbols, return_inverse=True)
        return [symbol_ids[start:end] for start, end in pairwise(self.offsets.tolist())]

    def in_bytes(
        self, text_index: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """See :meth:`ByteSequences.in_bytes`. Ranges include whitespace between words, but not around them."""
        word_offset = self.offsets[text_index]
        byte_offset = self._byte_offsets[text_index]
        return (
            self._first[word_offset + start] - byte_offset,
            self._last[word_offset + end - 1] + 1 - byte_offset,
        )


# The ``unit`` column is an index into this tuple.
UNITS = (ByteSequences, WordSequences)
