"""Segment texts into pieces in a single pass of an Aho-Corasick automaton.

At each character, the automaton's output links enumerate every piece that ends there, and each relaxes the best
score at that position. For a unigram model this is standard Viterbi search. A BPE model has ranks instead of
probabilities, so one piece may follow another only if the BPE merges would keep them separate. Exactly one
path satisfies that constraint, and it is the segmentation that the merges produce.

Texts are first split into *chunks* at character boundaries that no piece can span. The distinct chunks of a batch
are then searched together, so that each step is vectorized across chunks with numpy.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from supplytrace.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    unpack_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from supplytrace.llm.piece_model import BPE, ROOT, PieceAutomaton, PieceModel

CACHE_BITS = 21


class CachedPairFunction:
    """Applies a function of two integers below 2**31 element-wise, memoizing results in a fixed-size cache."""

    def __init__(self, func: Callable[[int, int], int]):
        self._function = func
        self._keys = np.full(1 << CACHE_BITS, -1)
        self._values = np.zeros(1 << CACHE_BITS, np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - CACHE_BITS).view(
            np.int64
        )
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values[misses] = np.array(
                [self._function(*divmod(key, 1 << 32)) for key in new_keys.tolist()]
            )[inverse]
            self._keys[slots[misses]], self._values[slots[misses]] = (
                keys[misses],
                values[misses],
            )
        return values


class Segmenter:
    """Encodes and decodes batches of texts for one model."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._automaton = PieceAutomaton(model.ids)
        self._step = CachedPairFunction(self._automaton.step)
        self._stay_apart = CachedPairFunction(model.stay_apart)
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._inside_a_piece = np.zeros(1 << 16, bool)
        self._inside_a_piece[
            [
                left << 8 | right
                for piece in model.ids
                for left, right in pairwise(piece.encode())
            ]
        ] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        data, offsets = unpack_binary_array(
            pa.array(map(self._model.normalize, texts.to_pylist()), pa.large_binary())
        )
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[1:-1] = ~self._inside_a_piece[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ] & _is_character_start(data[1:])
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._encode_chunks(*unpack_binary_array(chunks.dictionary)).take(
            chunks.indices
        )
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return self._with_unknowns_joined(ids.flatten().to_numpy(), id_offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids into text."""
        ids = ids.fill_null([])
        flat_ids = ids.flatten().fill_null(self._model.unknown).to_numpy()
        flat_ids = np.where(
            (0 <= flat_ids) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._model.unknown,
        )
        data, offsets = unpack_binary_array(self._surfaces.take(flat_ids))
        texts = to_binary_array(
            data, offsets[lengths_to_offsets(pc.list_value_length(ids).to_numpy())]
        ).to_pylist()
        prefix = b" " if self._model.leads_with_blank else b""
        return pa.array(
            [text.removeprefix(prefix).decode(errors="replace") for text in texts],
            pa.string(),
        )

    def _encode_chunks(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Encode each chunk as a list of piece ids, using byte fallback for out-of-vocabulary characters."""
        byte_offsets = np.append(np.flatnonzero(_is_character_start(data)), len(data))
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.int32
        )
        chunk_offsets = np.searchsorted(byte_offsets, offsets)
        last_piece = self._forward(code_points, chunk_offsets)

        is_end = np.zeros(len(last_piece), bool)
        starts = chunk_offsets[:-1]
        positions = chunk_offsets[1:]
        while len(positions):
            is_end[positions] = True
            positions = positions - self._model.lengths[last_piece[positions]]
            starts, positions = (
                starts[positions > starts],
                positions[positions > starts],
            )
        ends = np.flatnonzero(is_end)

        is_unknown = last_piece[ends] == self._model.unknown
        counts = np.where(is_unknown, byte_offsets[ends] - byte_offsets[ends - 1], 1)
        ids = np.repeat(last_piece[ends], counts).astype(np.int32)
        fallback_bytes = data[
            concat_ranges(byte_offsets[ends[is_unknown] - 1], counts[is_unknown])
        ]
        ids[np.repeat(is_unknown, counts)] = self._model.byte_ids[fallback_bytes]
        return to_list_array(
            ids,
            lengths_to_offsets(counts)[np.searchsorted(ends, chunk_offsets, "right")],
        )

    def _forward(
        self, code_points: np.ndarray, chunk_offsets: np.ndarray
    ) -> np.ndarray:
        """Run the Viterbi forward pass per chunk, returning the last piece on the best path to each end position."""
        model, automaton = self._model, self._automaton
        best_scores = np.full(len(code_points) + 1, -np.inf)
        last_piece = np.full(len(code_points) + 1, model.unknown)

        def relax(ends: np.ndarray, pieces: np.ndarray, chars_read: int) -> None:
            lengths = model.lengths[pieces]
            starts = ends - lengths
            is_first = lengths == chars_read
            scores = np.where(is_first, 0, best_scores[starts]) + model.scores[pieces]
            is_better = scores > best_scores[ends]
            if model.kind == BPE:
                is_better &= (
                    self._stay_apart(
                        np.where(is_first, model.unknown, last_piece[starts]), pieces
                    )
                    == 1
                )
            best_scores[ends[is_better]], last_piece[ends[is_better]] = (
                scores[is_better],
                pieces[is_better],
            )

        positions = chunk_offsets[:-1]
        chunk_ends = chunk_offsets[1:]
        states = np.full(len(chunk_offsets) - 1, ROOT)
        for chars_read in range(1, np.diff(chunk_offsets).max(initial=0) + 1):
            is_active = positions < chunk_ends
            positions = positions[is_active] + 1
            chunk_ends = chunk_ends[is_active]
            states = self._step(states[is_active], code_points[positions - 1])
            ends, matches = positions, automaton.longest[states]
            while len(ends := ends[has_match := matches != ROOT]):
                matches = matches[has_match]
                relax(ends, automaton.piece[matches], chars_read)
                matches = automaton.output_link[matches]
                if model.kind == BPE:
                    matches[best_scores[ends] > -np.inf] = ROOT
            single_char_states = self._step(
                np.full(len(positions), ROOT), code_points[positions - 1]
            )
            if len(unknown_ends := positions[automaton.piece[single_char_states] < 0]):
                relax(
                    unknown_ends, np.full(len(unknown_ends), model.unknown), chars_read
                )
        return last_piece

    def _with_unknowns_joined(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Collapse consecutive unknown ids within each text into one, as models without byte fallback do."""
        unknown_indices = np.flatnonzero(ids == self._model.unknown)
        duplicate_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        return to_list_array(
            np.delete(ids, duplicate_indices),
            offsets - np.searchsorted(duplicate_indices, offsets),
        )


def _is_character_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
