"""The vocabulary of a SentencePiece model, and an Aho-Corasick automaton that finds its pieces in a text."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

# SentencePiece's whitespace marker, treated as a plain space here.
SPACE_SYMBOL = "▁".encode()
# Field numbers and enum values from the model's protobuf schema.
PIECES_FIELD, TRAINER_FIELD, TYPE_FIELD = 1, 2, 3
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
# Subtracted from the lowest piece score to get the score of an out-of-vocabulary character.
UNKNOWN_PENALTY = 10
ROOT = 0


class PieceModel:
    """The vocabulary of a unigram or BPE model, loaded from the serialized model file."""

    def __init__(self, serialized: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=serialized)
        fields = list(_iter_protobuf_fields(serialized))
        piece_types = [
            dict(_iter_protobuf_fields(value)).get(TYPE_FIELD, NORMAL)
            for field_number, value in fields
            if field_number == PIECES_FIELD
        ]
        self.kind = dict(_iter_protobuf_fields(dict(fields)[TRAINER_FIELD])).get(
            TYPE_FIELD, UNIGRAM
        )
        if self.kind not in (UNIGRAM, BPE) or {USER_DEFINED, UNUSED} & set(piece_types):
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported."
            )

        pieces = [
            processor.id_to_piece(piece_id).encode().replace(SPACE_SYMBOL, b" ")
            for piece_id in range(len(piece_types))
        ]
        self.ids = {
            piece.decode(): piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == NORMAL
        }
        self.unknown = processor.unk_id()
        self.scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(piece_types))]
        )
        self.scores[self.unknown] = self.scores.min() - UNKNOWN_PENALTY
        self.lengths = np.array(
            [
                len(piece.decode()) if piece_type == NORMAL else 1
                for piece, piece_type in zip(pieces, piece_types)
            ]
        )
        self.surfaces = [
            _get_surface_form(piece, piece_type)
            for piece, piece_type in zip(pieces, piece_types)
        ]
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.leads_with_blank = self.normalize(b"a").startswith(b" ")

    def normalize(self, text: bytes) -> bytes:
        """Apply the model's normalization rules to prepare ``text`` for encoding."""
        return self._processor.normalize(text).replace(SPACE_SYMBOL, b" ")

    def stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE merges, highest score first, reproduce these two pieces from their concatenated text."""
        pieces = [
            self.surfaces[piece_id].decode()
            for piece_id in (left_id, right_id)
            if piece_id != self.unknown
        ]
        symbols = list("".join(pieces))
        while merges := [
            (-self.scores[self.ids[left + right]], position)
            for position, (left, right) in enumerate(pairwise(symbols))
            if left + right in self.ids
        ]:
            _, position = min(merges)
            symbols[position : position + 2] = [
                symbols[position] + symbols[position + 1]
            ]
        return symbols == pieces


class PieceAutomaton:
    """An Aho-Corasick automaton with one state per piece prefix.

    ``longest[state]`` is the state of the longest piece ending there, and ``output_link[state]`` that of the next
    shorter one. Both are ``ROOT`` if there is none. ``piece[state]`` is the piece id of a terminal state.
    """

    def __init__(self, ids: Mapping[str, int]):
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)}, key=len
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.piece = np.array([ids.get(prefix, -1) for prefix in prefixes])
        self._edges = {
            (states[prefix[:-1]], ord(prefix[-1])): state
            for prefix, state in states.items()
            if prefix
        }
        self._failure = [ROOT] * len(prefixes)
        self.longest = np.full(len(prefixes), ROOT)
        for (parent, code_point), state in self._edges.items():
            if parent != ROOT:
                self._failure[state] = self.step(self._failure[parent], code_point)
            self.longest[state] = (
                state if prefixes[state] in ids else self.longest[self._failure[state]]
            )
        self.output_link = self.longest[self._failure]

    def step(self, state: int, code_point: int) -> int:
        """Return the next state after consuming ``code_point``."""
        while state != ROOT and (state, code_point) not in self._edges:
            state = self._failure[state]
        return self._edges.get((state, code_point), ROOT)


def _get_surface_form(piece: bytes, piece_type: int) -> bytes:
    if piece_type == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {CONTROL: b"", UNKNOWN: " ⁇ ".encode()}.get(piece_type, piece)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * index
            for index, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
