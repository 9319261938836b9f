"""Batch tokenization from a ``tokenizers`` file, with a cached fast path for compatible tokenizers.

Many tokenizers drop whitespace and never merge across letter, digit and punctuation boundaries. A text can then
be pre-tokenized into *parts* and each distinct part encoded only once, which is several times faster.
Compatibility is checked against the tokenizer's own output; other tokenizers fall back to encoding whole texts.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Sequence
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from supplytrace.llm.arrays import to_binary_array, unpack_binary_array
from supplytrace.llm.workers import batch_by_size

ID_TYPE = np.dtype("<u4")
MAX_CACHED_PARTS = 690_000
MAX_CACHED_PART_LENGTH = 40
# Pre-tokenization uses many times the input size in memory, so texts are processed in chunks.
CHARACTERS_PER_CHUNK = 1 << 20

# Latin, Greek and Cyrillic letters that stay alphabetic when lowercased, and punctuation that never merges with them.
LETTER_CHARS = "".join(
    letter
    for letter in map(chr, [*range(0x250), *range(0x386, 0x482)])
    if letter.lower().isalpha()
)
PUNCTUATION_CHARS = '.,;:!?#$%&()*+-/=@"'
PROBE_TEXTS = (
    " It's 12.5\tÉté,\n\n(x)\x0b'll\x0cΣ ́a\r\n漢字  end. ",
    LETTER_CHARS,
    *map(
        "".join,
        product(
            ["Thinking", "2048", PUNCTUATION_CHARS, *PUNCTUATION_CHARS],
            ["theThe", "10", PUNCTUATION_CHARS, *PUNCTUATION_CHARS],
        ),
    ),
)

# Byte classes, chosen so that adjacent bytes are split exactly when their class sum is set in _SPLIT_BOUNDARY_TABLE.
_OTHER, _LETTER, _MARK, _DIGIT = 0, 1, 3, 7
_SPLIT_BOUNDARY_TABLE = np.isin(
    np.arange(256), [_LETTER + _MARK, _LETTER + _DIGIT, _MARK + _DIGIT, _DIGIT + _DIGIT]
).tobytes()
_ASCII_CHAR_CLASSES = (
    dict.fromkeys(LETTER_CHARS[:52], _LETTER)
    | dict.fromkeys(PUNCTUATION_CHARS, _MARK)
    | dict.fromkeys("0123456789", _DIGIT)
)
_BYTE_CLASS_TABLE = bytes(
    _ASCII_CHAR_CLASSES.get(chr(byte), _OTHER) for byte in range(256)
)
_TWO_BYTE_LETTERS = np.isin(
    np.arange(1 << 16), [int.from_bytes(letter.encode()) for letter in LETTER_CHARS]
)
_LETTERS_PATTERN = re.compile(f"[{LETTER_CHARS}]+")


class BatchTokenizer:
    """A tokenizer that can be broadcast. Each worker loads it once."""

    def __init__(self, definition: bytes):
        self._definition = definition

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        encode = self._by_parts if self.works_by_parts else self._by_texts
        encoded_chunks = [
            to_binary_array(*encode(chunk))
            for chunk in batch_by_size(texts, len, CHARACTERS_PER_CHUNK)
        ]
        data, offsets = unpack_binary_array(
            pa.chunked_array(encoded_chunks, pa.large_binary()).combine_chunks()
        )
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

    @cached_property
    def works_by_parts(self) -> bool:
        """Whether per-part and whole-text encoding agree on ``PROBE_TEXTS`` and the tokenizer's special tokens."""
        special_probes = [
            f"x{token.content}x"
            for token in self._ids.tokenizer.get_added_tokens_decoder().values()
        ]
        return all(
            map(
                np.array_equal,
                self._by_parts([*PROBE_TEXTS, *special_probes]),
                self._by_texts([*PROBE_TEXTS, *special_probes]),
            )
        )

    @cached_property
    def _ids(self) -> _TokenIdCache:
        return _TokenIdCache(Tokenizer.from_buffer(self._definition))

    def _by_texts(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        return unpack_binary_array(
            pa.array(map(self._ids.encode, texts), pa.large_binary())
        )

    def _by_parts(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        parts_by_text = _pretokenize(
            *unpack_binary_array(pa.array(texts, pa.large_string()))
        )
        parts = parts_by_text.flatten().dictionary_encode()
        cache = self._ids
        encoded = pa.array(
            [cache[part] for part in parts.dictionary.to_numpy(zero_copy_only=False)],
            pa.large_binary(),
        )
        data, offsets = unpack_binary_array(encoded.take(parts.indices))
        return data, offsets[parts_by_text.offsets.to_numpy()]


def _pretokenize(data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    byte_classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASS_TABLE), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    lead_offsets = lead_offsets[
        _TWO_BYTE_LETTERS[
            data[lead_offsets].astype(np.uint16) << 8 | data[lead_offsets + 1]
        ]
    ]
    byte_classes[lead_offsets] = byte_classes[lead_offsets + 1] = _LETTER
    boundaries = 1 + np.flatnonzero(
        np.frombuffer(
            (byte_classes[:-1] + byte_classes[1:])
            .tobytes()
            .translate(_SPLIT_BOUNDARY_TABLE),
            bool,
        )
    )
    delimited = to_binary_array(
        np.insert(data, boundaries, ord(" ")),
        offsets + np.searchsorted(boundaries, offsets),
    )
    return pc.ascii_split_whitespace(delimited.view(pa.large_string()))


class _TokenIdCache(dict):
    """Cache of packed token ids by part, computed on a miss.

    Only the first ``MAX_CACHED_PARTS`` entries are stored, since frequent parts tend to appear early.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {ord(letter): self._spell(letter) for letter in LETTER_CHARS}

    def encode(self, text: str) -> bytes:
        return _pack_token_ids(
            self.tokenizer.encode(text, add_special_tokens=False).ids
        )

    def __missing__(self, part: str) -> bytes:
        if _LETTERS_PATTERN.fullmatch(part):
            # Calling the tokenizer's model directly takes a third of the time of a full encode.
            ids = _pack_token_ids(
                [
                    token.id
                    for token in self._model.tokenize(part.translate(self._spelling))
                ]
            )
        else:
            ids = self.encode(part)
        if len(self) < MAX_CACHED_PARTS and len(part) <= MAX_CACHED_PART_LENGTH:
            self[part] = ids
        return ids

    def _spell(self, text: str) -> str:
        """Normalize and pre-tokenize ``text`` into the form that the tokenizer's model receives."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )


def _pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
