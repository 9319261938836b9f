"""Tests for sequence packing against the sum-of-squares rule and the reference tokenizer's ids."""

from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import crc32
from tokenizers import Tokenizer

from supplytrace.llm.fill_levels import BinPacker, Piece
from supplytrace.llm.packing import assemble_sequences, pack_documents
from supplytrace.llm.tokenizing import LETTER_CHARS, BatchTokenizer
from tests.comparing import collect_records, collect_rows
from tests.llm import plainly
from tests.llm.corpora import documents, generate_text

# Synthetic texts that exercise tokenizer edge cases.
EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's  É́ ́x\x1cy z\x85ΟΔΟΣ 123",
    "a<|endoftext|>b \0 漢字",
    "x" * 5000,
]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return f"{tokenizer_dir}/word_bpe_49k.json"


def test_best_level_minimizes_sum_of_squares():
    rng, packer = Random(0), BinPacker(20)

    def compute_placement_cost(level, length):
        counts = Counter(dict(enumerate(packer.counts.tolist())))
        counts.update({level: -1, level + length: 1})
        return sum(counts[fill_level] ** 2 for fill_level in range(1, 20)), -level

    for length in rng.choices(range(1, 21), k=500):
        candidate_levels = [
            level for level in range(21 - length) if not level or packer.counts[level]
        ]
        assert packer.best_level(length) == min(
            candidate_levels, key=lambda level: compute_placement_cost(level, length)
        )
        list(packer.add(Piece(None, 0, np.zeros(length))))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_with_and_without_text_splitting(tokenizer_dir, name):
    tokenizer_path = Path(tokenizer_dir, name)
    tokenizer = BatchTokenizer(tokenizer_path.read_bytes())
    reference = Tokenizer.from_file(str(tokenizer_path))
    assert tokenizer.works_by_parts == name.startswith("word")
    rng = Random(0)
    alphabet = LETTER_CHARS + "the  ing.,!'s1-×\u0301" * 40
    random_texts = ["".join(rng.choices(alphabet, k=200)) for _ in range(300)]
    for texts in (EDGE_CASE_TEXTS, EDGE_CASE_TEXTS + random_texts, [""]):
        ids, offsets = tokenizer.encode(texts)
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected


def test_packing_is_valid_with_low_padding_and_independent_of_order_and_partitioning(
    session, path
):
    rng = Random(0)
    tokenizer = Tokenizer.from_file(path)
    texts = [
        *(generate_text(rng, int(rng.lognormvariate(3, 1))) for _ in range(600)),
        *EDGE_CASE_TEXTS,
        generate_text(rng, 9000),
    ]
    rows = [*enumerate(texts), (None, None)]
    tokens = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }

    def pack_and_collect(input_df):
        pieces_df = pack_documents(
            input_df, path, 2, sequence_length=256, tolerated_gap=2, shard_documents=400
        )
        return collect_records(
            pieces_df.withColumn("ids_crc32", crc32("ids")).orderBy(
                "sequence_id", "offset"
            )
        )

    pieces = pack_and_collect(documents(session, rows))
    assert plainly.assert_valid_packing(pieces, tokens, 256) < 0.01
    assert len(pieces) < 1.15 * sum(
        -(-len(doc_tokens) // 256) for doc_tokens in tokens.values()
    )
    assert pack_and_collect(documents(session, rows[::-1]).repartition(3)) == pieces


@pytest.mark.parametrize(
    ("rows", "ids"), [(0, None), (3, [2, 2, 2, 9, 9, 9, 9, 9]), (4, [2, 2, 2, 2])]
)
def test_packs_duplicate_rows_and_pads_unless_length_is_power_of_two(
    session, path, rows, ids
):
    pieces_df = pack_documents(
        documents(session, [(1, None)] * rows), path, 2, sequence_length=8
    )
    actual = collect_rows(
        assemble_sequences(pieces_df, pad_id=9, sequence_length=8), "ids"
    )
    assert [
        np.frombuffer(token_bytes, "<u4").tolist() for (token_bytes,) in actual
    ] == ([ids] if ids else [])
