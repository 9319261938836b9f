"""Tests for token ids against the SentencePiece library, using BPE and unigram models with the same vocabulary."""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from supplytrace.llm.piece_model import ROOT, PieceAutomaton, PieceModel
from supplytrace.llm.piece_viterbi import Segmenter
from supplytrace.llm.sentence_pieces import SentencePieces
from tests.comparing import collect_rows
from tests.llm.corpora import documents, generate_text

# Serialized model type and vocabulary size (32,000) for a BPE model and a unigram model.
AS_BPE = b"\x18\x02 \x80\xfa\x01"
AS_UNIGRAM = b"\x18\x01 \x80\xfa\x01"


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return Path(tokenizer_dir, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts(model_path):
    """Generate random texts from vocabulary pieces, whitespace and out-of-vocabulary characters."""
    rng = Random(0)
    pieces = list(PieceModel(model_path.read_bytes()).ids)
    parts = (
        pieces
        + [" ", "   ", "\n", "\t", "\0", "\U0001f9ec", "ꙮ", "<s>", "=" * 40] * 500
    )
    return [
        "",
        " ",
        " " * 50,
        *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(600)),
    ]


def test_output_links_yield_all_pieces_ending_at_each_position():
    pieces = ["he", "she", "his", "hers", "e", "s"]
    automaton = PieceAutomaton(
        {piece: piece_id for piece_id, piece in enumerate(pieces)}
    )
    state = ROOT
    text = "ushershishe"
    for end, character in enumerate(text, 1):
        state = automaton.step(state, ord(character))
        matched_pieces = []
        match = automaton.longest[state]
        while match != ROOT:
            matched_pieces.append(pieces[automaton.piece[match]])
            match = automaton.output_link[match]
        assert matched_pieces == sorted(
            filter(text[:end].endswith, pieces), key=len, reverse=True
        )


def test_unigram_segmentation_scores_at_least_as_high_as_reference(model_path, texts):
    serialized = model_path.read_bytes().replace(AS_BPE, AS_UNIGRAM)
    model = PieceModel(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    actual = Segmenter(model).encode(pa.array(texts).cast(pa.binary())).to_pylist()
    assert (
        serialized != model_path.read_bytes()
        and list(map(reference.decode, actual)) == texts
    )
    for actual_ids, reference_ids in zip(actual, reference.encode(texts)):
        assert (
            model.scores[np.array(actual_ids, int)].sum()
            >= model.scores[np.array(reference_ids, int)].sum()
        )


def test_bpe_encoding_matches_reference_and_round_trips(session, model_path, texts):
    rows = [
        *enumerate(texts),
        (None, None),
        *[(1, generate_text(Random(0), 50_000, "bb"))] * 2,
        (2, "ab" * 500),
    ]
    tokenizer = SentencePieces(session, str(model_path))
    reference = SentencePieceProcessor(model_file=str(model_path))
    encoded_df = documents(session, rows).select(
        "text", tokenizer.encode(col("text")).alias("ids")
    )
    actual = collect_rows(
        encoded_df.withColumn("decoded", tokenizer.decode(col("ids")))
    )
    assert len(actual) == len(rows)
    assert all(
        (ids, decoded) == (reference.encode(text or ""), text or "")
        for text, ids, decoded in actual
    )
    assert documents(session, []).select(tokenizer.encode(col("text"))).isEmpty()


def test_decode_handles_null_special_and_invalid_ids(session, model_path):
    ids_df = documents(
        session, [(None,), ([1, 2],), ([None],), ([10**6],), ([258],)], "ids array<int>"
    )
    decoded_df = ids_df.select(
        SentencePieces(session, str(model_path)).decode(col("ids"))
    )
    assert collect_rows(decoded_df) == [("",), ("",), ("⁇ ",), ("⁇ ",), ("�",)]
