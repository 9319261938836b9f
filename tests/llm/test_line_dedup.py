"""Tests for line-level deduplication and its perfect hash index."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from supplytrace.llm.line_dedup import drop_common_lines
from supplytrace.llm.line_index import Shard
from supplytrace.llm.perfect_hash import PerfectHash
from tests.comparing import get_physical_plan, collect_rows
from tests.llm import plainly
from tests.llm.corpora import documents, generate_text


def random_keys(count, seed=0):
    return np.random.default_rng(seed).integers(0, 2**64, (count, 2), np.uint64)


@pytest.mark.parametrize("count", [0, 1, 33, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    perfect_hash = PerfectHash.build(random_keys(count))
    assert sorted(perfect_hash.slots(random_keys(count))) == list(range(count))
    assert 64 * len(perfect_hash.words) <= 4 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_fingerprints_reject_unindexed_lines():
    counts = np.arange(1000)
    doc_ids = np.zeros(1000, np.int64)
    shard = Shard.from_bytes(
        Shard.build(random_keys(1000), counts, doc_ids + 1).to_bytes()
    )
    assert list(shard.surplus(random_keys(1000), doc_ids, 300)) == list(counts >= 300)
    assert not shard.surplus(random_keys(1000, seed=1), doc_ids, 0).any()


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 0], ids=["index travels", "probes travel"]
)
def test_drop_common_lines_matches_reference(session, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("supplytrace.llm.line_dedup.PROBES_PER_LANE", 5000)
    rng = Random(0)
    line_pool = [
        *(generate_text(rng, 4) for _ in range(80)),
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        " " + "x" * 20,
        "x" * 20,
    ]
    formatters = (str, str.upper, " \t{}\r".format)
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice(formatters)(line)
                for line in [
                    line_pool[0],
                    *rng.choices(line_pool, k=4),
                    *line_pool[-6:],
                ]
            ),
        )
        for doc_id in range(60)
    ]
    rows += [
        (60, None),
        (61, ""),
        (None, line_pool[0]),
        rows[59],
        (-5, "\n".join([line_pool[1]] * 20_000)),
    ]
    input_df = documents(session, rows)
    result_df = drop_common_lines(
        input_df, lines_per_shard=16, broadcast_bytes=broadcast_bytes
    )
    expected = [
        (*row, (row[1] or "").count("\n") + 1, kept_text)
        for row, kept_text in zip(rows, plainly.deduplicate_lines(rows))
    ]
    assert Counter(
        collect_rows(result_df, "doc_id", "text", "n_lines", "kept_text")
    ) == Counter(expected)
    assert result_df.columns[:-3] == input_df.columns and (
        "Exchange" in get_physical_plan(result_df)
    ) == (not broadcast_bytes)


def test_corpus_without_common_lines_is_unchanged(session):
    for rows in ([], [(1, "a line that only one document holds")]):
        assert (
            collect_rows(
                drop_common_lines(documents(session, rows)), "doc_id", "kept_text"
            )
            == rows
        )
