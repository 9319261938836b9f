"""Tests for substring deduplication against brute-force window counts, and for the BWT merge against a naive suffix sort."""

from collections import Counter, defaultdict
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from supplytrace.llm.anchors import CHUNK_SIZE, split_into_passages
from supplytrace.llm.arrays import lengths_to_offsets
from supplytrace.llm.bwt import merge_transforms, find_repeated_ranges, transform
from supplytrace.llm.substring_dedup import (
    find_duplicate_substrings,
    remove_duplicate_substrings,
)
from tests.comparing import collect_rows
from tests.llm import plainly
from tests.llm.corpora import documents, generate_text, words

SHARDS_STRATEGY = st.lists(
    st.lists(st.sampled_from(b"\0a\xff"), max_size=30).map(bytes),
    min_size=1,
    max_size=5,
)


@settings(deadline=None, database=None)
@given(SHARDS_STRATEGY, st.integers(1, 40))
def test_merge_sorts_suffixes_and_returns_common_prefix_lengths(shards, depth):
    transforms = transform(shards)
    interleave, lcp = merge_transforms(
        transforms, np.zeros(len(shards), np.int64), depth
    )
    suffixes = [
        shards[transforms.shard[row]][transforms.start[row] :][:depth]
        for row in interleave
    ]
    assert suffixes == sorted(
        shard[pos:][:depth] for shard in shards for pos in range(len(shard) + 1)
    )
    assert list(lcp[1:]) == [len(commonprefix(pair)) for pair in pairwise(suffixes)]


@pytest.mark.parametrize("anchor_length", [1, 5, 9, 12])
def test_each_window_maps_to_one_passage_with_content_defined_anchor(anchor_length):
    rng = Random(0)
    texts = [
        bytes(rng.choices(b"ab", k=size)) for size in (0, 11, 12, 2 * CHUNK_SIZE, 40)
    ] + [b"a" * 300, b"abc" * 90]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    passages = split_into_passages(data, offsets, 12, anchor_length)
    windows, anchors_by_window = [], defaultdict(set)
    for text_index, start, length, anchor, _ in zip(*passages):
        for pos in range(start, start + length - 11):
            windows.append((text_index, pos))
            anchors_by_window[texts[text_index][pos : pos + 12]].add(anchor)
    assert windows == [
        (text_index, pos)
        for text_index, text in enumerate(texts)
        for pos in range(len(text) - 11)
    ]
    assert set(map(len, anchors_by_window.values())) == {1}


@pytest.mark.parametrize("merge_bytes", [1 << 17, 300], ids=["one cut", "cut again"])
def test_byte_spans_match_brute_force_reference(session, merge_bytes):
    rng = Random(0)
    shared_text = generate_text(rng, 20, "cc")
    repeated_text = generate_text(rng, 12)
    texts = [
        generate_text(rng, 9)
        + shared_text[rng.randrange(30) :]
        + generate_text(rng, 9, "bb")
        for _ in range(30)
    ]
    texts += [
        f"{repeated_text}|{repeated_text}",
        "z" * 39,
        "y" * 40,
        "x" * 41,
        "hé" * 30_000,
        None,
        "",
        generate_text(rng, 20_000),
    ]
    texts += [
        f"{delimiter}{shared_text.upper()[:length]}{delimiter}"
        for length, delimiter in ((19, "<"), (19, ">"))
    ]
    rows = [
        *enumerate(texts),
        *[(99, generate_text(rng, 9))] * 2,
        (99, generate_text(rng, 9)),
        (None, shared_text),
    ]
    actual = collect_rows(
        find_duplicate_substrings(
            documents(session, rows), 40, merge_bytes=merge_bytes
        ),
        "doc_id",
        "text",
        "spans",
    )
    expected = plainly.find_repeated_spans(
        [(text or "").encode() for _, text in rows], 40
    )
    assert Counter(
        (*row, *(tuple(span.values()) for span in spans)) for *row, spans in actual
    ) == Counter((*row, *spans) for row, spans in zip(rows, expected))


@pytest.mark.parametrize("merge_bytes", [1 << 17, 300], ids=["one cut", "cut again"])
def test_word_spans_match_brute_force_reference(spark, merge_bytes):
    rng = Random(0)
    shared_words = words(rng, 30, "cc")
    repeated_text = generate_text(rng, 12)

    def join_with_whitespace(tokens):
        return "".join(
            word + rng.choice([*plainly.WHITESPACE, " \r\n"]) for word in tokens
        )

    texts = [
        f"{generate_text(rng, 9)} {join_with_whitespace(shared_words[rng.randrange(25) :])}{generate_text(rng, 9, 'bb')}"
        for _ in range(30)
    ]
    texts += [
        f"{repeated_text} | {repeated_text}",
        "z " * 7,
        "y " * 8,
        "x " * 9,
        join_with_whitespace(["hé"] * 3000),
        generate_text(rng, 2 * CHUNK_SIZE),
    ]
    texts += [
        None,
        "",
        " \n",
        "a b c d e f g h",
        " a b c d e f g h\n",
        "a b c d",
        "e f g h",
        "aa b c d e f g h",
    ]
    rows = [
        *enumerate(texts),
        *[(99, generate_text(rng, 9))] * 2,
        (99, generate_text(rng, 9)),
        (None, join_with_whitespace(shared_words)),
    ]
    actual = find_duplicate_substrings(
        documents(spark, rows), 1 << 20, merge_bytes=merge_bytes, words=8
    )
    actual = collect_rows(actual, "doc_id", "text", "word_spans")
    expected = plainly.find_repeated_word_spans(
        [(text or "").encode() for _, text in rows], 8
    )
    assert Counter(
        (*row, *(tuple(span.values()) for span in spans)) for *row, spans in actual
    ) == Counter((*row, *spans) for row, spans in zip(rows, expected))


def test_merge_distinguishes_symbols_wider_than_16_bits():
    shards = [
        np.arange(70_000),
        np.arange(65_530, 65_545),
        np.array([3, 4 + 256, 5, 6 + 65_536, 7]),
    ]
    ranges = find_repeated_ranges(
        shards, np.ones(3, np.int64), np.zeros(3, np.int64), 3
    )
    assert list(zip(*ranges)) == [(0, 65_530, 65_545), (1, 0, 15)]


def test_removal_detects_byte_and_word_duplicates_in_original_text(spark):
    texts = [
        "1 a b long-shared-word 2",
        "3\ta\tb\tlong-shared-word\t4",
        None,
        "<long-shared-word>",
        "a b clean",
    ]
    input_df = documents(spark, enumerate(texts))
    deduplicated_df = remove_duplicate_substrings(input_df, width=12, words=3)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert sorted(collect_rows(deduplicated_df, "doc_id", "text")) == list(
        enumerate(["1  2", "3\t\t4", None, "<>", "a b clean"])
    )


def test_removal_respects_utf8_boundaries_and_preserves_schema(spark):
    input_df = documents(
        spark, [(1, "aä-shared-é1"), (2, "bĤ-shared-è2"), (3, None), (4, "clean")]
    )
    deduplicated_df = remove_duplicate_substrings(input_df, width=6)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert sorted(collect_rows(deduplicated_df, "doc_id", "text")) == [
        (1, "a1"),
        (2, "b2"),
        (3, None),
        (4, "clean"),
    ]


def test_empty_input_has_no_duplicates(spark):
    assert find_duplicate_substrings(documents(spark, [])).isEmpty()
