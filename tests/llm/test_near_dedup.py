"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from supplytrace.llm.near_cells import SimilarityConfig
from supplytrace.llm.near_crowds import filter_candidate_members
from supplytrace.llm.near_dedup import NearDeduplicator
from supplytrace.llm.sketches import MinHashConfig, compute_hamming_distances
from supplytrace.scratch import materialize
from supplytrace.session import create_small_df
from tests.comparing import collect_rows
from tests.llm import plainly
from tests.llm.corpora import documents, generate_text, words


@pytest.mark.parametrize("shared", [750, 900, 990])
def test_odd_sketches_estimate_high_similarity_and_lsh_has_no_false_negatives(shared):
    config, estimates = MinHashConfig(), []
    for universe in np.random.default_rng(shared).integers(
        0, 2**64, (100, 1000), np.uint64
    ):
        sets = universe[: (1000 + shared) // 2], universe[(1000 - shared) // 2 :]
        buckets, sketches = config.summarize(np.array(list(map(config.minhash, sets))))
        distance = compute_hamming_distances(sketches[:1], sketches[1:]).item()
        assert (
            buckets[0] == buckets[1]
        ).any() and distance <= config.most_differing_bits(0.75)
        estimates.append(config.similarity(distance))
    assert (
        np.abs(np.array(estimates) - shared / 1000).mean()
        < 0.06 * (1 - shared / 1000) ** 0.5
    )


def make_near_duplicate(rng, original, n_changes):
    variant = list(original)
    for position in rng.sample(range(len(variant)), n_changes):
        (variant[position],) = words(rng, 1, "bb")
    return variant


def test_components_match_brute_force(session):
    rng = Random(0)
    original = words(rng, 150)
    chain = [words(rng, 120)]
    for _ in range(12):
        chain.append(make_near_duplicate(rng, chain[-1], 3))
    # The variants are near the similarity threshold, so many land in an LSH bucket whose first member they do not match.
    texts = [
        *(make_near_duplicate(rng, original, rng.randint(2, 5)) for _ in range(90)),
        *chain,
        *[chain[0]] * 50,
    ]
    short_doc = words(rng, 8)
    texts += [
        short_doc,
        short_doc[:7],
        short_doc[:4],
        short_doc[:3],
        [word.upper() for word in short_doc[:3]],
        words(rng, 30_000),
    ]
    rows = list(
        zip(
            rng.sample(range(1000), len(texts) + 3),
            [*map(" ".join, texts), None, "", " \n"],
        )
    )
    component_ids = plainly.components(rows)
    expected = [
        (
            doc_id,
            len(plainly.shingles(text)),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, text in rows
    ]
    assert sorted(
        collect_rows(
            NearDeduplicator(block_size=8).components(documents(session, rows))
        )
    ) == sorted(expected)


def test_finds_all_near_duplicates_among_pages_sharing_a_template(session):
    rng = Random(1)
    template = words(rng, 100)
    pages = [template + words(rng, rng.randint(12, 30), "bb") for _ in range(150)]
    pages += [make_near_duplicate(rng, page, rng.randint(2, 4)) for page in pages[:40]]
    rows = list(enumerate(map(" ".join, pages)))
    result_df = NearDeduplicator(block_size=2).components(documents(session, rows))
    assert dict(
        collect_rows(result_df, "doc_id", "component_id")
    ) == plainly.components(rows)


@pytest.mark.parametrize(
    ("own_words", "threshold", "linkable"),
    [
        ([10, 10, 11, 40], "0.75", [0, 1]),
        ([11] * 50, "0.75", []),
        ([10, 10, 11], "0.7499999999999999", [0, 1]),
    ],
    ids=["at the threshold", "just below it", "many digits"],
)
def test_prunes_bucket_members_with_too_many_unshared_shingles(
    spark, own_words, threshold, linkable
):
    template = [f"t{i}" for i in range(64)]
    rows = [
        (
            0,
            node,
            node,
            60 + count,
            " ".join([*template, *(f"{node}.{i}" for i in range(count))]).encode(),
        )
        for node, count in enumerate(own_words)
    ]
    input_df = create_small_df(
        spark,
        rows,
        "bucket long, node long, component long, n_shingles long, body binary",
    )
    config = SimilarityConfig(Fraction(threshold), 5, MinHashConfig())
    candidates_df = filter_candidate_members(
        input_df.drop("body"), input_df.select("node", "body"), config, materialize
    )
    assert sorted(node for (node,) in collect_rows(candidates_df, "node")) == linkable


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (generate_text(Random(seed), 60) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, f"{text_a} more"),
        (None, text_a),
        (2, text_b),
        (None, text_c),
        (5, None),
        (6, None),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = NearDeduplicator().drop(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes and Counter(
        collect_rows(deduplicated_df, "doc_id", "text")
    ) == Counter([rows[0], *rows[4:]])


def test_empty_input_returns_no_components(spark):
    assert NearDeduplicator().components(documents(spark, [])).isEmpty()
