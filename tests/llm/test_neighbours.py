"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from supplytrace.llm.neighbours import NeighbourIndex
from supplytrace.llm.projected_tree import ProjectedTree, chi_square_quantile
from tests.comparing import collect_rows
from tests.llm import plainly
from tests.llm.corpora import documents

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_chi_square_quantiles_match_published_values():
    assert [chi_square_quantile(0.95, dof) for dof in (2, 8)] == pytest.approx(
        [5.991, 15.507], abs=1e-3
    )


def test_search_stops_early_with_high_recall_on_clustered_vectors():
    rng = np.random.default_rng(0)
    ids = np.arange(8000)
    vectors = rng.normal(size=(40, 32))[ids % 40] + rng.normal(0, 0.2, (8000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    actual, n_verified = ProjectedTree.build(ids, vectors, 8, seed=0).search(
        ids[:50], vectors[:50], 10, 0.95
    )
    expected = plainly.brute_force_knn(dict(enumerate(vectors)), range(50), 10)
    assert (
        sum(
            neighbour_id in dict(expected[query_id])
            for query_id, neighbour_id in zip(actual.query, actual.id)
        )
        >= 0.95 * 500
    )
    assert n_verified < 0.2 * 50 * 8000


def test_recall_across_shards_and_blocks_with_unnormalized_vectors(session):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            (rng.normal(size=(1500, 24)) * rng.lognormal(0, 1, (1500, 1))).tolist()
        )
    )
    vectors_df = documents(session, vectors.items(), VECTOR_SCHEMA)
    actual = collect_rows(
        NeighbourIndex.build(vectors_df, shard_rows=600).search(
            vectors_df.filter("vec_id % 20 = 0"), 20, block_rows=40
        )
    )
    expected = plainly.brute_force_knn(vectors, range(0, 1500, 20), 20)
    assert sorted(row[:2] for row in actual) == [
        (query_id, rank) for query_id in expected for rank in range(1, 21)
    ]
    assert sum(
        (neighbour_id, score) in expected[query_id]
        for query_id, _, neighbour_id, score in actual
    ) >= 0.95 * len(actual)


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(session):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *((-1 - i, vector) for i, vector in enumerate(invalid_vectors)),
        (None, [9.0, 9.0]),
    ]
    rows += [(vec_id, [0.1, 0.3]) for vec_id in range(200)] + [
        (500, [1.0]),
        (501, [-2.0]),
        (501, [-2.0]),
    ]
    vectors_df = documents(session, rows, VECTOR_SCHEMA)
    result_df = NeighbourIndex.build(vectors_df, shard_rows=150).search(
        vectors_df.filter("vec_id < 0 OR vec_id IN (1, 500)"), 3
    )
    assert sorted(row[:3] for row in collect_rows(result_df)) == [
        (1, 1, 0),
        (1, 2, 2),
        (1, 3, 3),
        (500, 1, 501),
        (500, 2, 501),
    ]


def test_empty_input_returns_no_neighbours(session):
    empty_df = documents(session, [], VECTOR_SCHEMA)
    assert NeighbourIndex.build(empty_df).search(empty_df, 3).isEmpty()
