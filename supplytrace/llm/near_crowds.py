"""Prune hot LSH buckets in linear time without losing any matches.

Pages generated from one template can fill a bucket even though none are near-duplicates, and comparing all pairs
would take quadratic time. A shingle is *common* if it appears in more than one component, and *exclusive*
otherwise. For two members of different components, the intersection contains only common shingles, while the
union contains all of one member's shingles plus the other's exclusive ones. This gives a single upper bound on a
member's similarity to every member of another component in its bucket.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from supplytrace.llm.arrays import to_list_array, lengths_to_offsets
from supplytrace.llm.near_cells import SimilarityConfig
from supplytrace.llm.sketches import hash_shingles
from supplytrace.llm.workers import map_texts
from supplytrace.operators.skew import lookup_join
from supplytrace.scratch import Materializer, working_tables

SHINGLE_SET_SCHEMA = "node long, component long, shingles array<long>"


def filter_candidate_members(
    members: DataFrame,
    node_texts: DataFrame,
    comparison: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Keep the ``members`` that could meet the threshold with a member of another component in the same bucket.

    ``members`` has ``bucket``, ``node``, ``component`` and ``n_shingles``; ``node_texts`` has each node's ``body``.
    """
    with_counts = store(
        members.join(
            _count_common_shingles(
                members, node_texts, comparison.shingle_words, store
            ),
            "node",
        )
    )
    bucket_stats = store(
        with_counts.groupBy("bucket").agg(
            F.expr("min(n_shingles - n_common) AS fewest_own")
        )
    )
    min_union_size = F.col("n_shingles") + F.col("fewest_own")
    threshold = comparison.threshold
    is_candidate = (
        F.col("n_common") * threshold.denominator
        >= min_union_size * threshold.numerator
    )
    return (
        lookup_join(with_counts, bucket_stats, ["bucket"])
        .filter(is_candidate)
        .select(*members.columns)
    )


def _count_common_shingles(
    members: DataFrame, node_texts: DataFrame, shingle_words: int, store: Materializer
) -> DataFrame:
    """Count the common shingles of each ``node`` as ``n_common``. Nodes with none are omitted."""
    with working_tables() as store_temp:
        texts = node_texts.join(
            store_temp(members.select("node", "component").distinct()), "node"
        )
        shingle_sets = store_temp(
            map_texts(
                texts,
                partial(_build_shingle_sets, shingle_words=shingle_words),
                SHINGLE_SET_SCHEMA,
            )
        )
        node_shingles = shingle_sets.select(
            "node", "component", F.explode("shingles").alias("shingle")
        )
        shingle_flags = node_shingles.groupBy("shingle").agg(
            F.expr("min(component) < max(component) AS is_common")
        )
        common_shingles = store_temp(
            shingle_flags.filter("is_common").select("shingle")
        )
        counts = (
            lookup_join(node_shingles, common_shingles, ["shingle"], "left_semi")
            .groupBy("node")
            .count()
        )
        # Cast to decimal to avoid overflow when multiplying by the terms of a high-precision threshold fraction.
        return store(
            counts.select("node", F.col("count").cast("decimal(19)").alias("n_common"))
        )


def _build_shingle_sets(texts: pa.RecordBatch, shingle_words: int) -> list:
    shingle_sets = [
        hash_shingles(body, shingle_words) for body in texts["body"].to_pylist()
    ]
    shingles = to_list_array(
        np.concatenate(shingle_sets).view(np.int64),
        lengths_to_offsets(list(map(len, shingle_sets))),
    )
    return [texts["node"], texts["component"], shingles]
