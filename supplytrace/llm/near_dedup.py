"""Cluster near-duplicates: MinHash LSH generates candidate pairs, odd sketches filter them, and exact Jaccard verifies them.

Documents with identical shingle sets are collapsed into one node. The LSH buckets are then processed in two passes:

1. Every member is compared with its bucket's representative (``first``), which has the smallest shingle set and
   so adds the least beyond the shared content. This connects most of a near-duplicate cluster in linear time.
2. In buckets that still span multiple components, cross-component pairs are compared in tiles of bounded size.
   Pairs within one component are never generated, since they cannot change the result. Hot buckets are first
   pruned of members that provably have no match in them (see :mod:`near_crowds`).

Bucket size is never capped, so the result is the connected components of all true matches that share a band.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_128_digest

from supplytrace.llm.arrays import to_list_array
from supplytrace.llm.near_cells import ANY_BAND, SimilarityConfig
from supplytrace.llm.near_crowds import filter_candidate_members
from supplytrace.llm.rows import (
    ROW_KEY,
    column,
    explode_range,
    deduplicate_by_row_key,
    build_row_key,
    select,
    share,
    unwrap_rows,
    to_utf8_bytes,
    wrap_rows,
)
from supplytrace.llm.sketches import MinHashConfig, hash_shingles
from supplytrace.llm.workers import map_groups, map_texts
from supplytrace.operators.graphs import find_component_roots
from supplytrace.operators.pruning import apply_bloom_filter
from supplytrace.operators.skew import lookup_join
from supplytrace.scratch import Materializer, materialize, working_tables

SIGNATURE_SCHEMA = "key_a long, key_b long, id long, n_shingles long, digest binary, sketch binary, buckets array<long>"
# Above this many blocks outside a bucket's largest component, pruning by shingle counts is cheaper than tiling.
HOT_BUCKET_BLOCKS = 8


@dataclass(frozen=True)
class NearDeduplicator:
    """Clusters documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text with fewer words produces one shingle. Text that is null or has no words produces none and never matches.
    Ids are integers; a null id is never chosen as a component's id, and rows with the same id are each compared
    on their own text. ``block_size`` bounds the side length of a tile and never changes the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    id_column: str = "doc_id"
    text_column: str = "text"
    sketching: MinHashConfig = MinHashConfig()
    block_size: int = 128

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``."""
        return self._label(documents).select(
            F.col("id").alias(self.id_column), "n_shingles", "component_id", "kept"
        )

    def drop(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicates, preserving all columns. Rows with the same id and text are deduplicated to one."""
        rows = wrap_rows(documents, **build_row_key(self.id_column, self.text_column))
        return unwrap_rows(
            deduplicate_by_row_key(rows).join(
                self._label(documents).filter("NOT kept"), list(ROW_KEY), "left_anti"
            )
        )

    def _label(self, documents: DataFrame) -> DataFrame:
        comparison = SimilarityConfig(
            Fraction(str(self.threshold)), self.shingle_words, self.sketching
        )
        row_key = build_row_key(self.id_column, self.text_column)
        texts = select(
            documents,
            **row_key,
            id=column(self.id_column).cast("long"),
            body=to_utf8_bytes(self.text_column),
        )
        with working_tables() as store:
            signatures = store(
                map_texts(
                    texts,
                    partial(_compute_signatures, comparison=comparison),
                    SIGNATURE_SCHEMA,
                )
            )
            nodes = store(_deduplicate_shingle_sets(signatures))
            node_components = _Linker(comparison, self.block_size, store).components(
                nodes, texts
            )
            node_components = store(
                node_components.join(nodes.select("node", "id"), "node")
            )
            min_ids = node_components.groupBy("component").agg(
                F.min("id").alias("first_id")
            )
            node_components = lookup_join(
                node_components, min_ids, ["component"]
            ).select("node", "first_id")
            ids_by_digest = nodes.join(node_components, "node", "left").select(
                "digest", F.coalesce("first_id", "id").alias("first_id")
            )
            rows = lookup_join(
                signatures.select(*ROW_KEY, "id", "n_shingles", "digest"),
                store(ids_by_digest),
                ["digest"],
                "left",
            )
            rows = rows.select(
                *ROW_KEY,
                "id",
                "n_shingles",
                F.coalesce("first_id", "id").alias("component_id"),
            )
            return materialize(rows.withColumn("kept", F.expr("id <=> component_id")))


def _compute_signatures(texts: pa.RecordBatch, comparison: SimilarityConfig) -> list:
    shingle_counts, digests, minhashes = [], [], []
    for body in texts["body"].to_pylist():
        shingles = hash_shingles(body, comparison.shingle_words)
        shingle_counts.append(len(shingles))
        digests.append(xxh3_128_digest(shingles))
        minhashes.append(comparison.sketching.minhash(shingles))
    buckets, sketches = comparison.sketching.summarize(np.array(minhashes))
    return [
        *(texts[name] for name in (*ROW_KEY, "id")),
        shingle_counts,
        digests,
        [sketch.tobytes() for sketch in sketches],
        to_list_array(buckets.ravel(), np.arange(len(texts) + 1) * buckets.shape[1]),
    ]


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one numbered ``node`` per distinct shingle set, with its smallest id and a representative row key."""
    representative = F.min(F.struct(*ROW_KEY, "n_shingles", "sketch", "buckets")).alias(
        "example"
    )
    distinct_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), representative)
    )
    return distinct_sets.select(
        F.monotonically_increasing_id().alias("node"), "digest", "id", "example.*"
    )


@dataclass(frozen=True)
class _Linker:
    """Runs the two comparison passes. A cell assignment (a *seat* in method names) maps one node to one cell."""

    comparison: SimilarityConfig
    block_size: int
    store: Materializer

    def components(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``component`` of every ``node`` that shares a bucket with another node."""
        members = self._bucket_members(nodes)
        candidates = self.store(
            apply_bloom_filter(nodes, members, ["node"]).join(
                members, "node", "left_semi"
            )
        )
        node_texts = deduplicate_by_row_key(
            apply_bloom_filter(texts.drop("id"), candidates, ROW_KEY)
        )
        node_texts = self.store(
            node_texts.join(candidates, list(ROW_KEY)).select("node", "body")
        )
        sketches = candidates.select("node", "sketch", "buckets")

        initial_component = F.col("node").alias("component")
        first_pass_roots = self._connect(
            self._seats_beside_first(members), sketches, node_texts
        )
        members = self.store(
            _relabel_components(
                members.select(
                    "bucket", "band", "node", "n_shingles", initial_component
                ),
                first_pass_roots,
            )
        )
        second_pass_roots = self._connect(
            self._seats_in_tiles(self._contenders(members, node_texts)),
            sketches,
            node_texts,
        )
        return _relabel_components(
            self.store(
                _relabel_components(
                    candidates.select("node", initial_component), first_pass_roots
                )
            ),
            second_pass_roots,
        )

    def _bucket_members(self, nodes: DataFrame) -> DataFrame:
        """Return the members of every multi-node bucket, with the bucket's band, size and representative."""
        entries = nodes.select(
            "node", "n_shingles", F.posexplode("buckets").alias("band", "bucket")
        )
        shared_buckets = self.store(
            entries.groupBy("bucket").count().filter("count > 1")
        )
        entries = self.store(apply_bloom_filter(entries, shared_buckets, ["bucket"]))
        representative = F.min(F.struct("n_shingles", "node"))["node"]
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("size"), representative.alias("first")
        )
        return self.store(
            lookup_join(
                entries, self.store(bucket_stats.filter("size > 1")), ["bucket"]
            )
        )

    def _seats_beside_first(self, members: DataFrame) -> DataFrame:
        cell = F.xxhash64(
            "bucket", share(F.ceil(F.col("size") / self.block_size), "node")
        )
        pairs = (
            members.filter("node <> first")
            .groupBy("first", "node")
            .agg(F.min(cell).alias("cell"))
        )
        assignments = pairs.select(
            "cell", F.posexplode(F.array("first", "node")).alias("side", "node")
        ).distinct()
        return assignments.selectExpr(
            "cell",
            f"{ANY_BAND} AS band",
            "node",
            "node AS component",
            "side = 0 AS left",
            "side = 1 AS right",
        )

    def _contenders(self, members: DataFrame, node_texts: DataFrame) -> DataFrame:
        """Return the members that could still match another component, with the columns of :meth:`_open_buckets`."""
        buckets = self._open_buckets(members)
        is_hot = F.col("other_blocks") > HOT_BUCKET_BLOCKS
        small_bucket_members = lookup_join(members, buckets.filter(~is_hot), ["bucket"])
        if buckets.filter(is_hot).isEmpty():
            return small_bucket_members
        hot_bucket_members = self.store(
            lookup_join(members, buckets.filter(is_hot), ["bucket"], "left_semi")
        )
        hot_bucket_members = self.store(
            filter_candidate_members(
                hot_bucket_members, node_texts, self.comparison, self.store
            )
        )
        return small_bucket_members.unionByName(
            lookup_join(
                hot_bucket_members, self._open_buckets(hot_bucket_members), ["bucket"]
            )
        )

    def _open_buckets(self, members: DataFrame) -> DataFrame:
        """Return multi-component buckets, with the largest component as ``main`` and block counts for it and the rest."""
        component_sizes = members.groupBy("bucket", "component").count()
        bucket_stats = component_sizes.groupBy("bucket").agg(
            F.max(F.struct("count", "component"))["component"].alias("main"),
            F.ceil(F.max("count") / self.block_size).alias("main_blocks"),
            F.ceil((F.sum("count") - F.max("count")) / self.block_size).alias(
                "other_blocks"
            ),
        )
        return self.store(bucket_stats.filter("other_blocks > 0"))

    def _seats_in_tiles(self, members: DataFrame) -> DataFrame:
        """Split each multi-component bucket into blocks and assign each pair of blocks to a cell.

        The largest component gets its own blocks, which are never paired with each other.
        """
        in_main = F.expr("component = main")
        main_blocks = F.col("main_blocks")
        other_blocks = F.col("other_blocks")
        block = F.when(in_main, other_blocks + share(main_blocks, "node")).otherwise(
            share(other_blocks, "node")
        )
        paired_block = explode_range(
            F.when(in_main, other_blocks).otherwise(other_blocks + main_blocks)
        )
        return members.select(
            "*", block.alias("own"), paired_block.alias("facing")
        ).selectExpr(
            "xxhash64(bucket, least(own, facing), greatest(own, facing)) AS cell",
            "band",
            "node",
            "component",
            "own <= facing AS left",
            "own >= facing AS right",
        )

    def _connect(
        self, assignments: DataFrame, sketches: DataFrame, node_texts: DataFrame
    ) -> DataFrame:
        """Merge components using the verified matches within each cell, and map each ``component`` to its ``root``."""
        with working_tables() as store:
            with_sketches = lookup_join(store(assignments), sketches, ["node"])
            schema = "cell long, node long, component long, partners array<long>"
            candidates = store(
                map_groups(
                    with_sketches,
                    ["cell", "band"],
                    self.comparison.screen,
                    schema,
                    ["node"],
                )
            )
            with_texts = lookup_join(candidates, node_texts, ["node"])
            edges = map_groups(
                with_texts,
                ["cell"],
                self.comparison.confirm,
                "one long, other long",
                ["node"],
            )
            return find_component_roots(edges, "one", "other", self.store).toDF(
                "component", "root"
            )


def _relabel_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(rows, roots, ["component"], "left")
    return joined.withColumn("component", F.coalesce("root", "component")).drop("root")
