"""Approximate nearest neighbour search by inner product, with one :mod:`projected_tree` per shard.

Vectors are hash-partitioned by id, so clusters of similar vectors cannot cause skew. Queries are grouped into
blocks, and each (shard, block) tile is searched independently. Only each tile's top matches are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from supplytrace.llm.projected_tree import ProjectedTree
from supplytrace.llm.rows import column, explode_range, select, share
from supplytrace.llm.workers import ddl_to_arrow_schema, configure_workers
from supplytrace.operators.skew import task_count
from supplytrace.scratch import materialize

MATCH_SCHEMA = "query_id long, neighbour_id long, score double"
TILE_COLUMNS = ("length", "shard", "block")
QUERIES_PER_SEARCH = 1024


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``id``, ``vector`` and its ``length`` for rows with a non-null id and a finite, non-zero vector."""
    vector = column(vector_column).cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        column(id_column).isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return select(
        df.filter(is_valid),
        id=column(id_column).cast("long"),
        vector=vector,
        length=F.size(vector),
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """A materialized table with one ``tree`` per vector ``length`` and ``shard``, plus the shard count."""

    trees: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        dimensions: int = 8,
        shard_rows: int = 1 << 14,
    ) -> NeighbourIndex:
        """Index the vectors that pass :func:`filter_valid_vectors`, projected to an even number of ``dimensions``."""
        if dimensions < 2 or dimensions % 2:
            raise ValueError("The number of projected dimensions must be even.")

        def build_shard_tree(shard: pa.Table) -> pa.Table:
            tree = ProjectedTree.build(
                *_extract_ids_and_vectors(shard),
                dimensions,
                seed=shard["shard"][0].as_py(),
            )
            return shard.select(["length", "shard"])[:1].append_column(
                "tree", pa.array([tree.to_bytes()])
            )

        configure_workers(df.sparkSession)
        num_shards = df.count() // shard_rows + 1
        vectors = filter_valid_vectors(df, id_column, vector_column).withColumn(
            "shard", share(num_shards, "id")
        )
        trees = vectors.groupBy("length", "shard").applyInArrow(
            build_shard_tree, "length int, shard long, tree binary"
        )
        return cls(materialize(trees), num_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        confidence: float = 0.95,
        block_rows: int = 1 << 14,
    ) -> DataFrame:
        """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``neighbour_id`` and the exact ``score``.

        Each true neighbour is found with probability at least ``confidence``. Ties are broken by ascending id.
        Candidates are the indexed vectors with the query's length and a different id; if there are fewer than
        ``k``, all are returned. Queries rejected by :func:`filter_valid_vectors` produce no results. Duplicate
        indexed rows count as separate candidates, and queries with the same id are ranked together.
        """

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            batches = []
            for tree in map(ProjectedTree.from_bytes, shard["tree"].to_pylist()):
                for start in range(0, len(block), QUERIES_PER_SEARCH):
                    ids, vectors = _extract_ids_and_vectors(
                        block.slice(start, QUERIES_PER_SEARCH)
                    )
                    matches, _ = tree.search(ids, vectors, k, confidence)
                    batches.append(
                        pa.record_batch(
                            [ids[matches.query], matches.id, matches.score],
                            arrow_schema,
                        )
                    )
            return pa.Table.from_batches(batches, arrow_schema)

        arrow_schema = ddl_to_arrow_schema(MATCH_SCHEMA)
        num_blocks = queries.count() // block_rows + 1
        query_blocks = filter_valid_vectors(
            queries, id_column, vector_column
        ).withColumn("block", share(num_blocks, "id"))
        # Tiles are small but compute-heavy, so set the partition count explicitly instead of deriving it from data size.
        query_blocks, trees = (
            df.repartition(task_count(queries), *TILE_COLUMNS).groupBy(*TILE_COLUMNS)
            for df in (
                query_blocks.withColumn("shard", explode_range(self.shards)),
                self.trees.withColumn("block", explode_range(num_blocks)),
            )
        )
        matches = query_blocks.cogroup(trees).applyInArrow(search_tile, MATCH_SCHEMA)
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour_id")
        )
        return matches.select(
            "query_id", rank.alias("rank"), "neighbour_id", "score"
        ).filter(F.col("rank") <= k)


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["id"].to_numpy(), table[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
