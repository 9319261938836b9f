"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter,
and the number of edges never grows.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, functions as F

from supplytrace.operators.skew import lookup_join
from supplytrace.scratch import Materializer, materialize, materialized


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (the smallest node in it) and component ``size``."""
    node_roots = find_component_roots(edges, src_col, dst_col)
    sizes = node_roots.groupBy("component").agg((F.count("*") + 1).alias("size"))
    nodes = lookup_join(node_roots, sizes, ["component"]).unionByName(
        sizes.withColumn("node", F.col("component"))
    )
    return nodes.select("node", "component", "size")


def find_component_roots(
    edges: DataFrame, src_col: str, dst_col: str, store: Materializer = materialize
) -> DataFrame:
    """Map each non-root ``node`` to the root of its ``component``, which is the smallest node it can reach.

    The result is materialized by ``store``. Each iteration's table is deleted as soon as the next is written.
    """
    graph = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    with ExitStack() as stack:
        graph = stack.enter_context(
            materialized(graph.filter("high <> low").distinct())
        )
        while not _is_star_forest(graph):
            with stack.pop_all():
                graph = stack.enter_context(materialized(_contract_edges(graph)))
        return store(graph.toDF("node", "component"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Connect each node's larger (large-star), then smaller (small-star) neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    large_star = lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(large_star, _find_min_neighbours(large_star), ["high"], like=edges)
        .select(high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), F.count("*").alias("neighbours")
    )
    return degrees.filter("has_lower = 1 AND neighbours > 1").isEmpty()
