"""Co-occurrence counting and frequent itemset mining, generating as few pairs as possible.

Inputs have one row per ``group`` and distinct ``member``. The number of pairs is quadratic in group size, so
members are pruned or pooled first, and the rest of a wide group is self-joined in tiles of bounded size.
Results are exact regardless of the number of wide groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from supplytrace.operators.skew import lookup_join, task_count
from supplytrace.operators.tables import union_all
from supplytrace.scratch import Materializer, materialize, working_tables

TILE_WIDTH = 64
# Groups larger than this are wide: their members are pooled before pairs are generated.
ORDINARY_WIDTH = 16


def generate_tiled_pairs(
    df: DataFrame, keys: Sequence[str], store: Materializer = materialize
) -> DataFrame:
    """Self-join on ``keys`` and return each pair once, with the non-key columns as the structs ``a`` < ``b``."""
    payload = F.struct(*[name for name in df.columns if name not in keys])
    group_sizes = df.groupBy(*keys).count().filter("count > 1")
    block_counts = store(
        group_sizes.select(*keys, F.ceil(F.col("count") / TILE_WIDTH).alias("blocks"))
    )
    with_block = lookup_join(df, block_counts, keys).withColumn(
        "block", F.pmod(F.xxhash64(payload), "blocks")
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = with_block.select(
        *keys,
        F.col("block").alias("across"),
        all_blocks.alias("down"),
        payload.alias("a"),
    )
    right = with_block.select(
        *keys,
        all_blocks.alias("across"),
        F.col("block").alias("down"),
        payload.alias("b"),
    )
    # An explicit partition count stops adaptive query execution from coalescing tiles because their input is small.
    tile_keys = [*keys, "across", "down"]
    left, right = (
        side.repartition(task_count(df), *tile_keys) for side in (left, right)
    )
    return left.join(right, tile_keys).filter("a < b").select(*keys, "a", "b")


def count_cooccurring_members(memberships: DataFrame) -> DataFrame:
    """Count the other members (``companions``) each ``member`` shares a group with, omitting those with none.

    Members that are in exactly the same wide groups form a pool, keyed by a 128-bit hash of those groups.
    In wide groups only pools are paired, so that a few huge groups produce only a few pairs.
    """
    with working_tables() as store:
        group_flags = store(
            memberships.groupBy("group").agg(
                (F.count("*") > ORDINARY_WIDTH).alias("wide")
            )
        )
        flagged = store(
            lookup_join(memberships.select("group", "member"), group_flags, ["group"])
        )
        pool_key = F.array(
            *[
                F.bit_xor(F.when(F.col("wide"), F.xxhash64(F.lit(seed), "group")))
                for seed in (0, 1)
            ]
        )
        members = store(
            flagged.groupBy("member").agg(
                F.when(F.some("wide"), pool_key).alias("pool")
            )
        )
        flagged = store(lookup_join(flagged, members, ["member"]))
        pooled_members = members.dropna()
        pool_sizes = store(
            pooled_members.groupBy("pool").agg(F.count("*").alias("companions"))
        )

        group_pools = store(flagged.filter("wide").select("group", "pool").distinct())
        pool_pairs = _symmetrize_pairs(
            generate_tiled_pairs(group_pools, ["group"], store)
        ).select("a.pool", "b.pool")
        pool_pairs = store(
            pool_pairs.union(pool_sizes.select("pool", "pool")).toDF("own_pool", "pool")
        )
        pool_counts = lookup_join(pool_pairs, pool_sizes, ["pool"]).groupBy(
            F.col("own_pool").alias("pool")
        )
        pool_counts = store(
            pool_counts.agg((F.sum("companions") - 1).alias("companions"))
        )

        narrow_pairs = _symmetrize_pairs(
            generate_tiled_pairs(
                flagged.filter("NOT wide").drop("wide"), ["group"], store
            )
        )
        narrow_pairs = store(
            narrow_pairs.selectExpr(
                "a.member", "a.pool AS own_pool", "b.pool", "1L AS companions"
            )
        )
        narrow_only_pairs = lookup_join(
            narrow_pairs, pool_pairs, pool_pairs.columns, "left_anti"
        )
        partial_counts = union_all(
            [lookup_join(pooled_members, pool_counts, ["pool"]), narrow_only_pairs]
        )
        return materialize(
            partial_counts.groupBy("member").agg(
                F.sum("companions").alias("companions")
            )
        )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.select("a", "b")
        .distinct()
        .selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
    )


def frequent_sets(memberships: DataFrame, min_groups: int, max_size: int) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` members that occur in at least ``min_groups`` groups.

    Returns the sorted ``members``, their ``support``, and the ``top_support`` of the most frequent single member.
    Itemsets grow one member at a time, by joining only frequent itemsets with a common prefix (Apriori; Agrawal
    and Srikant, 1994).
    """
    with working_tables() as store:
        memberships = store(
            memberships.select("group", F.array("member").alias("members"))
        )
        singletons = memberships.groupBy("members").agg(
            F.count("*").alias("top_support")
        )
        singletons = store(singletons.filter(F.col("top_support") >= min_groups))
        occurrences, levels = (
            store(lookup_join(memberships, singletons, ["members"])),
            [],
        )
        for size in range(2, max_size + 1):
            candidates = store(extend_itemsets(occurrences, min_groups, store))
            support_counts = candidates.groupBy("members", "top_support").agg(
                F.count("*").alias("support")
            )
            levels.append(store(support_counts.filter(F.col("support") >= min_groups)))
            if size == max_size or levels[-1].isEmpty():
                break
            occurrences = store(
                lookup_join(candidates, levels[-1], ["members"], "left_semi")
            )
        return materialize(union_all(levels))


def extend_itemsets(
    occurrences: DataFrame, min_groups: int, store: Materializer = materialize
) -> DataFrame:
    """Return all occurrences of the candidates formed by merging two itemsets that differ only in their last member.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): two itemsets that share ``min_groups`` groups
    share one that is not among the ``min_groups`` - 1 widest of either. Pair generation therefore skips each
    itemset's widest groups, which are only probed for the pairs found in other groups.
    """
    with_sizes = lookup_join(
        occurrences, store(occurrences.groupBy("group").count()), ["group"]
    )
    size_rank = F.row_number().over(
        Window.partitionBy("members").orderBy(F.desc("count"), "group")
    )
    widest = (
        with_sizes.withColumn("place", size_rank)
        .filter(F.col("place") <= min_groups)
        .groupBy("members")
    )
    widest = store(
        widest.agg(
            F.collect_list(F.when(F.col("place") < min_groups, F.col("group"))).alias(
                "widest"
            )
        )
    )

    narrow = lookup_join(occurrences, widest, ["members"]).filter(
        "NOT array_contains(widest, group)"
    )
    narrow = narrow.selectExpr(
        "members",
        "top_support",
        "widest",
        "group",
        "slice(members, 1, size(members) - 1) stem",
    )
    pairs = store(
        generate_tiled_pairs(store(narrow), ["group", "stem"], store).drop("stem")
    )

    # An itemset's widest groups are known to contain it, so they only need to be probed for the other itemset.
    probe_expr = """inline(concat(
        transform(a.widest, group -> struct(group, b.members)),
        transform(array_except(b.widest, a.widest), group -> struct(group, a.members))))"""
    probes = store(
        pairs.select("a", "b")
        .distinct()
        .selectExpr("a", "b", f"{probe_expr} AS (group, members)")
    )
    return union_all(
        [pairs, lookup_join(probes, occurrences, ["group", "members"], "left_semi")]
    ).select(
        "group",
        F.array_union("a.members", "b.members").alias("members"),
        F.greatest("a.top_support", "b.top_support").alias("top_support"),
    )
