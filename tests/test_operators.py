"""Test the generic operators against brute force on skewed random data (a third or more of rows share one key)."""

import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull

from supplytrace.operators.graphs import connected_components
from supplytrace.operators.groups import (
    count_cooccurring_members,
    extend_itemsets,
    frequent_sets,
    generate_tiled_pairs,
)
from supplytrace.operators.least_squares import bounded_least_squares
from supplytrace.operators.medians import doubled_median
from supplytrace.operators.ordering import (
    Ordering,
    next_non_null,
    previous_non_null,
    row_number,
    running_total,
)
from supplytrace.operators.proximity import as_of_join, flag_matches_in_window
from supplytrace.operators.similarity import find_pairs_within_one_edit
from supplytrace.operators.skew import (
    repartition_unless_skewed,
    fits_broadcast,
    lookup_join,
    task_count,
)
from supplytrace.operators.tables import surplus_rows
from supplytrace.session import create_small_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows


def make_skewed_rows(count, seed=0):
    """Generate skewed ``(key, place, value)`` rows; ``place`` is unique, and keys and values may be null."""
    rng = Random(seed)
    keys = ["hot"] * 30 + [None] * 20 + [f"key-{i}" for i in range(40)]
    positions = rng.sample(range(-count, count), count)
    return [
        (rng.choice(keys), pos, rng.choice([None] * 30 + [pos % 50]))
        for pos in positions
    ]


SKEWED_SCHEMA = "key string, place long, value long"


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "overall"])
@pytest.mark.parametrize("count", [50, 3000])
def test_window_functions_match_sequential_scan_of_sorted_groups(spark, keys, count):
    records = make_skewed_rows(count)
    df = create_small_df(spark, records, SKEWED_SCHEMA)
    value = F.col("value")
    ordering = Ordering.measure(df, keys, ["place"])
    assert ordering.splits_groups == (count > 50)
    result_df = ordering.annotate(
        df,
        number=row_number(),
        onwards=running_total(zeroifnull(value), backwards=True),
        before=previous_non_null(value),
        after=next_non_null(value),
    )
    groups, expected = defaultdict(list), []
    for record in sorted(records, key=lambda record: record[1]):
        groups[record[0] if keys else None].append(record)
    for members in groups.values():
        non_null = [(pos, value) for _, pos, value in members if value is not None]
        for index, record in enumerate(members):
            earlier = [value for pos, value in non_null if pos < record[1]]
            later = [value for pos, value in non_null if pos > record[1]]
            suffix_sum = sum(later) + (record[2] or 0)
            expected.append(
                (
                    *record,
                    index + 1,
                    suffix_sum,
                    earlier[-1] if earlier else None,
                    later[0] if later else None,
                )
            )
    assert_same_rows(collect_rows(result_df), expected)


def test_per_group_preserves_skewed_rows_and_shuffles_once_without_skew(spark):
    def count_distinct_positions(df, ordering):
        return (
            ordering.annotate(df.distinct(), number=row_number())
            .groupBy("key")
            .agg(F.max("number"))
        )

    records = make_skewed_rows(1000)
    df = create_small_df(spark, records * 2, SKEWED_SCHEMA)
    result_df = Ordering.measure(df, ["key"], ["place"]).per_group(
        df, count_distinct_positions
    )
    assert_same_rows(
        collect_rows(result_df), Counter(key for key, *_ in records).items()
    )
    assert (
        get_physical_plan(
            Ordering(["key"], ["place"]).per_group(df, count_distinct_positions)
        ).count("hashpartitioning")
        == 1
    )


@pytest.mark.parametrize("hot_rows", [0, 5000], ids=["even", "with a hot group"])
@pytest.mark.parametrize("count", [4000, 16_000])
def test_non_skewed_rows_per_partition_stay_bounded_as_table_grows(
    spark, monkeypatch, count, hot_rows
):
    monkeypatch.setattr("supplytrace.operators.skew.TASK_ROWS", 500)
    df = spark.range(-hot_rows, count).selectExpr(
        "if(id < 0, -1, id div 2) AS key", "id AS place"
    )
    by_position = Ordering.measure(df, ["key"], ["place"])
    assert by_position.splits_groups == bool(hot_rows)

    numbered_df = by_position.per_group(
        df,
        lambda groups_df, ordering: ordering.annotate(groups_df, number=row_number()),
    )
    actual = collect_rows(numbered_df.select("place", "number", spark_partition_id()))
    expected = [
        (pos, pos % 2 + 1 if pos >= 0 else pos + hot_rows + 1)
        for pos in range(-hot_rows, count)
    ]
    assert sorted((pos, row_num) for pos, row_num, _ in actual) == expected
    assert (
        max(
            Counter(
                partition_id for pos, _, partition_id in actual if pos >= 0
            ).values()
        )
        < 1.5 * 500
    )


def test_block_size_is_bounded_relative_to_rows_per_task(spark):
    df = create_small_df(spark, make_skewed_rows(20_000), SKEWED_SCHEMA)
    block_sizes_df = df.groupBy(
        "key", Ordering.measure(df, ["key"], ["place"]).block
    ).count()
    assert max(collect_rows(block_sizes_df, "count"))[0] < 1.6 * 20_000 / task_count(df)


@pytest.mark.slow
def test_row_number_scales_to_thousands_of_blocks(spark, monkeypatch):
    monkeypatch.setattr("supplytrace.operators.skew.task_count", lambda df: 8000)
    df = spark.range(300_000).selectExpr("id * 7 % 300000 AS place")
    ordering = Ordering.measure(df, [], ["place"])
    numbered_df = ordering.annotate(df, number=row_number())
    lagged_df = ordering.annotate(
        numbered_df.filter("number > 0"), before=previous_non_null(F.col("number"))
    )
    assert df.select(ordering.block).distinct().count() > 8000
    assert (
        lagged_df.filter("number = place + 1 AND zeroifnull(before) = place").count()
        == 300_000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(large_spark, how):
    facts_df = create_small_df(large_spark, make_skewed_rows(2000), SKEWED_SCHEMA)
    lookup_df = create_small_df(
        large_spark,
        [("hot", 1), ("key-1", 2), ("unused", 3), (None, 4)],
        "key string, found int",
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(facts_df.join(lookup_df, "key", how))
    )


def test_full_lookup_is_broadcast_only_within_size_limit(spark):
    assert fits_broadcast(spark.range(1000)) and not fits_broadcast(spark.range(10**9))
    assert "Broadcast" not in get_physical_plan(
        lookup_join(spark.range(3 * 10**6), spark.range(10**9), ["id"])
    )


def test_repartitions_only_when_keys_are_not_skewed(spark):
    df = create_small_df(spark, make_skewed_rows(2000), SKEWED_SCHEMA)
    assert repartition_unless_skewed(df, ["key"]) is df
    assert "hashpartitioning(place" in get_physical_plan(
        repartition_unless_skewed(df, ["place"])
    )


@pytest.mark.parametrize(("before", "after"), [(0, 0), (0, 3), (2, 7)])
def test_flags_matches_only_within_time_window(spark, before, after):
    rng = Random(after)
    left, right = (
        [(rng.choice("aab"), rng.randrange(-90, 90)) for _ in range(size)]
        for size in (300, 25)
    )
    left_df, right_df = (
        create_small_df(spark, rows, "key string, time long") for rows in (left, right)
    )
    expected = [
        (key, ts, any((key, ts + lag) in right for lag in range(-before, after + 1)))
        for key, ts in left
    ]
    assert_same_rows(
        collect_rows(
            flag_matches_in_window(
                left_df, right_df, ["key"], F.col("time"), before, after
            )
        ),
        expected,
    )


def test_as_of_join_returns_latest_event_at_or_before_each_row(spark):
    rng = Random(0)
    rows, events = (
        [(rng.choice("aabc"), rng.randrange(40), n) for n in range(size)]
        for size in (900, 30)
    )
    df, events_df = (
        create_small_df(spark, records, "key string, time long, id long")
        for records in (rows, events)
    )
    result_df = as_of_join(df, events_df, ["key"], "time", "id")
    expected = [
        (
            row_id,
            *max(
                (event[1:] for event in events if event[0] == key and event[1] <= ts),
                default=(None, None),
            ),
        )
        for key, ts, row_id in rows
    ]
    assert_same_rows(
        collect_rows(result_df, "id", "latest.time", "latest.id"), expected
    )


def test_medians_are_exact(spark):
    rng = Random(0)
    counts = [(key, pos, rng.randrange(1, 4)) for key, pos, _ in make_skewed_rows(1500)]
    values = defaultdict(list)
    for key, value, weight in counts:
        values[key] += [value] * weight
    result_df = doubled_median(
        create_small_df(spark, counts, "key string, value long, rows long"),
        ["key"],
        "value",
        "rows",
    )
    expected = [
        (key, len(group), round(2 * statistics.median(group)))
        for key, group in values.items()
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = Random(0).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *[(900, leaf) for leaf in range(300, 500)],
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    result_df = connected_components(
        create_small_df(spark, edges, "a long, b long"), "a", "b"
    )
    components = [chain, [900, *range(300, 500)], [700, 701]]
    assert_same_rows(
        collect_rows(result_df),
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


@pytest.fixture(scope="module")
def baskets():
    rng = Random(0)
    return [
        sorted(rng.sample(range(24 + size), size))
        for size in [*[1, 2, 3, 6] * 40, 18, 19, 20, 21, 22, 23]
    ]


def make_memberships_df(spark, baskets):
    rows = [
        (group, member) for group, members in enumerate(baskets) for member in members
    ]
    return create_small_df(spark, rows, "group long, member long")


@pytest.mark.parametrize("ordinary_width", [2, 16])
def test_cooccurrence_counts_match_brute_force(
    large_spark, baskets, monkeypatch, ordinary_width
):
    monkeypatch.setattr("supplytrace.operators.groups.ORDINARY_WIDTH", ordinary_width)
    monkeypatch.setattr("supplytrace.operators.groups.TILE_WIDTH", 5)
    cooccurring = defaultdict(set)
    for members in baskets:
        for member in members:
            cooccurring[member] |= set(members) - {member}
    expected = [
        (member, len(others)) for member, others in cooccurring.items() if others
    ]
    assert_same_rows(
        collect_rows(
            count_cooccurring_members(make_memberships_df(large_spark, baskets))
        ),
        expected,
    )


def test_frequent_itemsets_match_brute_force(large_spark, baskets):
    support = Counter(
        subset
        for members in baskets
        for size in (1, 2, 3, 4)
        for subset in combinations(members, size)
    )
    expected = [
        (list(subset), count, max(support[(member,)] for member in subset))
        for subset, count in support.items()
        if len(subset) > 1 and count >= 4
    ]
    result_df = frequent_sets(
        make_memberships_df(large_spark, baskets), min_groups=4, max_size=4
    )
    assert_same_rows(
        collect_rows(result_df, "members", "support", "top_support"), expected
    )


def test_pairs_of_large_group_are_distributed_across_partitions(spark):
    pairs_df = generate_tiled_pairs(
        make_memberships_df(spark, [range(1000)]), ["group"]
    )
    partition_sizes = [
        count
        for _, count in collect_rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 1000 * 999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_candidate_itemsets_are_pruned_for_many_large_groups(spark):
    # Each of the 7,800 members belongs to a unique combination of five of the 200 groups.
    member_groups = [
        [(start + step * k) % 200 for k in (0, 1, 2, 3, 5)]
        for start in range(200)
        for step in range(1, 40)
    ]
    rows = [
        (group, member)
        for member, groups in enumerate(member_groups)
        for group in groups
    ]
    df = create_small_df(spark, rows, "group long, member long")
    candidates_df = extend_itemsets(
        df.selectExpr("group", "array(member) AS members", "5L AS top_support"),
        min_groups=5,
    )
    assert candidates_df.count() < 200 * 195 * 194 // 2 / 5
    assert frequent_sets(df, min_groups=5, max_size=4).isEmpty()


@pytest.mark.slow
def test_finds_itemset_exclusive_to_huge_groups_without_generating_all_pairs(spark):
    # Each noise member belongs to three of the nine huge groups and to two singleton groups.
    groups = "array(id % 9, (id + 1) % 9, (id + 2) % 9, 10 + 2 * id, 11 + 2 * id)"
    noise_df = spark.range(200_000).selectExpr(
        f"explode({groups}) AS group", "id AS member"
    )
    frequent_pair_df = spark.range(9).selectExpr(
        "id AS group", "explode(array(-2L, -1L)) AS member"
    )
    result_df = frequent_sets(
        noise_df.unionByName(frequent_pair_df), min_groups=5, max_size=3
    )
    assert collect_rows(result_df, "members", "support") == [([-2, -1], 9)]


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_pairs_within_one_edit_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("supplytrace.operators.similarity.TILE_RECORDS", 7)
    rng = Random(0)
    texts = [
        "".join(rng.choices("ab\U0001f489", k=rng.randrange(5))) for _ in range(120)
    ] + ["ab"] * 60
    rows = [(row_id, text, rng.randrange(2)) for row_id, text in enumerate(texts)]
    expected = [
        (left_id, right_id, int(left_text != right_text))
        for (left_id, left_text, left_kind), (
            right_id,
            right_text,
            right_kind,
        ) in combinations(rows, 2)
        if left_kind == right_kind
        and (left_text == right_text or is_one_edit_apart(left_text, right_text))
    ]
    result_df = find_pairs_within_one_edit(
        create_small_df(spark, rows, "id long, text string, kind int"),
        "text",
        "id",
        "kind",
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_surplus_rows_returns_multiset_difference(spark):
    left = [("a",)] * 9 + [(None,)] * 3 + [("b",)]
    right = [("a",)] * 2 + [(None,), ("b",), ("b",), ("c",)]
    result_df = surplus_rows(
        create_small_df(spark, left, "x string"),
        create_small_df(spark, right, "x string"),
        chunk_rows=3,
    )
    assert Counter(collect_rows(result_df)) == Counter(left) - Counter(right)


def test_bounded_least_squares_fits_as_well_as_grid_search(spark):
    rng = np.random.default_rng(0)
    weights = rng.dirichlet([0.2, 0.2, 0.2], 60)
    targets = weights @ [-0.3, 0.4, 1.2] + rng.normal(0, 0.1, 60)
    rows = [
        (row, f"v{col}", weight, targets[row])
        for (row, col), weight in np.ndenumerate(weights)
    ]
    design_df = create_small_df(
        spark, rows, "observation long, variable string, weight double, target double"
    )
    coefficients = np.array(
        [
            value
            for _, value in sorted(collect_rows(bounded_least_squares(design_df, 1e-3)))
        ]
    )

    grid = np.array(list(product(np.linspace(0, 1, 41), repeat=3)))
    best_grid_sse = ((grid @ weights.T - targets) ** 2).sum(axis=1).min()
    assert coefficients.min() >= 0 and coefficients.max() <= 1
    assert ((weights @ coefficients - targets) ** 2).sum() <= 1.001 * best_grid_sse
    with pytest.raises(ValueError, match="pairs of variables"):
        bounded_least_squares(design_df, max_entries=8)
