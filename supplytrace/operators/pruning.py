"""Predicate pushdown and Bloom filters for selecting a few keys from a large table without a full scan or shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, functions as F

from supplytrace.operators.skew import fits_broadcast

BLOOM_FILTER_WORDS = 1 << 18
BLOOM_BITS_PER_KEY = 3

# Ids are grouped into buckets of size 2**shift for each shift. The coarsest level has at most 256 buckets.
BUCKET_SHIFTS = (10, 14, 18, 24, 32, 44, 56)
MAX_COLLECTED_BUCKETS = 1 << 14
MAX_PUSHDOWN_RANGES = 128


def prune_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without a shuffle, allowing a few false positives.

    The first key must be an integer. Its ranges are pushed down to the scan, which skips files and pages if the
    data is sorted by it. Rows are then semi-joined to the keys if Spark can broadcast them, and otherwise
    filtered with :func:`apply_bloom_filter`.
    """
    keys_df = keys_df.select(*keys)
    in_range_df = df.filter(
        in_ranges(keys[0], compute_covering_ranges(keys_df, keys[0]))
    )
    if fits_broadcast(keys_df):
        return in_range_df.join(keys_df, list(keys), "left_semi")
    return apply_bloom_filter(in_range_df, keys_df, keys)


def compute_covering_ranges(df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Cover all values of ``key`` with at most ``MAX_PUSHDOWN_RANGES`` inclusive ranges, excluding the widest gaps."""
    buckets = (
        df.select(
            F.col(key).cast("long").alias("value"),
            F.explode(F.lit(list(BUCKET_SHIFTS))).alias("shift"),
        )
        .groupBy("shift", F.expr("shiftright(value, shift)"))
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .orderBy(F.desc("shift"))
        .take(MAX_COLLECTED_BUCKETS)
    )
    if not buckets:
        return []
    shifts = sorted({bucket.shift for bucket in buckets})
    finest_complete_shift = (
        shifts[1] if len(buckets) == MAX_COLLECTED_BUCKETS else shifts[0]
    )
    ranges = sorted(
        (bucket.low, bucket.high)
        for bucket in buckets
        if bucket.shift == finest_complete_shift
    )
    gaps = [
        (start, end)
        for (_, start), (end, _) in pairwise(ranges)
        if end - start > 1 << BUCKET_SHIFTS[0]
    ]
    gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_PUSHDOWN_RANGES - 1]
    bounds = sorted(
        [ranges[0][0], *(bound for gap in gaps for bound in gap), ranges[-1][1]]
    )
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def in_ranges(key: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Test whether ``key`` is in any of the inclusive ranges, using a predicate that supports data skipping."""
    return F.expr(
        " OR ".join(f"`{key}` >= {low}L AND `{key}` <= {high}L" for low, high in ranges)
        or "false"
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys are in ``keys_df``, plus some false positives, without shuffling ``df``.

    Use this before an exact join to avoid most of its shuffle. It broadcasts a Bloom filter of at most
    ``BLOOM_FILTER_WORDS`` 64-bit words. Beyond roughly ten million keys, most rows pass the filter.
    """
    return df.join(*_build_bloom_filter(df, keys_df, keys), "left_semi")


def sparse_left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join, reading ``left_df`` twice but shuffling only its rows that pass a Bloom filter of ``right_df``."""
    bloom_df, might_match = _build_bloom_filter(left_df, right_df, keys)
    joined_df = left_df.join(bloom_df, might_match, "left_semi").join(
        right_df, list(keys), "left"
    )
    return joined_df.unionByName(
        left_df.join(bloom_df, might_match, "left_anti"), allowMissingColumns=True
    )


def _build_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's words and the join condition that tests a row of ``df`` against them."""
    typed_keys = [F.col(name).cast(df.schema[name].dataType) for name in keys]
    word_index = F.pmod(F.xxhash64(*typed_keys), F.lit(BLOOM_FILTER_WORDS))
    bit_positions = [
        F.pmod(F.xxhash64(F.lit(seed), *typed_keys), F.lit(64))
        for seed in range(BLOOM_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
        for position in bit_positions
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_df = keys_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    return F.broadcast(bloom_df), (word_index == F.col("filter_word")) & (
        mask.bitwiseAND(F.col("filter_bits")) == mask
    )
