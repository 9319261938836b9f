"""Hot key detection and skew-tolerant sorts and joins.

A key is *hot* if it has more rows than an evenly sized partition. Hot keys are detected in a sample whose
size scales with the partition count, not the table size. Sampling affects only partitioning, never results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Row, functions as F

SAMPLES_PER_PARTITION = 64
MIN_PARTITIONS = 8
# Target rows per task for a sort or aggregation. Each row takes up to about 1 KB in memory.
TASK_ROWS = 500_000


def hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``keys`` after casting them to their types in ``df``, so hashes match across compatible tables."""
    return F.xxhash64(
        F.lit(0), *[F.col(name).cast(df.schema[name].dataType) for name in keys]
    )


def task_count(df: DataFrame) -> int:
    """Return the greater of the session's shuffle partition count and default parallelism."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_num_partitions(df: DataFrame, row_count: int) -> int | None:
    """Return a partition count that gives at most ``TASK_ROWS`` rows each, or None to let Spark choose.

    Without an explicit count, adaptive query execution coalesces shuffle partitions by compressed size.
    Highly compressible data then yields partitions of millions of rows that are many times larger in memory.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        max(ceil(row_count / TASK_ROWS), parallelism) if row_count > TASK_ROWS else None
    )


def collect_sample(df: DataFrame, row_count: int | None = None) -> list[Row]:
    """Collect a sample of ``df`` with about ``SAMPLES_PER_PARTITION`` rows per shuffle partition.

    Triggers a count first unless ``row_count`` is given.
    """
    row_count = df.count() if row_count is None else row_count
    if row_count <= SAMPLES_PER_PARTITION:
        return []
    num_partitions = max(task_count(df), MIN_PARTITIONS)
    return df.sample(
        min(1.0, SAMPLES_PER_PARTITION * num_partitions / row_count), seed=0
    ).collect()


def find_hot_keys(df: DataFrame, key: Column) -> list[int]:
    """Return the :func:`hash_keys` values that are hot in ``df``, limited to :func:`task_count` values."""
    key_counts = Counter(value for (value,) in collect_sample(df.select(key)))
    return [
        value
        for value, count in key_counts.most_common(task_count(df))
        if count > SAMPLES_PER_PARTITION
    ]


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` once, so later aggregations and windows within those keys need no shuffle.

    If any key is hot, return ``df`` unchanged so the first aggregation can reduce it before shuffling.
    """
    return df if find_hot_keys(df, hash_keys(df, keys)) else df.repartition(*keys)


def sort_with_salting(
    df: DataFrame, columns: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Sort ``df`` into range partitions of roughly equal size, even if its values are skewed.

    Rows that tie on all ``columns`` are salted with their input partition id, so even exact duplicates
    are spread across partitions. Spark chooses the partition count unless ``num_partitions`` is given.
    """
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    range_keys = [*columns, "_origin"]
    partitioned_df = (
        salted_df.repartitionByRange(num_partitions, *range_keys)
        if num_partitions
        else salted_df.repartitionByRange(*range_keys)
    )
    return partitioned_df.drop("_origin").sortWithinPartitions(*columns)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a ``lookup_df`` of any size that has at most one row per join key.

    Spark broadcasts a small lookup table automatically. With a larger one, hot keys use a broadcast join
    against at most :func:`task_count` lookup rows, and only the remaining fact rows are shuffled.
    Adaptive query execution cannot handle this skew: it does not split a join whose other side comes
    directly from an aggregation.

    ``how`` is inner, left, left_semi or left_anti. If ``fact_df`` is expensive to compute, pass a cheaper
    table with a similar key distribution as ``like``.
    """
    keys, key_hash = list(keys), hash_keys(fact_df, keys)
    hot_keys = (
        []
        if fits_broadcast(lookup_df)
        else find_hot_keys(fact_df if like is None else like, key_hash)
    )
    if not hot_keys:
        return fact_df.join(lookup_df, keys, how)
    is_hot = key_hash.isin(hot_keys)
    hot_joined_df = fact_df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), keys, how
    )
    return (
        fact_df.filter(~is_hot)
        .join(lookup_df.filter(~is_hot), keys, how)
        .unionByName(hot_joined_df)
    )
