"""Exact deduplication with built-in Spark functions: group by a 128-bit hash, then compare the bytes.

Documents are shuffled once. Hot keys that would overload a task are salted using the ``lane`` column.
Their group totals are pre-aggregated before their own shuffle and joined back to each salt bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from supplytrace.llm.rows import column, explode_range, share, unwrap_rows, wrap_rows
from supplytrace.operators.skew import find_hot_keys, task_count

ColumnFunction = Callable[[Column], Column]

# Matches any run of whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# Salt buckets are hash-partitioned, so each task needs several to balance the load.
SALTS_PER_TASK = 8


def collapse_space(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(text.cast("string"), F.lit("")), IRREGULAR_WHITESPACE_PATTERN, " "
    )


def hash_128(text: Column) -> Column:
    """Return the 16-byte MD5 digest of ``text``."""
    return F.unhex(F.md5(text))


def mark_exact_duplicates(
    documents_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: ColumnFunction = collapse_space,
    content_hash: ColumnFunction = hash_128,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row, grouping texts that are equal after ``normalize``.

    Exactly one row per group is marked ``kept``: the one with the smallest ID, with ties broken arbitrarily.
    Null IDs sort last, and null texts are treated as empty. Different texts whose ``content_hash`` values
    collide stay in separate groups.
    """
    marked_df = _mark_duplicates(
        documents_df, id_column, text_column, normalize, content_hash
    )
    return unwrap_rows(marked_df, "keep_id", "group_size", "kept")


def drop_exact_duplicates(
    documents_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` marks as ``kept``, with only their original columns."""
    return unwrap_rows(
        _mark_duplicates(
            documents_df, id_column, text_column, collapse_space, hash_128
        ).filter("kept")
    )


def _mark_duplicates(
    documents_df: DataFrame,
    id_column: str,
    text_column: str,
    normalize: ColumnFunction,
    content_hash: ColumnFunction,
) -> DataFrame:
    content = normalize(F.col("row")[text_column])
    hashed_df = wrap_rows(documents_df, id=column(id_column)).withColumn(
        "hash", content_hash(content)
    )
    num_salts = SALTS_PER_TASK * task_count(hashed_df)
    hot_keys = find_hot_keys(hashed_df, F.xxhash64("hash"))
    is_hot = F.xxhash64("hash").isin(hot_keys)
    salted_df = hashed_df.withColumn(
        "lane", F.when(is_hot, share(num_salts, "id")).otherwise(0)
    )

    # Only rows with a non-unique hash need a byte comparison.
    shares_hash = is_hot | (F.count("*").over(Window.partitionBy("hash", "lane")) > 1)
    group_window = Window.partitionBy("hash", "lane", "content").orderBy(
        F.asc_nulls_last("id")
    )
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    marked_df = salted_df.withColumn(
        "content", F.when(shares_hash, content)
    ).withColumns(
        {
            "keep_id": F.min("id").over(unbounded_window),
            "group_size": F.count("*").over(unbounded_window),
            "kept": F.row_number().over(group_window) == 1,
        }
    )
    if hot_keys:
        marked_df = _merge_salted_totals(
            marked_df,
            hashed_df.filter(is_hot).withColumn("content", content),
            num_salts,
        )
        marked_df = marked_df.withColumn(
            "kept", F.col("kept") & F.col("id").eqNullSafe(F.col("keep_id"))
        )
    return marked_df


def _merge_salted_totals(
    marked_df: DataFrame, hot_df: DataFrame, num_salts: int
) -> DataFrame:
    totals_df = hot_df.groupBy("hash", "content").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    totals_by_hash_df = totals_df.groupBy("hash").agg(
        F.collect_list(F.struct("content", "keep_id", "group_size")).alias("groups")
    )
    matching_group = F.get(
        F.filter("groups", lambda group: group["content"] == F.col("content")), 0
    )
    joined_df = marked_df.join(
        totals_by_hash_df.withColumn("lane", explode_range(num_salts)),
        ["hash", "lane"],
        "left",
    )
    return joined_df.withColumns(
        {
            name: F.coalesce(matching_group[name], name)
            for name in ("keep_id", "group_size")
        }
    )
