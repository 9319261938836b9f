"""Helpers for unioning DataFrames and comparing them row by row."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructField


def conform_to_schema(df: DataFrame, schema: Iterable[StructField]) -> DataFrame:
    """Select only the columns in ``schema``, in schema order and cast to their declared types."""
    return df.select(
        *[F.col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_table_name(tables: Mapping[object, DataFrame]) -> DataFrame:
    """Union the tables, adding each table's mapping key as a ``table_name`` column."""
    return union_all(
        df.select(F.lit(str(name)).alias("table_name"), "*")
        for name, df in tables.items()
    )


def count_rows(tables: Mapping[object, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for every table, including empty ones."""
    return union_with_table_name(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()}
    )


def differing_columns(left: Column, right: Column, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs, using null-safe equality."""
    return F.concat_ws(
        ",", *[F.when(~left[name].eqNullSafe(right[name]), name) for name in columns]
    )


def compare_row_occurrences(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return each distinct row with its count on each side as ``left_rows`` and ``right_rows``.

    One aggregation covers both directions of a comparison, and duplicates are combined before the shuffle.
    """
    tagged_df = left_df.withColumn("_left", F.lit(True)).unionByName(
        right_df.withColumn("_left", F.lit(False))
    )
    return tagged_df.groupBy(*left_df.columns).agg(
        F.count_if("_left").alias("left_rows"),
        F.count_if(~F.col("_left")).alias("right_rows"),
    )


def surplus_rows(
    left_df: DataFrame, right_df: DataFrame, chunk_rows: int = 100_000
) -> DataFrame:
    """Return the multiset difference of ``left_df`` minus ``right_df``.

    Equivalent to ``exceptAll``, but the duplicates of a row are generated in chunks across multiple tasks.
    """
    surplus_count = F.col("left_rows") - F.col("right_rows")
    chunks_df = (
        compare_row_occurrences(left_df, right_df)
        .filter(surplus_count > 0)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), surplus_count, F.lit(chunk_rows)))
        )
        .hint("rebalance", *left_df.columns, "_first")
    )
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + chunk_rows - 1, surplus_count)
    )
    return chunks_df.withColumn("_copy", F.explode(copy_indices)).select(
        *left_df.columns
    )
