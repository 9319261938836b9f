"""Compact the small files that nightly appends leave in each monthly partition they write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.functions.quantities import total
from supplytrace.schema import DELIVERIES
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.table import RAW_MONTH, StoredTable
from supplytrace.sources.warehouse import Warehouse


def compact(raw_table: StoredTable) -> int:
    """Rewrite a raw history into sorted files of bounded size, and return its row count.

    All versions and duplicates are preserved. Readers see the old files until the new ones are complete.
    """
    return raw_table.publish(raw_table.read())


def describe_partitions(raw_table: StoredTable) -> DataFrame:
    """Compute statistics for each monthly partition of a raw history by scanning its files."""
    raw_df = raw_table.scan()
    row_stats_df = raw_df.groupBy(RAW_MONTH).agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        total().cast("double").alias("cantidad"),
    )
    # Batches and files have low cardinality, so count them separately to avoid shuffling them with every id.
    file_stats_df = (
        raw_df.select(RAW_MONTH, "_batch_id", F.input_file_name().alias("file"))
        .distinct()
        .groupBy(RAW_MONTH)
        .agg(
            F.count_distinct("_batch_id").alias("batches"),
            F.count_distinct("file").alias("files"),
        )
    )
    return row_stats_df.join(file_stats_df, RAW_MONTH).select(
        RAW_MONTH,
        "stored_rows",
        "distinct_ids",
        "batches",
        "min_id",
        "max_id",
        "cantidad",
        "files",
    )


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a working copy of the raw deliveries history, and return statistics per monthly partition."""
    raw_table = Warehouse.working_copy(Dataset(spark, data_dir)).raw(DELIVERIES)
    compact(raw_table)
    return describe_partitions(raw_table)
