"""Completeness audits for copies of raw: batch-level for the archive and row-level for restores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from supplytrace.functions.dates import period
from supplytrace.functions.quantities import total
from supplytrace.operators.tables import conform_to_schema, compare_row_occurrences
from supplytrace.schema import TableSpec
from supplytrace.sources.archive import Archive


def audit_archive(archive: Archive, raw_df: DataFrame) -> DataFrame:
    """Return the archive file and row counts, raw row count and status of every batch found on either side."""
    batch_id = F.col("_batch_id").alias("batch_id")
    archive_counts_df = (
        archive.scan()
        .groupBy(batch_id)
        .agg(
            F.count_distinct("archive_file").alias("archive_files"),
            F.count("*").alias("archive_rows"),
        )
    )
    raw_counts_df = raw_df.groupBy(batch_id).agg(F.count("*").alias("raw_rows"))
    status = (
        F.when(F.col("archive_rows") == 0, "not_archived")
        .when(F.col("raw_rows") == 0, "not_in_raw")
        .when(F.col("archive_rows") == F.col("raw_rows"), "ok")
        .otherwise("count_differs")
    )
    return (
        archive_counts_df.join(raw_counts_df, "batch_id", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def compare_restore(raw_df: DataFrame, restored_df: DataFrame) -> DataFrame:
    """Return total and unmatched row counts per month for the raw and restored data.

    Rows are matched one-to-one on all column values, so a row stored twice must be restored twice.
    """
    count_diff = F.col("left_rows") - F.col("right_rows")
    return (
        compare_row_occurrences(raw_df, restored_df)
        .groupBy(period())
        .agg(
            F.sum("left_rows").alias("raw_rows"),
            F.sum("right_rows").alias("restored_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("only_in_raw"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("only_in_restored"),
            F.every(count_diff == 0).alias("identical"),
        )
    )


def build_control_aggregates() -> list[Column]:
    """Return control total expressions for raw data: row count, distinct id count and total quantity."""
    return [
        F.count("*").alias("stored_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        total().cast("double").alias("cantidad"),
    ]


def describe_months(history_df: DataFrame) -> DataFrame:
    """Apply :func:`build_control_aggregates` to the unioned raw histories, per table and business month."""
    return history_df.groupBy("table_name", period()).agg(*build_control_aggregates())


def lost_versions(
    spec: TableSpec, original_df: DataFrame, recovered_df: DataFrame
) -> DataFrame:
    """Return one row counting the recovered ids (``distinct_ids``) and unrecovered versions (``lost_versions``)."""
    versions_df = compare_row_occurrences(
        conform_to_schema(original_df, spec.schema),
        conform_to_schema(recovered_df, spec.schema),
    )
    is_lost = F.col("right_rows") == 0
    return versions_df.agg(
        F.count_distinct(F.when(~is_lost, F.col(spec.key))).alias("distinct_ids"),
        F.count_if(is_lost).alias("lost_versions"),
    )
