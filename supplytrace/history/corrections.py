"""Record-level change history: version counts, validity intervals and field-level corrections."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from supplytrace.functions.dates import period
from supplytrace.functions.quantities import to_decimal
from supplytrace.operators.ordering import (
    Ordering,
    next_non_null,
    previous_non_null,
    row_number,
)
from supplytrace.operators.versions import (
    VERSION_ORDER,
    content_changes,
    latest_version,
)
from supplytrace.schema import DELIVERIES, ROW_KEY, STAGES, TableSpec
from supplytrace.session import create_small_df
from supplytrace.sources.dataset import Dataset


def count_versions(history_df: DataFrame) -> DataFrame:
    """Count the stored rows and the distinct extracts, versions and business months for each record.

    Three distinct counts in one aggregation would make Spark shuffle every row four times. Instead,
    duplicates are aggregated first, and ``updated_at`` is counted when it differs from the previous value.
    """

    def aggregate_counts(df: DataFrame, ordering: Ordering) -> DataFrame:
        extracts_df = df.groupBy(*ROW_KEY, *VERSION_ORDER, period()).agg(
            F.count("*").alias("copies")
        )
        return (
            ordering.annotate(
                extracts_df, changed_before=previous_non_null(F.col("updated_at"))
            )
            .groupBy("table_name", "id")
            .agg(
                F.sum("copies").alias("stored_rows"),
                F.count("*").alias("extracts"),
                F.count_if(
                    ~F.col("updated_at").eqNullSafe(F.col("changed_before"))
                ).alias("versions"),
                F.min("updated_at").alias("first_updated_at"),
                F.max("updated_at").alias("last_updated_at"),
                F.count_distinct("periodo").alias("months"),
            )
        )

    return Ordering.measure(history_df, ROW_KEY, VERSION_ORDER).per_group(
        history_df, aggregate_counts
    )


def version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per id, distinguishing actual updates from reloads and duplicates."""
    return count_versions(Dataset(spark, data_dir).history())


def build_validity_intervals(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Build SCD Type 2 history: one row per content change, valid from its update timestamp until the next change.

    Versions with the same update timestamp are deduplicated to the latest ingested one.
    Reverting to earlier content counts as a change.
    """

    def build_intervals(df: DataFrame, ordering: Ordering) -> DataFrame:
        versions_df = latest_version(
            df, [spec.key, spec.cursor], ["_ingested_at"]
        ).select(*spec.columns)
        changes_df = content_changes(versions_df, ordering, spec.content)
        return ordering.annotate(
            changes_df, version=row_number(), valid_to=next_non_null(F.col(spec.cursor))
        )

    cursor_ordering = Ordering.measure(raw_df, [spec.key], [spec.cursor])
    return cursor_ordering.per_group(raw_df, build_intervals).select(
        spec.key,
        "version",
        *spec.content,
        F.col(spec.cursor).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw delivery history into validity intervals for point-in-time queries."""
    return build_validity_intervals(
        Dataset(spark, data_dir).raw(DELIVERIES), DELIVERIES
    )


def find_field_corrections(history_df: DataFrame, content: Sequence[str]) -> DataFrame:
    """Return one row per column changed since the previous version, with the old and new values as strings.

    A correction is ``silent`` if ``updated_at`` did not change, so only a reload could detect it.
    """
    ordering = Ordering.measure(history_df, ROW_KEY, VERSION_ORDER)
    versions_df = history_df.select(*ROW_KEY, *VERSION_ORDER, *content)
    previous_version = F.col("before")

    def cast_to_string(name: str, value: Column) -> Column:
        return (to_decimal(value) if name == "cantidad" else value).cast("string")

    comparison_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            cast_to_string(name, previous_version[name]).alias("old_value"),
            cast_to_string(name, F.col(name)).alias("new_value"),
        )
        for name in content
    ]
    return (
        ordering.per_group(versions_df, partial(content_changes, content=content))
        .filter(previous_version.isNotNull())
        .select("*", F.inline(F.array(*comparison_structs)))
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            "table_name",
            "id",
            F.col("_ingested_at").alias("ingested_at"),
            "column_name",
            "updated_at",
            "old_value",
            "new_value",
            (previous_version["updated_at"] == F.col("updated_at")).alias("silent"),
        )
    )


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field-level correction in the four raw history tables, with old and new values."""
    content_cols = list(
        dict.fromkeys(name for stage in STAGES for name in stage.content)
    )
    return find_field_corrections(Dataset(spark, data_dir).history(), content_cols)


def overwritten_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-place updates per source column, and how many left the update timestamp unchanged.

    Watermark-based loads alone cannot detect silent corrections, so affected tables need a
    lookback window, periodic repair or full snapshots.
    """
    source_columns = [(stage.name, name) for stage in STAGES for name in stage.content]
    counts_df = (
        correction_audit(spark, data_dir)
        .groupBy("table_name", "column_name")
        .agg(
            F.count_distinct("id").alias("corrected_ids"),
            F.count("*").alias("corrections"),
            F.count_if("silent").alias("silent_corrections"),
        )
    )
    columns_df = create_small_df(
        spark, source_columns, "table_name string, column_name string"
    )
    return columns_df.join(counts_df, columns_df.columns, "left").fillna(0)
