"""Profile source tables to determine their load strategy and storage requirements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.operators.skew import repartition_unless_skewed
from supplytrace.operators.tables import (
    conform_to_schema,
    union_with_table_name,
    union_all,
)
from supplytrace.schema import STAGES, TEXT, TableSpec
from supplytrace.sources.dataset import Dataset

# Estimated size of each numeric, date or timestamp value.
FIXED_COLUMN_BYTES = 8


def profile_table(
    spec: TableSpec, source_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Return one row with a source table's size and its counts of updated, silently changed and deleted ids.

    A silent change modifies a row without updating its cursor timestamp. ``load_method`` is the cheapest
    strategy that captures all changes: ``watermark`` alone, an additional periodic ``repair`` if there are
    silent changes, or ``snapshot_merge`` if rows are deleted.
    """
    text_cols = [field.name for field in spec.schema if field.dataType == TEXT]
    row_size = sum(
        map(F.octet_length, text_cols),
        F.lit(FIXED_COLUMN_BYTES * (len(spec.columns) - len(text_cols))),
    )
    version_cols = (spec.key, spec.cursor, F.xxhash64(*spec.content).alias("content"))
    versions_df = union_all(
        [
            source_df.select(*version_cols, row_size.alias("bytes")),
            conform_to_schema(raw_df, spec.schema).select(*version_cols),
        ]
    )
    id_stats_df = (
        repartition_unless_skewed(versions_df, [spec.key])
        .groupBy(spec.key, spec.cursor)
        .agg(
            F.max("bytes").alias("bytes"),
            (F.min("content") != F.max("content")).alias("silent"),
        )
        .groupBy(spec.key)
        .agg(
            F.max("bytes").alias("bytes"),
            F.some("silent").alias("silent"),
            (F.count("*") > 1).alias("updated"),
        )
    )
    load_method = F.when(F.col("deleted_ids") > 0, "snapshot_merge").when(
        F.col("silently_changed_ids") > 0, "repair"
    )
    return id_stats_df.agg(
        F.count("bytes").alias("row_count"),
        F.avg("bytes").alias("avg_row_bytes"),
        F.count_if("updated").alias("updated_ids"),
        F.count_if("silent").alias("silently_changed_ids"),
        F.count_if(F.isnull("bytes")).alias("deleted_ids"),
    ).withColumn("load_method", load_method.otherwise("watermark"))


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source table's size, change patterns and recommended load method."""
    dataset = Dataset(spark, data_dir)
    return union_with_table_name(
        {
            stage: profile_table(stage, dataset.source(stage), dataset.raw(stage))
            for stage in STAGES
        }
    )
