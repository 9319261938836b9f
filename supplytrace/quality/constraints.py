"""Not-null, primary key and foreign key checks for tables that do not enforce these constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.operators.skew import lookup_join
from supplytrace.operators.tables import union_with_table_name
from supplytrace.schema import STOCK
from supplytrace.sources.dataset import Dataset


def check_constraints(df: DataFrame, key: str) -> DataFrame:
    """Count nulls in each column and duplicates of ``key`` in a single scan, returning one row per rule."""
    key_counts_df = df.groupBy(key).agg(
        F.count("*").alias("rows"),
        F.array(*[F.count_if(F.isnull(name)) for name in df.columns]).alias("nulls"),
    )
    duplicate_count = F.when(F.col(key).isNotNull(), F.col("rows") - 1)
    violations = [
        *[
            ("not_null", name, F.sum(F.col("nulls")[index]))
            for index, name in enumerate(df.columns)
        ],
        ("duplicate_keys", key, F.count_if(duplicate_count > 0)),
        ("surplus_rows", key, F.sum(duplicate_count)),
    ]
    rules = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(name).alias("column_name"),
            F.zeroifnull(count).alias("violations"),
        )
        for rule, name, count in violations
    ]
    summary_df = key_counts_df.agg(
        F.array(*rules).alias("rules"),
        F.zeroifnull(F.sum("rows")).alias("rows_checked"),
    )
    return summary_df.select(F.inline("rules"), "rows_checked").withColumn(
        "passed", F.col("violations") == 0
    )


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the historical deliveries export against its source table's primary key and not-null constraints."""
    return check_constraints(Dataset(spark, data_dir).export(), "id")


def orphan_rows(fact_df: DataFrame, dimension_df: DataFrame, key: str) -> DataFrame:
    """Return fact rows whose ``key`` has no exact match in the dimension, ignoring null keys."""
    return lookup_join(
        fact_df.dropna(subset=key), dimension_df.select(key), [key], "left_anti"
    )


def find_orphan_codes(
    tables: Mapping[str, DataFrame], catalog_df: DataFrame
) -> DataFrame:
    """Return each table's item codes that are missing from the catalog, with row and distinct id counts."""
    item_codes_df = union_with_table_name(
        {name: df.select("id", "insumo_codigo") for name, df in tables.items()}
    )
    return (
        orphan_rows(item_codes_df, catalog_df, "insumo_codigo")
        .groupBy("table_name", "insumo_codigo")
        .agg(
            F.count("*").alias("orphan_rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.min("id").alias("min_id"),
        )
    )


def orphan_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown item codes in the tables without a foreign key constraint: raw, the export and stock."""
    dataset = Dataset(spark, data_dir)
    tables = {stage.raw_name: raw_df for stage, raw_df in dataset.raws().items()}
    tables |= {"backfill_entregas": dataset.export(), STOCK.name: dataset.source(STOCK)}
    return find_orphan_codes(tables, dataset.catalog())
