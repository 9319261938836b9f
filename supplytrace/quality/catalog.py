"""Checks for inconsistent item names and codes, which split a product's stages across items and cause false gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from supplytrace.functions.text import digits, normalize_name, normalize_label
from supplytrace.operators.graphs import connected_components
from supplytrace.operators.groups import count_cooccurring_members
from supplytrace.operators.similarity import find_pairs_within_one_edit
from supplytrace.operators.skew import lookup_join
from supplytrace.operators.tables import union_with_table_name
from supplytrace.schema import ROW_KEY
from supplytrace.scratch import materialize
from supplytrace.sources.dataset import Dataset


def detect_label_drift(df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Count the rows whose name or unit differs from the catalog, for each item with any mismatch.

    A name mismatch is cosmetic if only case, whitespace or Unicode form differs; otherwise it is a rename.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    label_counts_df = df.groupBy("insumo_codigo", "insumo_nombre", "unidad").agg(
        F.count("*").alias("rows")
    )
    catalog_labels_df = catalog_df.select(
        "insumo_codigo", "nombre", F.col("unidad").alias("catalog_unit")
    )
    source_name = F.col("insumo_nombre")
    catalog_name = F.col("nombre")
    return (
        lookup_join(label_counts_df, catalog_labels_df, ["insumo_codigo"], like=df)
        .withColumn(
            "alike", normalize_label(source_name) == normalize_label(catalog_name)
        )
        .groupBy("insumo_codigo")
        .agg(
            F.sum("rows").alias("total_rows"),
            count_rows_where(F.col("alike") & (source_name != catalog_name)).alias(
                "cosmetic_rows"
            ),
            count_rows_where(~F.col("alike")).alias("renamed_rows"),
            count_rows_where(F.col("unidad") != F.col("catalog_unit")).alias(
                "other_unit_rows"
            ),
            F.count_distinct(source_name).alias("spellings"),
        )
        .filter("cosmetic_rows + renamed_rows + other_unit_rows > 0")
    )


def item_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source names and units that differ from the catalog; the gap mart sums across both."""
    dataset = Dataset(spark, data_dir)
    return detect_label_drift(
        union_with_table_name(dataset.sources()), dataset.catalog()
    )


def find_duplicate_items(catalog_df: DataFrame) -> DataFrame:
    """Return pairs of items whose names are within edit distance 1, ignoring case and spaces.

    The digits in the names must match, since 10 ml and 20 ml are different products.
    """
    items_df = catalog_df.select(
        digits(F.col("nombre")).alias("size"),
        normalize_name(F.col("nombre")).alias("name"),
        F.struct("insumo_codigo", "unidad").alias("item"),
    )
    return find_pairs_within_one_edit(
        items_df, text="name", record="item", within="size"
    ).select(
        F.col("a.insumo_codigo").alias("codigo_a"),
        F.col("b.insumo_codigo").alias("codigo_b"),
        "distance",
        (F.col("a.unidad") == F.col("b.unidad")).alias("same_unit"),
    )


def catalog_duplicate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of catalog items that are likely the same product under two codes."""
    return find_duplicate_items(Dataset(spark, data_dir).catalog())


def find_miscoded_groups(history_df: DataFrame) -> DataFrame:
    """Group item codes linked, directly or transitively, by appearing in versions of the same row.

    Each code is linked only to its row's smallest code, which gives the same connected components as all pairs.
    """
    recoded_df = materialize(
        history_df.groupBy(*ROW_KEY)
        .agg(
            F.min("insumo_codigo").alias("smallest"),
            F.max("insumo_codigo").alias("greatest"),
        )
        .filter("smallest <> greatest")
        .drop("greatest")
    )
    edges_df = materialize(
        lookup_join(history_df, recoded_df, ROW_KEY)
        .select(
            F.struct(*ROW_KEY).alias("group"),
            F.col("insumo_codigo").alias("member"),
            "smallest",
        )
        .distinct()
    )
    components_df = connected_components(edges_df, "member", "smallest")
    return components_df.join(
        count_cooccurring_members(edges_df).withColumnRenamed("member", "node"), "node"
    ).select(
        F.col("node").alias("insumo_codigo"),
        F.col("component").alias("group_code"),
        F.col("size").alias("group_size"),
        F.col("companions").alias("direct_links"),
    )


def miscoded_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group item codes that corrections show were confused with each other, so their gaps can be reviewed together."""
    return find_miscoded_groups(Dataset(spark, data_dir).history())
