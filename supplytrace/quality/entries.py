"""Detect data entry errors: duplicate billing lines and quantity outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.functions.quantities import to_decimal, hundredths
from supplytrace.operators.medians import doubled_median
from supplytrace.operators.skew import lookup_join
from supplytrace.operators.versions import latest_version
from supplytrace.schema import BILLING, DELIVERIES
from supplytrace.scratch import materialize
from supplytrace.sources.dataset import Dataset


def find_duplicate_lines(raw_billing_df: DataFrame) -> DataFrame:
    """Return current billing lines that duplicate the invoice, item, date and quantity of a line with a lower id."""
    business_key = ["nro_factura", "insumo_codigo", "fecha", "cantidad"]
    invoiced_df = latest_version(raw_billing_df).filter(F.col("nro_factura") != "")
    lines_df = materialize(
        invoiced_df.withColumn("cantidad", to_decimal()).select("id", *business_key)
    )
    duplicate_groups_df = (
        lines_df.groupBy(*business_key)
        .agg(F.min("id").alias("original_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return (
        lookup_join(lines_df, duplicate_groups_df, business_key)
        .filter("id <> original_id")
        .withColumn("cantidad", F.col("cantidad").cast("double"))
        .select("id", "original_id", *business_key, "group_size")
    )


def duplicate_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find billing lines entered more than once under different ids, which deduplication by id cannot remove."""
    return find_duplicate_lines(Dataset(spark, data_dir).raw(BILLING))


def find_quantity_outliers(
    df: DataFrame, mad_threshold: int = 6, min_rows: int = 10
) -> DataFrame:
    """Return rows more than ``mad_threshold`` median absolute deviations (MAD) from their item's median quantity.

    Both medians are exact and computed from row counts per distinct quantity. Each median can halve the unit,
    so the calculation uses integer multiples of 1/400 to keep the threshold exact as well.
    """
    item_key = ["insumo_codigo"]
    scaled_df = df.withColumn("hundredths", hundredths())
    counts_df = materialize(
        scaled_df.groupBy(*item_key, "hundredths").agg(F.count("*").alias("rows"))
    )
    medians_df = doubled_median(counts_df, item_key, "hundredths", "rows").filter(
        F.col("weight") >= min_rows
    )
    medians_df = materialize(
        medians_df.select(*item_key, F.col("doubled_median").alias("centre"))
    )

    doubled_deviation = 2 * F.col("hundredths") - F.col("centre")
    deviations_df = materialize(
        lookup_join(counts_df, medians_df, item_key)
        .groupBy(*item_key, "centre", F.abs(doubled_deviation).alias("distance"))
        .agg(F.sum("rows").alias("rows"))
    )
    scaled_mad = F.col("doubled_median")
    item_stats_df = doubled_median(
        deviations_df, [*item_key, "centre"], "distance", "rows"
    ).filter(scaled_mad > 0)
    return (
        lookup_join(scaled_df, item_stats_df, item_key)
        .filter(2 * F.abs(doubled_deviation) > mad_threshold * scaled_mad)
        .select(
            "id",
            *item_key,
            "cantidad",
            (F.col("centre") / 200).alias("median_cantidad"),
            (scaled_mad / 400).alias("mad"),
            (2 * doubled_deviation / scaled_mad).alias("score"),
        )
    )


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries whose quantity is an outlier for the item as likely data entry errors."""
    return find_quantity_outliers(Dataset(spark, data_dir).movements(DELIVERIES))
