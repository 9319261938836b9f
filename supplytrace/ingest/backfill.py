"""Historical backfill from an unvalidated text export."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.functions.dates import month_start, period
from supplytrace.functions.parsing import parse_date, parse_instant, parse_quantity
from supplytrace.functions.quantities import (
    TOLERANCE,
    cast_decimals_to_double,
    to_decimal,
)
from supplytrace.operators.skew import lookup_join
from supplytrace.operators.tables import union_all
from supplytrace.schema import DELIVERIES, EXPORT_SCHEMA, ITEM_MONTH_KEY, TEXT, extended
from supplytrace.scratch import materialize
from supplytrace.sources.archive import Batch
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.table import StoredTable
from supplytrace.sources.warehouse import Warehouse

# Parsers for the non-string warehouse columns. Their order determines which error is reported for a row.
PARSERS = {"fecha": parse_date, "cantidad": parse_quantity, "updated_at": parse_instant}


def parse_export(export_df: DataFrame) -> DataFrame:
    """Parse the export's columns into their schema types. Unparseable values become null."""
    return export_df.withColumns(
        {name: parse(F.col(name)) for name, parse in PARSERS.items()}
    )


def validate_export(export_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each row's first validation error, or null if the row is valid."""
    validation_error = F.when(
        F.greatest(*map(F.isnull, export_df.columns)), "null_value"
    )
    for name, parse in PARSERS.items():
        validation_error = validation_error.when(
            parse(F.col(name)).isNull(), f"bad_{name}"
        )
    validation_error = validation_error.when(
        F.col("in_catalog").isNull(), "unknown_item"
    )
    item_lookup_df = catalog_df.select("insumo_codigo", F.lit(True).alias("in_catalog"))
    return lookup_join(export_df, item_lookup_df, ["insumo_codigo"], "left").select(
        *export_df.columns, validation_error.alias("problem")
    )


def get_quarantine_table(warehouse: Warehouse) -> StoredTable:
    """Return the table that stores rejected export rows with their original string values."""
    return warehouse.table(
        f"quarantine_{DELIVERIES}",
        extended(EXPORT_SCHEMA, problem=TEXT, _batch_id=TEXT),
    )


def load_export(
    warehouse: Warehouse, export_df: DataFrame, catalog_df: DataFrame
) -> tuple[int, int]:
    """Archive valid rows as one batch, append them to the raw table, and quarantine invalid rows.

    Returns the loaded and quarantined row counts. The watermark is not advanced, because a backfill
    does not imply that recent changes have been loaded.
    """
    validated_df = materialize(validate_export(export_df, catalog_df))
    valid_df = validated_df.filter(F.col("problem").isNull())
    rejected_df = validated_df.filter(F.col("problem").isNotNull())
    batch = Batch(datetime.now(timezone.utc))
    with warehouse.archive(DELIVERIES).writing_batch(
        parse_export(valid_df), batch
    ) as archived_df:
        get_quarantine_table(warehouse).append(
            rejected_df.withColumn("_batch_id", F.lit(batch.id))
        )
    warehouse.raw(DELIVERIES).append(archived_df)
    return archived_df.count(), rejected_df.count()


def backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill historical deliveries into a scratch warehouse and return every row with its validation result."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_export(warehouse, dataset.export(), dataset.catalog())
    loaded_df = warehouse.raw(DELIVERIES).read().withColumn("cantidad", to_decimal())
    rejected_df = parse_export(get_quarantine_table(warehouse).read())
    return union_all([loaded_df, rejected_df]).select(*DELIVERIES.columns, "problem")


def reconcile_totals(
    backfill_df: DataFrame, trusted_df: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Reconcile item-month quantity totals against a trusted source, for the months the backfill covers."""
    backfill_months = backfill_df.agg(F.collect_set(month_start())).scalar()
    filtered_trusted_df = trusted_df.filter(
        F.array_contains(backfill_months, month_start())
    )
    totals_df = (
        union_all(
            df.select("insumo_codigo", period(), F.col("cantidad").alias(total_col))
            for total_col, df in (
                ("backfill_total", backfill_df),
                ("trusted_total", filtered_trusted_df),
            )
        )
        .groupBy(*ITEM_MONTH_KEY)
        .agg(
            F.sum("backfill_total").alias("backfill_total"),
            F.sum("trusted_total").alias("trusted_total"),
        )
    )
    difference = F.zeroifnull("backfill_total") - F.zeroifnull("trusted_total")
    status = (
        F.when(F.col("trusted_total").isNull(), "only_backfill")
        .when(F.col("backfill_total").isNull(), "only_trusted")
        .when(F.abs(difference) <= tolerance, "match")
        .otherwise("mismatch")
    )
    return cast_decimals_to_double(
        totals_df.withColumns({"difference": difference, "status": status})
    )


def backfill_reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the deduplicated export's totals against the source before sign-off."""
    dataset = Dataset(spark, data_dir)
    deduplicated_df = (
        parse_export(dataset.export())
        .select("id", "insumo_codigo", "fecha", "cantidad")
        .dropna()
        .distinct()
    )
    return reconcile_totals(deduplicated_df, dataset.source(DELIVERIES))
