"""Sync a current-state table with full snapshots of its source, using upserts and soft deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.functions.quantities import to_decimal
from supplytrace.operators.versions import latest_version
from supplytrace.schema import BILLING, TableSpec
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.table import StoredTable
from supplytrace.sources.warehouse import Warehouse


def merge_snapshot(target: StoredTable, spec: TableSpec, snapshot_df: DataFrame) -> int:
    """Atomically merge a snapshot into ``target`` by key, and record each row's ``action``.

    Snapshot rows take precedence regardless of change time. Rows missing from the snapshot are soft-deleted.
    Both sides must have one row per key. Returns the new row count.
    """
    row_struct = F.struct(*spec.columns)
    stored = F.col("stored")
    incoming = F.col("incoming")
    action = (
        F.when(stored.isNull(), "inserted")
        .when(incoming.isNull(), "deleted_at_source")
        .when(stored == incoming, "unchanged")
        .otherwise("updated")
    )
    joined_df = (
        target.read()
        .select(spec.key, row_struct.alias("stored"))
        .join(
            snapshot_df.select(spec.key, row_struct.alias("incoming")), spec.key, "full"
        )
    )
    merged_df = joined_df.select(
        F.coalesce(incoming, stored).alias("row"), action.alias("action")
    )
    return target.publish(merged_df.select("row.*", "action"))


def current_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with the latest raw billing rows, merge in a full source snapshot, and return the result."""
    dataset = Dataset(spark, data_dir)
    target = Warehouse.scratch(spark).table(f"current_{BILLING}")
    target.publish(
        latest_version(dataset.raw(BILLING))
        .withColumn("cantidad", to_decimal())
        .select(*BILLING.columns)
    )
    merge_snapshot(target, BILLING, dataset.source(BILLING))
    return target.read()
