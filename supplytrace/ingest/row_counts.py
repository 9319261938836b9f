"""Row-count history, used to detect sources that have stopped growing or have shrunk."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from supplytrace.operators.ordering import Ordering, running_total
from supplytrace.operators.tables import count_rows, union_all
from supplytrace.schema import ROW_KEY, TableSpec
from supplytrace.scratch import materialize
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.warehouse import Warehouse


def record_row_counts(
    warehouse: Warehouse, sources: Mapping[TableSpec, DataFrame]
) -> None:
    """Append the row count of every source to the history, all with the same capture time."""
    counts_df = count_rows(sources).select(
        F.lit(datetime.now(timezone.utc)).alias("captured_at"), "*"
    )
    warehouse.row_counts.append(counts_df.hint("rebalance"))


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the row counts of the four sources in a new history table, and return it."""
    warehouse = Warehouse.scratch(spark)
    record_row_counts(warehouse, Dataset(spark, data_dir).sources())
    return warehouse.row_counts.read()


def derive_row_counts_from_raw(history_df: DataFrame) -> DataFrame:
    """Count the distinct ids in raw after each load, for a warehouse with no recorded row-count history.

    Each id is counted at its first load, which turns a distinct count per load into a running sum.
    """
    loaded_df = history_df.withColumnRenamed("_ingested_at", "captured_at")
    first_seen_df = loaded_df.groupBy(*ROW_KEY).agg(
        F.min("captured_at").alias("captured_at")
    )
    # Union in all rows with a null id, so that a load with no new ids still gets an entry.
    new_id_counts_df = materialize(
        union_all([first_seen_df, loaded_df.select("table_name", "captured_at")])
        .groupBy("captured_at", "table_name")
        .agg(F.count("id").alias("new_ids"))
    )
    load_ordering = Ordering.measure(new_id_counts_df, ["table_name"], ["captured_at"])
    return load_ordering.annotate(
        new_id_counts_df, row_count=running_total(F.col("new_ids"))
    ).drop("new_ids")


def get_latest_row_counts(counts_df: DataFrame, entries: int) -> DataFrame:
    """Return the latest entries of a row-count history, numbered from 1."""
    newest_first = (F.desc("captured_at"), F.asc("table_name"))
    position = F.row_number().over(Window.orderBy(*newest_first))
    return (
        counts_df.orderBy(*newest_first)
        .limit(entries)
        .select(position.alias("position"), "*")
    )


def recent_row_counts(
    spark: SparkSession, data_dir: str, entries: int = 10, recorded: bool = False
) -> DataFrame:
    """Return the latest row counts (ten by default), derived from raw or, if ``recorded``, read from the stored history."""
    dataset = Dataset(spark, data_dir)
    return get_latest_row_counts(
        (
            dataset.row_counts()
            if recorded
            else derive_row_counts_from_raw(dataset.history())
        ),
        entries,
    )
