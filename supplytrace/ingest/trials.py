"""Dry runs of incremental loads against a working copy of a warehouse, to preview their effect."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from supplytrace.ingest.incremental import (
    LoadOptions,
    catch_up,
    ingest_table,
    ingest_tables,
    land_delta,
)
from supplytrace.ingest.outcomes import classify_loaded_rows
from supplytrace.operators.tables import union_with_table_name, union_all
from supplytrace.operators.versions import latest_version_agg
from supplytrace.schema import DELIVERIES, STAGES
from supplytrace.session import create_small_df
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.warehouse import Warehouse


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load of the four tables twice, and report per table the rows each run inserted and the final counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.working_copy(dataset)
    sources = dataset.sources()
    loads = ingest_tables(warehouse, sources)
    reruns = ingest_tables(warehouse, sources)
    runs_df = create_small_df(
        spark,
        [
            (
                load.spec.name,
                load.previous_watermark,
                load.rows,
                rerun.watermark,
                rerun.rows,
            )
            for load, rerun in zip(loads, reruns, strict=True)
        ],
        "table_name string, previous_watermark timestamp, rows_inserted long, watermark timestamp, rerun_rows long",
    )
    dfs_by_metric = {
        "archive_rows": union_with_table_name(
            {stage: warehouse.archive(stage).read() for stage in STAGES}
        ),
        "raw_rows": union_with_table_name(warehouse.raws()),
        "state_rows": warehouse.state.read(),
    }
    counts_df = (
        union_all(
            df.select("table_name", F.lit(1).alias(metric))
            for metric, df in dfs_by_metric.items()
        )
        .groupBy("table_name")
        .agg(*[F.count(metric).alias(metric) for metric in dfs_by_metric])
    )
    return runs_df.join(counts_df, "table_name", "left").fillna(0, list(dfs_by_metric))


def ingest_restart_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash just before the deliveries load commits, rerun the load, and return the current rows.

    ``stored_rows`` shows that the delta was appended to raw twice, while each delivery still appears once.
    """
    dataset = Dataset(spark, data_dir)
    crashed_warehouse = Warehouse.working_copy(dataset)
    land_delta(crashed_warehouse, DELIVERIES, dataset.source(DELIVERIES))

    restarted_warehouse = Warehouse(spark, crashed_warehouse.root, base=dataset)
    ingest_table(restarted_warehouse, DELIVERIES, dataset.source(DELIVERIES))
    grouped_by_id = restarted_warehouse.raw(DELIVERIES).read().groupBy("id")
    current_df = grouped_by_id.agg(
        latest_version_agg(DELIVERIES.columns).alias("row"),
        F.count("*").alias("stored_rows"),
    )
    return current_df.select("row.*", "stored_rows")


def ingest_with_lookback(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Load with a lookback window before the watermark, and report which loaded rows were missing or different in raw."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.working_copy(dataset)
    return classify_loaded_rows(
        warehouse,
        ingest_tables(warehouse, dataset.sources(), LoadOptions(lookback=lookback)),
    )


def ingest_catch_up(
    spark: SparkSession, data_dir: str, span: timedelta = timedelta(days=90)
) -> DataFrame:
    """Backfill all deliveries into an empty warehouse one span at a time, and list the committed loads."""
    warehouse = Warehouse.scratch(spark)
    list(
        catch_up(
            warehouse,
            DELIVERIES,
            Dataset(spark, data_dir).source(DELIVERIES),
            LoadOptions(span=span),
        )
    )
    batch_counts_df = (
        warehouse.raw(DELIVERIES)
        .read()
        .groupBy(F.col("_batch_id").alias("last_batch_id"))
        .count()
    )
    load_window = Window.partitionBy("table_name").orderBy("last_ingested_at")
    return (
        warehouse.state.read()
        .join(batch_counts_df, "last_batch_id", "left")
        .select(
            F.row_number().over(load_window).alias("load_number"),
            "watermark",
            "rows_inserted",
            F.sum("count").over(load_window).alias("raw_rows"),
        )
    )
