"""Ingestion monitoring: data freshness and load incidents."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from supplytrace.functions.dates import (
    EPOCH,
    to_micros,
    micros_between,
    seconds_between,
    utc,
)
from supplytrace.ingest.watermarks import get_latest_state
from supplytrace.operators.tables import union_with_table_name
from supplytrace.schema import TableSpec
from supplytrace.sources.dataset import Dataset

# A nightly load is overdue after 24 hours plus a 3-hour grace period.
MAX_LOAD_INTERVAL = timedelta(hours=27)


def freshness(
    sources: Mapping[TableSpec, DataFrame],
    state_df: DataFrame,
    at: datetime,
    max_gap: timedelta = MAX_LOAD_INTERVAL,
) -> DataFrame:
    """Return each table's watermark lag as of ``at``, its pending row count, and whether a load is overdue."""
    latest_state = get_latest_state(state_df, sources)

    def build_table_report(spec: TableSpec) -> DataFrame:
        watermark, last_ingested_at = latest_state.get(spec, (EPOCH, None))
        pending_df = sources[spec].filter(F.col(spec.cursor) > watermark)
        return pending_df.agg(
            F.lit(watermark).alias("watermark"),
            F.lit(last_ingested_at).cast("timestamp").alias("last_ingested_at"),
            seconds_between(F.lit(watermark), F.lit(at)).alias("lag_seconds"),
            F.count("*").alias("pending_rows"),
            F.min(spec.cursor).alias("oldest_pending"),
            F.lit(last_ingested_at is None or at - last_ingested_at > max_gap).alias(
                "stale"
            ),
        )

    return union_with_table_name({spec: build_table_report(spec) for spec in sources})


def ingest_freshness(
    spark: SparkSession, data_dir: str, at: datetime = utc(2026, 4, 1, 9)
) -> DataFrame:
    """Report how far each raw table lags behind its source, and flag those that missed the nightly load."""
    dataset = Dataset(spark, data_dir)
    return freshness(dataset.sources(), dataset.state(), at)


def find_load_incidents(
    state_df: DataFrame, history_df: DataFrame, max_gap: timedelta = MAX_LOAD_INTERVAL
) -> DataFrame:
    """Find late loads and watermark rewinds (``amount`` in seconds) and uncommitted batches (``amount`` in rows)."""

    def build_incident(name: str, condition: Column, amount: Column) -> Column:
        return F.when(
            condition, F.struct(F.lit(name).alias("incident"), amount.alias("amount"))
        )

    # The log has one row per load, so window partitions stay small regardless of table size.
    load_window = Window.partitionBy("table_name").orderBy("last_ingested_at")
    loads_df = state_df.distinct().select(
        "table_name",
        F.col("last_ingested_at").alias("occurred_at"),
        F.col("last_batch_id").alias("batch_id"),
        "watermark",
        F.lag("last_ingested_at").over(load_window).alias("previous_load"),
        F.lag("watermark").over(load_window).alias("previous_watermark"),
    )
    is_late = micros_between("previous_load", "occurred_at") > to_micros(max_gap)
    is_rewind = F.col("watermark") < F.col("previous_watermark")
    incidents = F.array(
        build_incident(
            "late_load", is_late, seconds_between("previous_load", "occurred_at")
        ),
        build_incident(
            "rewind", is_rewind, seconds_between("watermark", "previous_watermark")
        ),
    )
    uncommitted_df = (
        history_df.groupBy("table_name", F.col("_batch_id").alias("batch_id"))
        .agg(F.min("_ingested_at").alias("occurred_at"), F.count("*").alias("amount"))
        .join(loads_df, ["table_name", "batch_id"], "left_anti")
        .withColumn("incident", F.lit("uncommitted"))
    )
    columns = ("table_name", "incident", "occurred_at", "batch_id", "amount")
    return (
        loads_df.select("*", F.inline(F.array_compact(incidents)))
        .select(*columns)
        .unionByName(uncommitted_df)
    )


def ingest_log_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed nightly loads, watermark rewinds, and batches written to raw but never committed."""
    dataset = Dataset(spark, data_dir)
    return find_load_incidents(dataset.state(), dataset.history())
