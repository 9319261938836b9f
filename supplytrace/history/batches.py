"""Batch statistics and load delays derived from the raw layer, independently of the state log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from supplytrace.functions.dates import EPOCH, micros_between, period
from supplytrace.operators.skew import lookup_join
from supplytrace.schema import ROW_KEY
from supplytrace.scratch import materialize
from supplytrace.sources.dataset import Dataset

DELAY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def compute_batch_stats(history_df: DataFrame) -> DataFrame:
    """Compute each batch's row counts and the watermark before and after it.

    The watermark never decreases, so a rewound or repeated load shows up in ``reread_rows``,
    the number of rows at or before the previous watermark.
    """
    batch_key = ["table_name", "batch_id"]
    records_df = history_df.withColumnRenamed("_batch_id", "batch_id")
    # The window runs over one row per batch.
    load_window = Window.partitionBy("table_name").orderBy("ingested_at", "batch_id")
    preceding_window = load_window.rowsBetween(Window.unboundedPreceding, -1)
    batches_df = materialize(
        records_df.groupBy(*batch_key)
        .agg(
            F.min("_ingested_at").alias("ingested_at"),
            F.max("updated_at").alias("max_updated_at"),
        )
        .withColumn(
            "previous_watermark",
            F.greatest(F.max("max_updated_at").over(preceding_window), F.lit(EPOCH)),
        )
    )
    return (
        lookup_join(records_df, batches_df, batch_key)
        .groupBy(*batches_df.columns)
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if(F.col("updated_at") <= F.col("previous_watermark")).alias(
                "reread_rows"
            ),
        )
        .select(
            *batch_key,
            "ingested_at",
            "stored_rows",
            "distinct_ids",
            "max_updated_at",
            "previous_watermark",
            F.greatest("previous_watermark", "max_updated_at").alias("watermark"),
            "reread_rows",
        )
    )


def raw_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct batch row counts and watermarks from the raw layer alone, for when the state log is lost."""
    return compute_batch_stats(Dataset(spark, data_dir).history())


def compute_load_delays(history_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Summarize the delay in hours from each fact's business date to its first ingestion, per table and month.

    The count and maximum are exact. Quantiles use mergeable sketches with a relative rank error of at most
    ``1 / accuracy``, which avoids a full sort of each month.
    """
    first_loads_df = history_df.groupBy(*ROW_KEY).agg(
        F.min_by("fecha", "_ingested_at").alias("fecha"),
        F.min("_ingested_at").alias("_ingested_at"),
    )
    delay_hours = (
        micros_between(F.col("fecha").cast("timestamp"), "_ingested_at") / 3_600_000_000
    )
    quantiles = F.percentile_approx(
        delay_hours, list(DELAY_QUANTILES.values()), accuracy
    )
    return first_loads_df.groupBy("table_name", period()).agg(
        F.count("*").alias("facts"),
        F.max(delay_hours).alias("max_hours"),
        *[quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)],
    )


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay quantiles to help decide when a month can be closed."""
    return compute_load_delays(Dataset(spark, data_dir).history())
