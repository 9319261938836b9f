"""Point-in-time metrics (vintages), as known before late-arriving rows and corrections changed them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from supplytrace.functions.dates import month_start, period, utc
from supplytrace.functions.quantities import cast_decimals_to_double, total
from supplytrace.marts.gaps import CAPTURE_STAGES, classify_gap, sum_by_stage
from supplytrace.marts.indicators import with_coverage
from supplytrace.operators.skew import repartition_unless_skewed
from supplytrace.operators.versions import VERSION_ORDER
from supplytrace.schema import ROW_KEY
from supplytrace.sources.dataset import Dataset


def find_restatements(history_df: DataFrame, closed_at: datetime) -> DataFrame:
    """Return the item-months before ``closed_at`` whose current totals differ from those known at the close.

    A single pass finds each record's as-of-close and current versions. Unchanged records cancel out.
    """
    version = F.struct(*VERSION_ORDER, "insumo_codigo", "fecha", "cantidad")
    state_exprs = {
        "old": F.when(F.col("_ingested_at") < closed_at, version),
        "new": version,
    }
    states_df = history_df.groupBy(*ROW_KEY).agg(
        F.array(
            *[
                F.max(expr).withField("state", F.lit(state))
                for state, expr in state_exprs.items()
            ]
        ).alias("states")
    )
    sum_exprs = [
        total(
            where=(F.col("table_name") == stage.name) & (F.col("state") == state)
        ).alias(f"{state}_{stage.prefix}")
        for stage in CAPTURE_STAGES
        for state in state_exprs
    ]
    closed_periods_df = states_df.select("table_name", F.inline("states")).filter(
        month_start() < closed_at
    )
    totals_df = closed_periods_df.groupBy("insumo_codigo", period()).agg(*sum_exprs)
    is_restated = F.greatest(
        *[F.col(f"old_{s.prefix}") != F.col(f"new_{s.prefix}") for s in CAPTURE_STAGES]
    )
    return cast_decimals_to_double(
        totals_df.filter(is_restated).withColumns(
            {f"{state}_motivo": classify_gap(state) for state in state_exprs}
        )
    )


def gap_restatements(
    spark: SparkSession, data_dir: str, closed_at: datetime = utc(2026, 1, 1)
) -> DataFrame:
    """List the item-months in closed periods that have changed since the year-end close."""
    return find_restatements(
        Dataset(spark, data_dir).history(*CAPTURE_STAGES), closed_at
    )


def build_monthly_vintages(history_df: DataFrame) -> DataFrame:
    """Compute monthly totals and coverage as of the end of each month in which data was ingested.

    Each version gets a validity interval covering the month ends at which it was current. Only the totals per
    interval are exploded across those month ends, so the input is not rescanned for each vintage.
    """
    valid_from = F.add_months(month_start("_ingested_at"), 1)
    # Deduplicate to at most one version per record and ingestion month.
    monthly_versions_df = (
        repartition_unless_skewed(history_df, ROW_KEY)
        .groupBy(*ROW_KEY, valid_from.alias("since"))
        .agg(F.max(F.struct(*VERSION_ORDER, "fecha", "cantidad")).alias("version"))
    )
    version_window = Window.partitionBy(*ROW_KEY).orderBy("since")
    interval_totals_df = (
        monthly_versions_df.withColumns(
            {
                "version": F.max("version").over(version_window),
                "until": F.lead("since").over(version_window),
            }
        )
        .groupBy("since", "until", month_start("version.fecha").alias("periodo"))
        .agg(*sum_by_stage(CAPTURE_STAGES, "version.cantidad"))
    )
    month_ends = history_df.agg(F.collect_set(valid_from)).scalar()
    totals_df = (
        interval_totals_df.withColumn("month_ends", month_ends)
        .withColumn("as_of", F.explode("month_ends"))
        .filter("as_of >= since AND (until IS NULL OR as_of < until)")
        .groupBy("as_of", "periodo")
        .agg(*[F.sum(stage.quantity).alias(stage.quantity) for stage in CAPTURE_STAGES])
    )
    return cast_decimals_to_double(with_coverage(totals_df))


def coverage_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct monthly coverage as of every month end to show how long the metrics take to stabilize."""
    return build_monthly_vintages(Dataset(spark, data_dir).history(*CAPTURE_STAGES))
