"""Stage volumes by counterparty and item, and stratified sampling for audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from supplytrace.functions.dates import period
from supplytrace.functions.quantities import cast_decimals_to_double, safe_divide, total
from supplytrace.schema import ROW_KEY, STAGES, Stage
from supplytrace.scratch import materialize
from supplytrace.sources.dataset import Dataset


def compute_counterparty_shares(
    current: DataFrame, stages: Sequence[Stage]
) -> DataFrame:
    """Compute monthly event count, quantity, share and rank per counterparty. Names are trimmed and lowercased."""
    role = F.coalesce(
        *[
            F.when(F.col("table_name") == stage.name, stage.counterparty)
            for stage in stages
        ]
    )
    party = F.lower(F.trim(F.coalesce(*[stage.counterparty for stage in stages])))
    monthly = current.groupBy(role.alias("role"), party.alias("party"), period()).agg(
        F.count("*").alias("events"), total().alias("cantidad")
    )
    # Each window partition has one row per supplier, ward or insurer, regardless of input volume.
    role_month_window = Window.partitionBy("role", "periodo")
    ranked = monthly.withColumns(
        {
            "share": safe_divide("cantidad", F.sum("cantidad").over(role_month_window)),
            "position": F.rank().over(role_month_window.orderBy(F.desc("cantidad"))),
        }
    )
    return cast_decimals_to_double(ranked)


def counterparty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, share and rank per supplier, ward and insurer. These columns are in raw but not in any mart."""
    stages = [stage for stage in STAGES if stage.counterparty]
    return compute_counterparty_shares(
        Dataset(spark, data_dir).current(*stages), stages
    )


def find_most_frequent_items(df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` item codes by row count for each ``table_name``.

    Partial aggregation runs before the shuffle, so exact counts cost no more than a sketch would.
    """
    counts = materialize(df.groupBy("table_name", "insumo_codigo").count())
    rank_window = Window.partitionBy("table_name").orderBy(
        F.desc("count"), "insumo_codigo"
    )
    return (
        counts.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .join(
            counts.groupBy("table_name").agg(F.sum("count").alias("table_rows")),
            "table_name",
        )
        .select(
            "table_name",
            "position",
            "insumo_codigo",
            F.col("count").alias("estimated_rows"),
            "table_rows",
        )
    )


def approx_heavy_items(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Find the ``top_n`` most frequent items (heavy hitters) in each raw table, with their row counts."""
    return find_most_frequent_items(Dataset(spark, data_dir).history(), top_n)


def stratified_sample(current: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to ``sample_size`` rows per table and month. ``weight`` is the number of rows each represents.

    Selecting the smallest key hashes gives a uniform sample within each stratum, is independent of input
    order, and lets each task keep only ``sample_size`` rows per stratum before the shuffle.
    """
    stratum_cols = ["table_name", "periodo"]
    population = materialize(
        current.select("table_name", period(), "id", "insumo_codigo", "cantidad")
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    hash_rank = F.row_number().over(
        stratum_window.orderBy(F.xxhash64(F.lit(seed), *ROW_KEY), "id")
    )
    sampled = population.withColumn("ticket", hash_rank).filter(
        F.col("ticket") <= sample_size
    )
    stratum_sizes = population.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_rows")
    )
    return sampled.join(stratum_sizes, stratum_cols).select(
        *stratum_cols,
        F.row_number().over(stratum_window.orderBy("id")).alias("draw"),
        "id",
        "insumo_codigo",
        "cantidad",
        "stratum_rows",
        (F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size))).alias(
            "weight"
        ),
    )


def audit_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of every stage and month, for auditing against paper documents."""
    return stratified_sample(Dataset(spark, data_dir).current(), sample_size, seed)
