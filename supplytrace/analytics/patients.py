"""Patient-level supply usage. Outputs never contain chart numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.functions.dates import period
from supplytrace.functions.privacy import DEMO_PEPPER, PrivacyConfig
from supplytrace.functions.quantities import total
from supplytrace.operators.ordering import Ordering, previous_non_null, running_total
from supplytrace.operators.skew import lookup_join
from supplytrace.schema import CLINICAL
from supplytrace.scratch import materialize
from supplytrace.sources.dataset import Dataset

# 2 ** 14 registers give a standard error of 0.8 %.
SKETCH_PRECISION = 14


def build_supply_episodes(
    records: DataFrame, pepper: str, max_gap_days: int = 7
) -> DataFrame:
    """Sessionize current records into one row per patient episode, splitting on gaps over ``max_gap_days``."""
    chart_col = "nro_historia"
    order_cols = ["fecha", "id"]
    pseudonym = PrivacyConfig(pseudonymize=True, pepper=pepper).patient_ref(
        records.sparkSession, F.col(chart_col)
    )

    def sessionize(df: DataFrame, ordering: Ordering) -> DataFrame:
        with_previous_date = ordering.annotate(
            df, day_before=previous_non_null(F.col("fecha"))
        )
        starts_episode = F.when(
            F.datediff("fecha", "day_before") <= max_gap_days, 0
        ).otherwise(1)
        return (
            ordering.annotate(with_previous_date, episode=running_total(starts_episode))
            .groupBy(chart_col, "episode")
            .agg(
                F.min("fecha").alias("first_fecha"),
                F.max("fecha").alias("last_fecha"),
                F.count("*").alias("records"),
                F.count_distinct("insumo_codigo").alias("item_count"),
                total().cast("double").alias("cantidad"),
            )
        )

    patient_records = materialize(
        records.filter(F.col(chart_col) != "").select(
            chart_col, *order_cols, "insumo_codigo", "cantidad"
        )
    )
    episodes = Ordering.measure(patient_records, [chart_col], order_cols).per_group(
        patient_records, sessionize
    )
    return episodes.select(pseudonym.alias("paciente_ref"), "*").drop(chart_col)


def patient_supply_episodes(
    spark: SparkSession, data_dir: str, pepper: str = DEMO_PEPPER
) -> DataFrame:
    """Group each patient's clinical records into pseudonymized episodes of supply use."""
    return build_supply_episodes(Dataset(spark, data_dir).current(CLINICAL), pepper)


def estimate_patients_per_family(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count records and estimate distinct patients by family and month. Family subtotals have a null month.

    Subtotals merge the monthly HyperLogLog sketches, so the records are scanned only once.
    """
    patient_records = records.filter(F.col("nro_historia") != "")
    monthly = (
        lookup_join(
            patient_records,
            catalog.select("insumo_codigo", "familia"),
            ["insumo_codigo"],
        )
        .groupBy("familia", period())
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("nro_historia", SKETCH_PRECISION).alias("charts"),
        )
    )
    return monthly.groupingSets(
        [["familia", "periodo"], ["familia"]], "familia", "periodo"
    ).agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("charts")).alias("patients"),
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients who used each item family, per month and overall."""
    dataset = Dataset(spark, data_dir)
    return estimate_patients_per_family(dataset.source(CLINICAL), dataset.catalog())
