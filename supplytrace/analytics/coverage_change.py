"""Decompose month-over-month coverage changes into capture rate and item mix effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from supplytrace.functions.quantities import safe_divide
from supplytrace.marts.gaps import CAPTURE_STAGES, item_month_totals
from supplytrace.marts.indicators import INDICATORS
from supplytrace.sources.dataset import Dataset


def decompose_coverage_change(totals: DataFrame) -> DataFrame:
    """Decompose the coverage ``change`` for each indicator and month into mix and capture effects.

    Both effects are measured on items delivered in both months. Expected coverage applies the previous month's
    capture rates to the current mix. ``mix_effect`` is expected minus previous coverage, and ``capture_effect``
    is current minus expected coverage. Items delivered in only one of the months account for the residual.
    """
    indicator_structs = [
        F.struct(
            F.lit(indicator.name).alias("indicador"),
            F.col(indicator.numerator.quantity).alias("captured"),
            F.col(indicator.denominator.quantity).alias("delivered"),
        )
        for indicator in INDICATORS
    ]
    items = totals.select(
        "insumo_codigo", "periodo", F.inline(F.array(*indicator_structs))
    )
    is_common = F.expr(
        "delivered > 0 AND before.delivered > 0 AND add_months(before.periodo, 1) = periodo"
    )

    def sum_common_items(value: Column | str) -> Column:
        return F.sum(
            F.when(is_common, F.col(value) if isinstance(value, str) else value)
        )

    expected_captured = safe_divide("before.captured", "before.delivered") * F.col(
        "delivered"
    )
    monthly = (
        _with_previous_month(items, "indicador", "insumo_codigo")
        .groupBy("indicador", "periodo")
        .agg(
            F.count_if(is_common).alias("common_items"),
            F.sum("captured").alias("captured"),
            F.sum("delivered").alias("delivered"),
            safe_divide(
                sum_common_items("captured"), sum_common_items("delivered")
            ).alias("reached"),
            safe_divide(
                sum_common_items(expected_captured), sum_common_items("delivered")
            ).alias("expected"),
            safe_divide(
                sum_common_items("before.captured"),
                sum_common_items("before.delivered"),
            ).alias("started"),
        )
    )
    return (
        _with_previous_month(monthly, "indicador")
        .filter("common_items > 0")
        .select(
            "indicador",
            "periodo",
            "common_items",
            (
                safe_divide("captured", "delivered")
                - safe_divide("before.captured", "before.delivered")
            ).alias("change"),
            (F.col("reached") - F.col("expected")).alias("capture_effect"),
            (F.col("expected") - F.col("started")).alias("mix_effect"),
        )
    )


def _with_previous_month(df: DataFrame, *keys: str) -> DataFrame:
    """Add the preceding row's values as ``before``. Each key has one row per month, regardless of movement volume."""
    month_window = Window.partitionBy(*keys).orderBy("periodo")
    return df.withColumn(
        "before", F.lag(F.struct("periodo", "captured", "delivered")).over(month_window)
    )


def coverage_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's coverage change into a capture rate effect and an item mix effect."""
    return decompose_coverage_change(
        item_month_totals(
            Dataset(spark, data_dir).current(*CAPTURE_STAGES), CAPTURE_STAGES
        )
    )
