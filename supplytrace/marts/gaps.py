"""The gap mart: the quantity at each stage per item and month, with the reason for any discrepancy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from supplytrace.functions.dates import period
from supplytrace.functions.quantities import (
    TOLERANCE,
    TOTAL_TYPE,
    cast_decimals_to_double,
    total,
)
from supplytrace.schema import (
    BILLING,
    CLINICAL,
    DELIVERIES,
    ITEM_MONTH_KEY,
    PURCHASES,
    STAGES,
    Stage,
)

QUANTITY_COLUMNS = tuple(stage.quantity for stage in STAGES)

# Stage pairs to compare. Each delta is the upstream total minus the downstream total.
DELTA_STAGE_PAIRS = (
    (PURCHASES, DELIVERIES),
    (DELIVERIES, CLINICAL),
    (DELIVERIES, BILLING),
)

# Stages used to classify gaps and compute coverage. Purchases are excluded from both.
CAPTURE_STAGES = (DELIVERIES, CLINICAL, BILLING)


def sum_by_stage(
    stages: Sequence[Stage],
    quantity: Column | str = "cantidad",
    table: str = "table_name",
) -> list[Column]:
    """Return one exact conditional sum per stage, so a single aggregation pivots the stages without a join."""
    return [
        total(quantity, F.col(table) == stage.name).alias(stage.quantity)
        for stage in stages
    ]


def sum_stage_totals() -> list[Column]:
    """Return one sum per stage column, for rolling up partial totals from :func:`sum_by_stage`."""
    return [F.sum(name).cast(TOTAL_TYPE).alias(name) for name in QUANTITY_COLUMNS]


def item_month_totals(
    current_df: DataFrame, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Compute each stage's decimal total per item and month from the union of current rows."""
    return current_df.groupBy("insumo_codigo", period()).agg(*sum_by_stage(stages))


def compute_monthly_totals(current_df: DataFrame) -> DataFrame:
    """Compute each stage's decimal total per month, the only input that the indicators need."""
    return current_df.groupBy(period()).agg(*sum_by_stage(STAGES))


def compute_stage_deltas(
    pairs: Sequence[tuple[Stage, Stage]] = DELTA_STAGE_PAIRS,
) -> list[Column]:
    """Return the signed difference between the totals of each pair of stages."""
    return [
        (F.col(a.quantity) - F.col(b.quantity)).alias(f"delta_{a.prefix}_{b.prefix}")
        for a, b in pairs
    ]


def classify_gap(prefix: str = "qty", tolerance: float = TOLERANCE) -> Column:
    """Derive the gap reason (``motivo``) from the exact totals in ``<prefix>_entrega``, ``_hc`` and ``_facturacion``.

    A stage with nothing recorded is classified separately from a quantity mismatch.
    """
    delivered, clinical, billed = (
        F.col(f"{prefix}_{stage.prefix}") for stage in CAPTURE_STAGES
    )
    largest_difference = F.greatest(
        F.abs(delivered - clinical), F.abs(delivered - billed)
    )
    return (
        F.when(delivered == 0, "sin_entrega")
        .when((clinical == 0) & (billed == 0), "no_registrado_hc_ni_facturacion")
        .when(clinical == 0, "no_registrado_hc")
        .when(billed == 0, "no_registrado_facturacion")
        .when(largest_difference > tolerance, "discrepancia")
        .otherwise("completo")
    )


def compute_gap_metrics(current_df: DataFrame) -> DataFrame:
    """Compute the gap mart's totals and reasons, without item names, from the union of current rows."""
    return cast_decimals_to_double(
        item_month_totals(current_df).withColumn("motivo", classify_gap())
    )


def build_gaps(events: DataFrame) -> DataFrame:
    """Build the gap mart, with one row per item and month that has an event. Nothing carries over between months.

    If an item has several name variants, the lexicographic minimum is used so that rebuilds are deterministic.
    A string ``min`` forces a sort aggregate in Spark, so events are first hash-aggregated per name variant.
    """
    grouped_by_name = events.groupBy("insumo_codigo", period(), "insumo_nombre")
    totals = (
        grouped_by_name.agg(*sum_by_stage(STAGES, table="origen_tabla"))
        .groupBy(*ITEM_MONTH_KEY)
        .agg(F.min("insumo_nombre").alias("insumo_nombre"), *sum_stage_totals())
    )
    columns = ("insumo_codigo", "insumo_nombre", "periodo", *QUANTITY_COLUMNS)
    return cast_decimals_to_double(
        totals.select(*columns, *compute_stage_deltas(), classify_gap().alias("motivo"))
    )
