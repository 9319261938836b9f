"""Coverage gaps by family, item and ward, and their month-over-month trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from supplytrace.functions.dates import month_index, period
from supplytrace.functions.quantities import cast_decimals_to_double, safe_divide
from supplytrace.marts.gaps import (
    CAPTURE_STAGES,
    classify_gap,
    item_month_totals,
    sum_by_stage,
)
from supplytrace.marts.indicators import with_coverage
from supplytrace.schema import BILLING, CLINICAL, DELIVERIES, ITEM_MONTH_KEY
from supplytrace.sources.dataset import Dataset

# Aggregation levels of the family/month cube, indexed by grouping id.
LEVELS = ["family_month", "family", "month", "total"]


def compute_family_coverage(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute stage totals and coverage at every level of the family/month cube.

    Items missing from the catalog are grouped under a null family. Subtotal coverage is a ratio of sums.
    """
    quantity_cols = [stage.quantity for stage in CAPTURE_STAGES]
    cube = (
        totals.join(catalog, "insumo_codigo", "left")
        .cube("familia", "periodo")
        .agg(
            F.grouping_id().alias("grouping"),
            *[F.sum(name).alias(name) for name in quantity_cols],
        )
    )
    level = F.get(F.lit(LEVELS), F.col("grouping").cast("int"))
    return cast_decimals_to_double(
        with_coverage(
            cube.select(level.alias("level"), "familia", "periodo", *quantity_cols)
        )
    )


def coverage_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break coverage down by item family and month, with all subtotals and the grand total."""
    dataset = Dataset(spark, data_dir)
    return compute_family_coverage(
        item_month_totals(dataset.current(*CAPTURE_STAGES), CAPTURE_STAGES),
        dataset.catalog(),
    )


def rank_items_by_clinical_gap(totals: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` items by clinical gap, with their share of the month's total gap."""
    gaps = totals.withColumn(
        "unrecorded", F.col("qty_entrega") - F.col("qty_hc")
    ).filter("unrecorded > 0")
    # Spark applies the top-N limit within each task before shuffling by month.
    rank_window = Window.partitionBy("periodo").orderBy(
        F.desc("unrecorded"), "insumo_codigo"
    )
    top_items = gaps.withColumn("position", F.row_number().over(rank_window)).filter(
        F.col("position") <= top_n
    )
    monthly = gaps.groupBy("periodo").agg(F.sum("unrecorded").alias("month_total"))
    shares = top_items.join(monthly, "periodo").withColumn(
        "share", safe_divide("unrecorded", "month_total")
    )
    return cast_decimals_to_double(
        shares.select("periodo", "position", "insumo_codigo", "unrecorded", "share")
    )


def top_unrecorded_items(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` items by quantity delivered but not recorded clinically."""
    stages = (DELIVERIES, CLINICAL)
    return rank_items_by_clinical_gap(
        item_month_totals(Dataset(spark, data_dir).current(*stages), stages), top_n
    )


def find_underbilled_streaks(totals: DataFrame, min_months: int) -> DataFrame:
    """Find each item's streaks of consecutive months in which less was billed than delivered."""
    underbilled = totals.withColumn(
        "unbilled", F.col("qty_entrega") - F.col("qty_facturacion")
    ).filter("unbilled > 0")
    # Gaps and islands: month index minus row number is constant within a streak, so it identifies the streak.
    streak_id = month_index("periodo") - F.row_number().over(
        Window.partitionBy("insumo_codigo").orderBy("periodo")
    )
    return (
        underbilled.withColumn("run", streak_id)
        .groupBy("insumo_codigo", "run")
        .agg(
            F.min("periodo").alias("first_month"),
            F.max("periodo").alias("last_month"),
            F.count("*").alias("months"),
            F.sum("unbilled").cast("double").alias("unbilled"),
        )
        .filter(F.col("months") >= min_months)
        .drop("run")
    )


def gap_streaks(spark: SparkSession, data_dir: str, min_months: int = 3) -> DataFrame:
    """Find items billed below their delivered quantity for at least ``min_months`` consecutive months."""
    stages = (DELIVERIES, BILLING)
    return find_underbilled_streaks(
        item_month_totals(Dataset(spark, data_dir).current(*stages), stages), min_months
    )


def count_gap_reason_transitions(totals: DataFrame) -> DataFrame:
    """Count gap reason transitions between consecutive calendar months of the same item."""
    month_window = Window.partitionBy("insumo_codigo").orderBy("periodo")
    transitions = totals.select(
        F.lag(classify_gap()).over(month_window).alias("from_motivo"),
        classify_gap().alias("to_motivo"),
        (
            month_index("periodo") - F.lag(month_index("periodo")).over(month_window)
        ).alias("months_apart"),
    )
    counts = (
        transitions.filter("months_apart = 1")
        .groupBy("from_motivo", "to_motivo")
        .agg(F.count("*").alias("transitions"))
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_motivo"))
    return counts.withColumn("share", F.col("transitions") / outgoing_total)


def gap_reason_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month transitions between gap reasons to show which gaps persist."""
    return count_gap_reason_transitions(
        item_month_totals(Dataset(spark, data_dir).current())
    )


def aggregate_ward_deliveries(movements: DataFrame) -> DataFrame:
    """Aggregate ``delivered`` quantity by item, month and ward, with item-month totals across all wards.

    ``movements`` is the union of deliveries and clinical records with positive quantities. The totals,
    ``item_delivered`` and ``item_recorded``, are summed over a window with one row per ward.
    """
    item_month_window = Window.partitionBy(*ITEM_MONTH_KEY)
    return (
        movements.groupBy("insumo_codigo", period(), "sector_destino")
        .agg(*sum_by_stage((DELIVERIES, CLINICAL)))
        .select(
            *ITEM_MONTH_KEY,
            "sector_destino",
            F.col("qty_entrega").alias("delivered"),
            F.sum("qty_entrega").over(item_month_window).alias("item_delivered"),
            F.sum("qty_hc").over(item_month_window).alias("item_recorded"),
        )
        .filter("delivered > 0")
    )


def allocate_gaps_to_wards(current: DataFrame) -> DataFrame:
    """Allocate each item's clinical gap to wards pro rata by delivered quantity, and sum by ward and month."""
    gap = F.greatest(F.col("item_delivered") - F.col("item_recorded"), F.lit(0))
    return (
        aggregate_ward_deliveries(current.filter("cantidad > 0"))
        .groupBy("sector_destino", "periodo")
        .agg(
            F.sum("delivered").cast("double").alias("delivered"),
            F.sum(F.col("delivered") * safe_divide(gap, "item_delivered")).alias(
                "unrecorded"
            ),
        )
        .withColumn("unrecorded_share", safe_divide("unrecorded", "delivered"))
    )


def ward_unrecorded_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate unrecorded quantities to the receiving wards, since clinical records have no ward."""
    return allocate_gaps_to_wards(
        Dataset(spark, data_dir).current(DELIVERIES, CLINICAL)
    )
