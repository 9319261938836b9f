"""Inventory analytics: running balances, stockouts and stock reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from supplytrace.functions.dates import from_micros, seconds_between
from supplytrace.functions.quantities import cast_decimals_to_double, safe_divide, total
from supplytrace.marts.gaps import sum_by_stage
from supplytrace.operators.ordering import Ordering, next_non_null
from supplytrace.operators.tables import union_all
from supplytrace.schema import CLINICAL, DELIVERIES, PURCHASES, STOCK
from supplytrace.sources.dataset import Dataset

RECENT_DAYS = 28


def compute_daily_balance(current: DataFrame) -> DataFrame:
    """Compute the running balance, trailing deliveries and days of cover per item and day with movements."""
    daily = (
        current.groupBy("insumo_codigo", "fecha")
        .agg(*sum_by_stage((PURCHASES, DELIVERIES)))
        .withColumnsRenamed(
            {PURCHASES.quantity: "purchased", DELIVERIES.quantity: "delivered"}
        )
    )
    # Each window partition has at most one row per day, regardless of the item's movement volume.
    day_window = Window.partitionBy("insumo_codigo").orderBy(F.unix_date("fecha"))
    balances = daily.withColumns(
        {
            "balance": F.sum(F.col("purchased") - F.col("delivered")).over(day_window),
            "delivered_28d": F.sum("delivered").over(
                day_window.rangeBetween(1 - RECENT_DAYS, 0)
            ),
        }
    )
    days_of_cover = F.when(
        F.col("delivered_28d") > 0,
        RECENT_DAYS * safe_divide("balance", "delivered_28d"),
    )
    return cast_decimals_to_double(balances.withColumn("days_of_cover", days_of_cover))


def running_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily running balance of purchases minus deliveries, which the monthly gap mart does not track."""
    return compute_daily_balance(
        Dataset(spark, data_dir).current(PURCHASES, DELIVERIES)
    )


def find_stockout_periods(snapshots: DataFrame) -> DataFrame:
    """Find runs of consecutive out-of-stock snapshots per stock position, ignoring null quantities.

    All snapshots in a stockout share the same next restock timestamp, so it serves as the grouping key.
    """

    def aggregate_stockouts(df: DataFrame, ordering: Ordering) -> DataFrame:
        in_stock = F.col("cantidad") > 0
        return (
            ordering.annotate(
                df.distinct(),
                restocked_at=next_non_null(F.when(in_stock, F.col("captured_at"))),
            )
            .filter(~in_stock)
            .groupBy("id", "restocked_at")
            .agg(
                F.min("captured_at").alias("started_at"),
                F.min_by("insumo_codigo", "captured_at").alias("insumo_codigo"),
                F.count("*").alias("captures"),
                F.min("cantidad").alias("lowest"),
            )
        )

    stock_levels = snapshots.dropna(subset="cantidad").select(
        "id", "captured_at", "insumo_codigo", "cantidad"
    )
    return (
        Ordering.measure(stock_levels, ["id"], ["captured_at"])
        .per_group(stock_levels, aggregate_stockouts)
        .select(
            "id", "started_at", "insumo_codigo", "captures", "lowest", "restocked_at"
        )
        .withColumn("duration_seconds", seconds_between("started_at", "restocked_at"))
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each position's stockout periods from the stock table snapshots."""
    return find_stockout_periods(Dataset(spark, data_dir).source(STOCK))


def compute_stock_flows(snapshots: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each item's opening stock, movements and closing stock between successive months' last snapshots.

    ``unexplained`` is opening stock plus deliveries, minus recorded use and closing stock. It is the part
    of a gap that on-hand stock cannot account for. Only items present in both snapshots are returned.
    """
    month_ends = snapshots.groupBy(F.date_trunc("month", "captured_at")).agg(
        F.max("captured_at").alias("at")
    )
    closing_times = [
        from_micros(micros)
        for (micros,) in sorted(month_ends.select(F.unix_micros("at")).collect())
    ]
    boundaries = F.lit(closing_times).cast("array<timestamp>")

    # A snapshot closes one period and opens the next. Each period takes the 1-based index of its opening snapshot.
    closing_snapshots = snapshots.filter(
        F.col("captured_at").isin(closing_times) & F.col("insumo_codigo").isNotNull()
    )
    stock_levels = closing_snapshots.select(
        "id", "captured_at", "insumo_codigo", "cantidad"
    ).distinct()
    snapshot_index = F.array_position(boundaries, F.col("captured_at"))
    period_roles = F.explode(
        F.create_map(
            F.lit("opening"), snapshot_index, F.lit("closing"), snapshot_index - 1
        )
    ).alias("part", "period")
    movements = current.select(
        "insumo_codigo",
        "cantidad",
        F.when(F.col("table_name") == DELIVERIES.name, "delivered")
        .otherwise("recorded")
        .alias("part"),
        F.size(
            F.filter(boundaries.cast("array<date>"), lambda day: day <= F.col("fecha"))
        ).alias("period"),
    )
    components = ("opening", "delivered", "recorded", "closing")
    period_totals = (
        union_all(
            [stock_levels.select("insumo_codigo", "cantidad", period_roles), movements]
        )
        .groupBy("insumo_codigo", F.col("period").cast("int").alias("period"))
        .agg(
            *[
                total(where=F.col("part") == component).alias(component)
                for component in components
            ],
            F.count_if(F.col("cantidad").isNull()).alias("unknown_rows"),
            F.expr("some(part = 'opening') AND some(part = 'closing')").alias(
                "in_both"
            ),
        )
    )
    flows = period_totals.filter("in_both").select(
        "insumo_codigo",
        F.get(boundaries, F.col("period") - 1).alias("opened_at"),
        F.get(boundaries, "period").alias("closed_at"),
        *components,
        F.expr("opening + delivered - recorded - closing").alias("unexplained"),
        "unknown_rows",
    )
    return cast_decimals_to_double(flows)


def stock_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile deliveries and clinical use against stock snapshots to find unexplained variance."""
    dataset = Dataset(spark, data_dir)
    return compute_stock_flows(
        dataset.source(STOCK), dataset.current(DELIVERIES, CLINICAL)
    )
