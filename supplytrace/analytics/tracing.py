"""Record linkage across stages. There is no shared join key, so rows are matched by item, quantity and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from supplytrace.operators.ordering import (
    Ordering,
    next_non_null,
    previous_non_null,
    row_number,
    running_total,
)
from supplytrace.operators.proximity import as_of_join, flag_matches_in_window
from supplytrace.operators.skew import lookup_join
from supplytrace.operators.tables import union_all
from supplytrace.schema import (
    BILLING,
    CLINICAL,
    DELIVERIES,
    PURCHASES,
    QUANTITY,
    SUPPLY_MATCH_KEY,
)
from supplytrace.scratch import materialize
from supplytrace.sources.dataset import Dataset


def _union_with_deliveries(deliveries: DataFrame, other_df: DataFrame) -> DataFrame:
    sources = {False: other_df, True: deliveries}
    return union_all(
        df.withColumn("is_delivery", F.lit(is_delivery))
        for is_delivery, df in sources.items()
    )


def allocate_fifo(purchases: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Allocate each delivery to purchases in FIFO order. Quantities must be positive.

    Separate running totals map an item's purchases and deliveries to cumulative quantity intervals.
    Each allocation is the overlap of a purchase and a delivery interval, emitted by whichever starts
    later. Quantity delivered in excess of all purchases gets a row with a null purchase.
    """
    order_cols = ["fecha", "id", "is_delivery"]
    moves = _union_with_deliveries(deliveries, purchases).select(
        "insumo_codigo", *order_cols, "cantidad", "proveedor"
    )
    allocated_qty = F.least("purchase.end", "delivery.end") - F.col("start")
    unallocated_qty = F.col("delivery.end") - F.greatest("start", "purchase.end")
    allocations = F.array(
        F.when(
            F.col("purchase").isNotNull(),
            F.struct(F.col("purchase").alias("lot"), allocated_qty.alias("share")),
        ),
        F.when(
            F.col("more_to_come").isNull(),
            F.struct(F.lit(None).alias("lot"), unallocated_qty.alias("share")),
        ),
    )
    return (
        Ordering.measure(moves, ["insumo_codigo"], order_cols)
        .per_group(moves, _align_cumulative_quantities)
        .filter(F.col("delivery").isNotNull())
        .select("insumo_codigo", "delivery", F.inline(allocations))
        .filter("share > 0")
        .select(
            F.col("delivery.id").alias("entrega_id"),
            F.col("lot.id").alias("compra_id"),
            "insumo_codigo",
            "lot.proveedor",
            F.col("share").cast(QUANTITY).alias("cantidad"),
            F.datediff("delivery.fecha", "lot.fecha").alias("days_held"),
        )
    )


def _align_cumulative_quantities(moves: DataFrame, by_date: Ordering) -> DataFrame:
    """Add each movement's ``start`` offset and the latest ``purchase`` and ``delivery`` starting at or before it.

    ``more_to_come`` is null from the start of the item's last purchase interval onward.
    """
    is_delivery = F.col("is_delivery")
    quantity = F.col("cantidad")
    totals = by_date.annotate(
        moves,
        delivered=running_total(F.when(is_delivery, quantity).otherwise(0)),
        purchased=running_total(F.when(is_delivery, 0).otherwise(quantity)),
    )
    end = F.when(is_delivery, F.col("delivered")).otherwise(F.col("purchased"))
    intervals = totals.select(
        *moves.columns, (end - quantity).alias("start"), end.alias("end")
    )
    by_offset = Ordering(by_date.keys, ["start", "is_delivery"])
    if by_date.splits_groups:
        intervals = materialize(intervals)
        by_offset = Ordering.measure(intervals, by_offset.keys, by_offset.order)

    movement = F.struct("id", "fecha", "proveedor", "end")
    purchase = F.when(~is_delivery, movement)
    delivery = F.when(is_delivery, movement)
    aligned = by_offset.annotate(
        intervals,
        purchase=previous_non_null(purchase),
        delivery=previous_non_null(delivery),
        more_to_come=next_non_null(F.when(~is_delivery, True)),
    )
    return aligned.withColumns(
        {
            "purchase": F.coalesce(purchase, "purchase"),
            "delivery": F.coalesce(delivery, "delivery"),
        }
    )


def fifo_purchase_to_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each delivered quantity back to its source purchases and suppliers using FIFO allocation."""
    dataset = Dataset(spark, data_dir)
    return allocate_fifo(dataset.movements(PURCHASES), dataset.movements(DELIVERIES))


def join_latest_purchases(deliveries: DataFrame, purchases: DataFrame) -> DataFrame:
    """As-of join each delivery to its item's latest purchase on or before that date, breaking ties by highest id."""
    df = deliveries.select("id", "insumo_codigo", "fecha")
    return as_of_join(
        df, purchases.select(*df.columns, "proveedor"), ["insumo_codigo"], "fecha", "id"
    ).select(
        F.col("id").alias("entrega_id"),
        "insumo_codigo",
        "fecha",
        F.col("latest.id").alias("compra_id"),
        F.col("latest.fecha").alias("compra_fecha"),
        "latest.proveedor",
        F.datediff("fecha", "latest.fecha").alias("days_since"),
    )


def delivery_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each delivery with the latest purchase of its item to identify the most likely supplier."""
    dataset = Dataset(spark, data_dir)
    return join_latest_purchases(
        dataset.source(DELIVERIES), dataset.movements(PURCHASES)
    )


def find_unbilled_records(
    records: DataFrame, billing: DataFrame, days: int
) -> DataFrame:
    """Return clinical records with no billing line for the same supply within the following ``days`` days.

    A record is ``still_open`` if its matching window extends past the latest billing date.
    """
    billing_watermark = billing.agg(F.max(F.unix_date("fecha"))).scalar()
    still_open = F.coalesce(
        F.unix_date("fecha") + days > billing_watermark, F.lit(True)
    )
    return (
        flag_matches_in_window(
            records,
            billing,
            SUPPLY_MATCH_KEY,
            F.unix_date("fecha"),
            before=0,
            after=days,
        )
        .filter(~F.col("answered"))
        .select(
            F.col("id").alias("hc_id"),
            "insumo_codigo",
            "fecha",
            "cantidad",
            still_open.alias("still_open"),
        )
    )


def unbilled_clinical_use(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Find unclaimed revenue: clinical records with no matching billing line within ``days`` days."""
    dataset = Dataset(spark, data_dir)
    return find_unbilled_records(
        dataset.movements(CLINICAL), dataset.source(BILLING), days
    )


def match_records(deliveries: DataFrame, records: DataFrame, days: int) -> DataFrame:
    """Greedily match deliveries, oldest first, to the earliest unmatched record of the same supply within ``days``.

    Records are matched in order, so each day's deliveries map to a contiguous range of records.
    The ranges are derived from daily counts alone, and the rows are then joined by row number.
    """
    supply_day_key = [*SUPPLY_MATCH_KEY, "fecha"]
    deliveries = deliveries.select("id", *supply_day_key)
    records = records.select("id", *supply_day_key)
    ranked_deliveries = Ordering.measure(deliveries, supply_day_key, ["id"]).annotate(
        deliveries, turn=row_number()
    )
    ranked_records = Ordering.measure(
        records, SUPPLY_MATCH_KEY, ["fecha", "id"]
    ).annotate(records, place=row_number())

    position = F.col("passed") + F.col("turn")
    assignments = lookup_join(
        ranked_deliveries,
        _compute_daily_match_ranges(deliveries, records, days),
        supply_day_key,
        like=deliveries,
    )
    # Give unmatched deliveries a negative position instead of null to avoid skew on the join key.
    assignments = assignments.withColumn(
        "place", F.when(position <= F.col("claimed"), position).otherwise(-position)
    )
    candidates = ranked_records.select(
        *SUPPLY_MATCH_KEY,
        "place",
        F.col("id").alias("hc_id"),
        F.col("fecha").alias("recorded"),
    )
    return assignments.join(candidates, [*SUPPLY_MATCH_KEY, "place"], "left").select(
        F.col("id").alias("entrega_id"),
        "insumo_codigo",
        "fecha",
        "cantidad",
        "hc_id",
        F.datediff("recorded", "fecha").alias("lag_days"),
    )


def _compute_daily_match_ranges(
    deliveries: DataFrame, records: DataFrame, days: int
) -> DataFrame:
    """Compute the range of matched record positions, ``(passed, claimed]``, per supply and delivery date.

    A range starts after expired or already matched records, and ends when the day's deliveries or eligible
    records are exhausted. This recurrence is folded over each supply's dates, so the date range bounds the array size.
    """
    day_window = Window.partitionBy(*SUPPLY_MATCH_KEY).orderBy(F.unix_date("fecha"))
    daily = (
        _union_with_deliveries(deliveries, records)
        .groupBy(*SUPPLY_MATCH_KEY, "fecha")
        .agg(
            F.count_if("is_delivery").alias("wanted"),
            F.count_if(~F.col("is_delivery")).alias("entered"),
        )
        .withColumn("too_old", F.sum("entered").over(day_window) - F.col("entered"))
        .withColumn(
            "in_reach",
            F.sum("entered").over(
                day_window.rangeBetween(Window.unboundedPreceding, days)
            ),
        )
        .filter("wanted > 0")
    )

    def append_range(acc: Column, day: Column) -> Column:
        start = F.greatest(day["too_old"], F.try_element_at(acc, F.lit(-1))["claimed"])
        end = F.least(start + day["wanted"], day["in_reach"])
        match_range = F.struct(
            day["fecha"].alias("fecha"), start.alias("passed"), end.alias("claimed")
        )
        return F.concat(acc, F.array(match_range))

    sorted_days = F.sort_array(
        F.collect_list(F.struct("fecha", "wanted", "too_old", "in_reach"))
    )
    empty_ranges = F.array().cast(
        "array<struct<fecha: date, passed: long, claimed: long>>"
    )
    match_ranges = daily.groupBy(*SUPPLY_MATCH_KEY).agg(
        F.aggregate(sorted_days, empty_ranges, append_range).alias("stretches")
    )
    return match_ranges.select(*SUPPLY_MATCH_KEY, F.inline("stretches"))


def delivery_record_matching(
    spark: SparkSession, data_dir: str, days: int = 3
) -> DataFrame:
    """Match deliveries one-to-one with clinical records to show which deliveries make up a monthly gap."""
    dataset = Dataset(spark, data_dir)
    return match_records(
        dataset.movements(DELIVERIES), dataset.movements(CLINICAL), days
    )
