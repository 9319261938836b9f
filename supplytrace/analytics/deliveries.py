"""Pharmacy delivery reports: calendar views, sequence numbering and frequent itemsets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.functions.quantities import total
from supplytrace.operators.calendars import filter_business_days, build_date_spine
from supplytrace.operators.groups import frequent_sets
from supplytrace.operators.ordering import Ordering, row_number
from supplytrace.schema import DELIVERIES
from supplytrace.sources.dataset import Dataset


def business_day_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deliveries dated Monday (1) to Friday (5). Holidays count as business days."""
    deliveries = filter_business_days(
        Dataset(spark, data_dir).source(DELIVERIES), "fecha"
    )
    return deliveries.select(
        "id", "insumo_codigo", "fecha", "iso_weekday", "cantidad", "sector_destino"
    )


def aggregate_weekly_deliveries(
    catalog: DataFrame, deliveries: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Aggregate delivery count and quantity for every catalog item and week, zero-filling missing weeks."""
    week_start = F.date_sub(
        "fecha", F.pmod(F.datediff("fecha", F.lit(first_week)), F.lit(7))
    )
    weekly = deliveries.groupBy("insumo_codigo", week_start.alias("week_start")).agg(
        F.count("*").alias("deliveries"), total().cast("double").alias("cantidad")
    )
    return (
        build_date_spine(
            catalog.select("insumo_codigo"),
            "week_start",
            first_week,
            last_week,
            step_days=7,
        )
        .withColumn("week_end", F.date_add("week_start", 6))
        .join(weekly, ["insumo_codigo", "week_start"], "left")
        .fillna(0)
    )


def item_week_spine(
    spark: SparkSession,
    data_dir: str,
    first_week: date = date(2024, 12, 30),
    last_week: date = date(2026, 3, 30),
) -> DataFrame:
    """Build an item-by-week spine over a date range, so that weeks without deliveries show as zero."""
    dataset = Dataset(spark, data_dir)
    return aggregate_weekly_deliveries(
        dataset.catalog(), dataset.source(DELIVERIES), first_week, last_week
    )


def numbered(
    deliveries: DataFrame, review_groups: Sequence[str] = ("A", "B", "C")
) -> DataFrame:
    """Number deliveries by date and id, globally and per item, and assign review groups round-robin."""
    df = deliveries.select("id", "insumo_codigo", "fecha")
    global_ordering = Ordering.measure(df, [], ["fecha", "id"])
    item_ordering = Ordering.measure(df, ["insumo_codigo"], ["fecha", "id"])
    group_index = F.pmod("seq", F.lit(len(review_groups))).cast("int")
    return global_ordering.annotate(
        item_ordering.annotate(df, item_seq=row_number()), seq=row_number()
    ).select(
        "id",
        "seq",
        "item_seq",
        F.concat_ws(
            "-", F.lit("RM"), "insumo_codigo", F.date_format("fecha", "yyyyMMdd")
        ).alias("documento"),
        F.get(F.lit(list(review_groups)), group_index).alias("review_group"),
    )


def number_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each delivery gapless sequence numbers, a document number and a review group."""
    return numbered(Dataset(spark, data_dir).source(DELIVERIES))


def find_frequent_itemsets(
    deliveries: DataFrame, min_notes: int, max_items: int
) -> DataFrame:
    """Find itemsets that appear on at least ``min_notes`` delivery notes.

    ``kit`` joins the item codes with plus signs. Plus signs and backslashes within a code are backslash-escaped.
    ``confidence`` is the itemset's support divided by the support of its most frequent item.
    """
    note_items = deliveries.filter(F.col("nro_remito") != "").select(
        F.col("nro_remito").alias("group"), F.col("insumo_codigo").alias("member")
    )
    escaped = F.transform(
        "members", lambda code: F.regexp_replace(code, r"[+\\]", r"\\$0")
    )
    return frequent_sets(note_items.distinct(), min_notes, max_items).select(
        F.array_join(escaped, "+").alias("kit"),
        F.size("members").alias("kit_size"),
        F.col("support").alias("notes"),
        (F.col("support") / F.col("top_support")).alias("confidence"),
    )


def frequent_supply_kits(
    spark: SparkSession, data_dir: str, min_notes: int = 5, max_items: int = 4
) -> DataFrame:
    """Find items that frequently co-occur on delivery notes, as candidates for recording as a single kit."""
    return find_frequent_itemsets(
        Dataset(spark, data_dir).movements(DELIVERIES), min_notes, max_items
    )
