"""Standard reports and control totals.

Each report takes a mart, published or not. The jobs build that mart from the raw tables on the fly, and
column pruning lets Spark read only the columns that the report needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.functions.quantities import total
from supplytrace.marts.events import build_events
from supplytrace.marts.gaps import compute_gap_metrics, compute_monthly_totals
from supplytrace.marts.indicators import build_indicators
from supplytrace.operators.calendars import filter_rows
from supplytrace.operators.tables import union_all
from supplytrace.schema import CLINICAL, DELIVERIES, PURCHASES, STAGES, Stage
from supplytrace.sources.dataset import Dataset


def list_gaps(gaps: DataFrame) -> DataFrame:
    """Select the item, gap reason, and delivered and clinically recorded quantities from the gap mart."""
    return gaps.select(
        "insumo_codigo", "motivo", DELIVERIES.quantity, CLINICAL.quantity
    )


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gap reason and the delivered and recorded quantities for each item and month."""
    return list_gaps(compute_gap_metrics(Dataset(spark, data_dir).current()))


def count_by_reason(gaps: DataFrame) -> DataFrame:
    """Count the rows of the gap mart by reason."""
    return gaps.groupBy("motivo").agg(F.count("*").alias("item_months"))


def gaps_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item-months by gap reason."""
    return count_by_reason(compute_gap_metrics(Dataset(spark, data_dir).current()))


def list_indicators(indicators: DataFrame) -> DataFrame:
    """Select the name, month, value and definition from the indicator mart."""
    return indicators.select("indicador", "periodo", "valor", "definicion")


def indicator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each coverage indicator's monthly value and definition."""
    return list_indicators(
        build_indicators(compute_monthly_totals(Dataset(spark, data_dir).current()))
    )


def count_by_stage(events: DataFrame) -> DataFrame:
    """Count the rows of the event mart by stage."""
    return events.groupBy("stage").agg(F.count("*").alias("events"))


def events_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by stage. Each distinct id is one event, so there is no need to resolve its latest version."""
    raw_tables = Dataset(spark, data_dir).raws()
    ids = [
        df.select("id").distinct().withColumn("stage", F.lit(stage.label))
        for stage, df in raw_tables.items()
    ]
    return count_by_stage(union_all(ids))


def compute_control_total(events: DataFrame, stage: Stage) -> DataFrame:
    """Return one row with a stage's event count and exact total quantity."""
    return events.filter(F.col("stage") == stage.label).agg(
        F.lit(stage.label).alias("stage"),
        F.count("*").alias("events"),
        total().cast("double").alias("cantidad"),
    )


def purchase_control_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all purchases, as a check that corrected and reloaded rows are counted once."""
    return compute_control_total(
        build_events(Dataset(spark, data_dir).raws(PURCHASES)), PURCHASES
    )


def event_slice(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[str] = (DELIVERIES.label, CLINICAL.label),
    units: Sequence[str] = ("pieza", "vial", "blíster"),
    first: date = date(2025, 10, 15),
    last: date = date(2026, 1, 31),
) -> DataFrame:
    """Filter events by stage, unit and date range, as a dashboard would.

    Only the raw tables of the requested stages are read.
    """
    events = build_events(
        Dataset(spark, data_dir).raws(
            *[stage for stage in STAGES if stage.label in stages]
        )
    )
    return filter_rows(
        events, {"stage": stages, "unidad": units}, "fecha", first, last
    ).select("stage", "origen_id", "insumo_codigo", "fecha", "cantidad", "unidad")
