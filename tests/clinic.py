"""Two months of clinic data, small enough to verify the marts by hand. Chart numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from supplytrace.functions.dates import utc
from supplytrace.schema import BILLING, CLINICAL, DELIVERIES, PURCHASES, Stage
from tests.building import make_df

# Item code -> (quantity per purchase, quantity per delivery).
ITEMS = {
    "JER-21G": (200, 12),
    "SUE-1000": (80, 6),
    "ATB-AMX": (500, 20),
    "GAS-10": (60, 4),
    "DIP-500": (150, 8),
}
CHARTED_ITEMS = ("JER-21G", "SUE-1000", "DIP-500")

JULY = date(2026, 7, 1)
AUGUST = date(2026, 8, 1)
PURCHASE_DAYS = [date(2026, 7, 6) + timedelta(weeks=week) for week in range(6)]
DELIVERY_DAYS = [
    AUGUST.replace(day=monday + offset) for monday in (3, 10) for offset in range(5)
]


def make_clinic_tables() -> dict[Stage, list[dict]]:
    """Build weekly purchases and two weeks of deliveries, with partial clinical and billing coverage.

    Two thirds of the ``CHARTED_ITEMS`` deliveries have a clinical record, and only the first week is billed.
    """
    purchases = _make_movement_records(
        (item, event_date, quantity)
        for item, (quantity, _) in ITEMS.items()
        for event_date in PURCHASE_DAYS
    )
    deliveries = _make_movement_records(
        (item, event_date, quantity)
        for item, (_, quantity) in ITEMS.items()
        for event_date in DELIVERY_DAYS
    )
    charted = [
        row
        for row in deliveries
        if row["insumo_codigo"] in CHARTED_ITEMS and row["id"] % 3 != 2
    ]
    return {
        PURCHASES: purchases,
        DELIVERIES: deliveries,
        CLINICAL: [row | {"nro_historia": f"CHART-{row['id']}"} for row in charted],
        BILLING: [dict(row) for row in deliveries if row["fecha"] in DELIVERY_DAYS[:5]],
    }


def to_source_dfs(
    spark: SparkSession, tables: Mapping[Stage, list[dict]]
) -> dict[Stage, DataFrame]:
    """Snapshot each table's current records as a single-partition DataFrame."""
    return {
        stage: make_df(spark, stage.schema, records).coalesce(1)
        for stage, records in tables.items()
    }


def _make_movement_records(movements: Iterable[tuple[str, date, int]]) -> list[dict]:
    return [
        {
            "id": row_id,
            "insumo_codigo": item,
            "fecha": event_date,
            "cantidad": quantity,
            "updated_at": utc(event_date.year, event_date.month, event_date.day, 14),
        }
        for row_id, (item, event_date, quantity) in enumerate(movements, start=1)
    ]
