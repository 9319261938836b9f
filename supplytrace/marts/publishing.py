"""Publish the marts and register them as SQL views."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.functions.privacy import (
    NO_PSEUDONYMIZATION,
    DEMO_PEPPER,
    PrivacyConfig,
)
from supplytrace.marts.events import build_events
from supplytrace.marts.gaps import build_gaps, compute_monthly_totals
from supplytrace.marts.indicators import build_indicators
from supplytrace.schema import Stage
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.table import Layout
from supplytrace.sources.warehouse import Warehouse

EVENT_MART = "insumo_evento"
GAP_MART = "trazabilidad_gap"
INDICATOR_MART = "indicador_cobertura"

LAYOUTS = {
    EVENT_MART: Layout(
        ("insumo_codigo", "fecha", "stage", "origen_id"), month_of="fecha"
    ),
    GAP_MART: Layout(("insumo_codigo", "periodo")),
    INDICATOR_MART: Layout(("indicador", "periodo")),
}

MONTHLY_DASHBOARD_SQL = """
    WITH activity AS (
        SELECT trunc(fecha, 'month') AS periodo, count(*) AS events FROM insumo_evento GROUP BY 1
    ), items AS (
        SELECT periodo, count(*) AS item_count, count_if(motivo = 'completo') AS complete_items
        FROM trazabilidad_gap GROUP BY periodo
    ), coverage AS (
        SELECT * FROM (SELECT periodo, indicador, valor FROM indicador_cobertura)
        PIVOT (max(valor) FOR indicador IN ('cobertura_hc', 'cobertura_facturacion'))
    )
    SELECT * FROM activity JOIN items USING (periodo) JOIN coverage USING (periodo)
"""


class Marts:
    """A warehouse's mart tables. Each is replaced atomically, so a failed build leaves the previous version intact."""

    def __init__(self, warehouse: Warehouse):
        self.tables = {
            name: warehouse.table(f"marts/{name}", layout=layout)
            for name, layout in LAYOUTS.items()
        }

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a mart, including its ``_built_at`` timestamp."""
        return self.tables[name].read()

    def publish(self, name: str, rows: DataFrame, **metadata: object) -> int:
        """Replace one mart and return its row count."""
        return self.tables[name].publish(
            rows.withColumn("_built_at", F.lit(datetime.now(timezone.utc))), **metadata
        )

    def rebuild(
        self,
        raw_by_stage: Mapping[Stage, DataFrame],
        privacy: PrivacyConfig = NO_PSEUDONYMIZATION,
    ) -> dict[str, int]:
        """Publish all three marts and return their row counts. Each downstream mart reads the one just published."""
        return {
            EVENT_MART: self.publish(
                EVENT_MART,
                build_events(raw_by_stage, privacy),
                pseudonyms=privacy.pseudonymize,
            ),
            GAP_MART: self.publish(GAP_MART, build_gaps(self.read(EVENT_MART))),
            INDICATOR_MART: self.publish(
                INDICATOR_MART, build_indicators(self.read(GAP_MART))
            ),
        }

    def offer_to_sql(self, database: str | None = None) -> None:
        """Register only the marts as SQL views. The views also reflect data published by later runs.

        Views are session-scoped by default. Pass an existing ``database`` to make them visible to all its users.
        """
        for name, table in self.tables.items():
            table.offer_as(f"{database}.{name}" if database else name)


def _publish_and_read(name: str, rows: DataFrame) -> DataFrame:
    marts = Marts(Warehouse.scratch(rows.sparkSession))
    marts.publish(name, rows)
    return marts.read(name).drop("_built_at")


def mart_insumo_evento(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event mart from the raw tables and read it back."""
    return _publish_and_read(EVENT_MART, build_events(Dataset(spark, data_dir).raws()))


def mart_insumo_evento_pseudonymized(
    spark: SparkSession, data_dir: str, flag: str = "yes", pepper: str = DEMO_PEPPER
) -> DataFrame:
    """Publish the event mart with pseudonymized medical record numbers and return its main columns."""
    events = build_events(
        Dataset(spark, data_dir).raws(), PrivacyConfig.from_settings(flag, pepper)
    )
    return _publish_and_read(EVENT_MART, events).select(
        "evento_id", "insumo_codigo", "fecha", "cantidad", "documento", "paciente_ref"
    )


def mart_trazabilidad_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gap mart from the raw tables and read it back."""
    return _publish_and_read(
        GAP_MART, build_gaps(build_events(Dataset(spark, data_dir).raws()))
    )


def mart_indicador_cobertura(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the indicator mart from the raw tables and read it back."""
    return _publish_and_read(
        INDICATOR_MART,
        build_indicators(compute_monthly_totals(Dataset(spark, data_dir).current())),
    )


def marts_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts, register them as views and run the monthly dashboard query."""
    marts = Marts(Warehouse.scratch(spark))
    marts.rebuild(Dataset(spark, data_dir).raws())
    marts.offer_to_sql()
    return spark.sql(MONTHLY_DASHBOARD_SQL)
