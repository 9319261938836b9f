"""The event mart: the current version of every purchase, delivery, clinical record and billing line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from supplytrace.functions.privacy import NO_PSEUDONYMIZATION, PrivacyConfig
from supplytrace.operators.tables import union_all
from supplytrace.operators.versions import latest_version
from supplytrace.schema import Stage


def to_events(
    current_df: DataFrame, stage: Stage, privacy: PrivacyConfig = NO_PSEUDONYMIZATION
) -> DataFrame:
    """Map one stage's current rows to the common event schema.

    There is no row-level join key across stages. Rows are related only by ``trazabilidad_id`` (item and month).
    """
    patient_ref = (
        privacy.patient_ref(current_df.sparkSession, F.col(stage.patient))
        if stage.patient
        else F.lit("")
    )
    return current_df.select(
        F.concat_ws("-", F.lit(stage.prefix), "id").alias("evento_id"),
        F.concat_ws("-", "insumo_codigo", F.date_format("fecha", "yyyy-MM")).alias(
            "trazabilidad_id"
        ),
        F.lit(stage.label).alias("stage"),
        "insumo_codigo",
        "insumo_nombre",
        "fecha",
        "cantidad",
        "unidad",
        F.col(stage.document).alias("documento"),
        F.lit(stage.name).alias("origen_tabla"),
        F.col("id").alias("origen_id"),
        patient_ref.alias("paciente_ref"),
    )


def build_events(
    raw_by_stage: Mapping[Stage, DataFrame],
    privacy: PrivacyConfig = NO_PSEUDONYMIZATION,
) -> DataFrame:
    """Build one event per stage and id from the latest versions in the raw tables."""
    return union_all(
        to_events(latest_version(raw_df), stage, privacy)
        for stage, raw_df in raw_by_stage.items()
    )
