"""Patient re-identification risk from quasi-identifiers in a pseudonymized mart."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.functions.dates import period
from supplytrace.schema import CLINICAL
from supplytrace.scratch import working_tables
from supplytrace.session import create_small_df
from supplytrace.sources.dataset import Dataset

# Column combinations that an attacker may know for a single record.
QUASI_IDENTIFIERS = {
    "item_month": ("insumo_codigo", "periodo"),
    "item_day": ("insumo_codigo", "fecha"),
    "item_month_clinician": ("insumo_codigo", "periodo", "profesional"),
    "item_day_clinician": ("insumo_codigo", "fecha", "profesional"),
}
REIDENTIFICATION_RISK_SCHEMA = (
    "known string, records long, patients long, group_count long,"
    " singled_out_records long, exposed_patients long, exposed_records long"
)


def compute_reidentification_risk(
    records: DataFrame,
    patient_col: str,
    quasi_identifiers: Mapping[str, Sequence[str]] = QUASI_IDENTIFIERS,
) -> DataFrame:
    """Count the re-identifiable records and patients for each quasi-identifier set.

    A record is singled out if all records with the same quasi-identifier values belong to one patient. The
    pseudonym then links that patient's other records, so all of them are exposed.
    """
    columns = sorted(set().union(*quasi_identifiers.values()))
    identifier_structs = [
        F.struct(
            F.lit(name).alias("known"),
            *[
                F.when(F.lit(column in known_cols), F.col(column)).alias(column)
                for column in columns
            ],
        )
        for name, known_cols in quasi_identifiers.items()
    ]
    with working_tables() as store:
        records = store(records.select(F.col(patient_col).alias("patient"), *columns))
        patients = store(records.groupBy("patient").agg(F.count("*").alias("records")))
        unique_patient = F.when(F.min("patient") == F.max("patient"), F.min("patient"))
        # Groups with multiple patients collapse into one row per quasi-identifier set, with a null patient.
        groups_by_patient = (
            records.select("patient", F.inline(F.array(*identifier_structs)))
            .groupBy(*columns, "known")
            .agg(unique_patient.alias("patient"), F.count("*").alias("size"))
            .groupBy("known", "patient")
            .agg(F.count("*").alias("groups"), F.sum("size").alias("size"))
        )
        grouped = groups_by_patient.join(patients, "patient", "left").groupBy("known")
        singled_out = F.when(F.col("patient").isNotNull(), F.col("size"))
        risk_rows = grouped.agg(
            F.sum("groups"), F.sum(singled_out), F.count("patient"), F.sum("records")
        ).collect()
        totals = patients.agg(F.sum("records"), F.count("*")).first()
    metrics = dict.fromkeys(quasi_identifiers, (0, 0, 0, 0)) | {
        name: counts for name, *counts in risk_rows
    }
    rows = [(name, *totals, *counts) for name, counts in metrics.items()]
    return create_small_df(
        records.sparkSession, rows, REIDENTIFICATION_RISK_SCHEMA
    ).fillna(0)


def patient_reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients re-identifiable by item, date and clinician, to decide what dashboards may show."""
    records = (
        Dataset(spark, data_dir).current(CLINICAL).filter(F.col(CLINICAL.patient) != "")
    )
    return compute_reidentification_risk(
        records.select("*", period()), CLINICAL.patient
    )
