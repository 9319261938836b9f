"""A nightly run that automatically repairs the raw tables and reports the outcome for each id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.ingest.incremental import LoadResult
from supplytrace.marts.publishing import EVENT_MART, Marts
from supplytrace.operators.tables import union_with_table_name
from supplytrace.plans.nightly import ValidationMode, run_nightly
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.warehouse import Warehouse


def get_outcomes_by_id(
    raw_df: DataFrame, source_df: DataFrame, load: LoadResult, repair: LoadResult
) -> DataFrame:
    """Return ``stored_rows`` and the run's ``outcome`` for each id in ``raw_df`` after a load and a repair."""
    id_stats_df = raw_df.groupBy("id").agg(
        F.count("*").alias("stored_rows"),
        F.max("updated_at").alias("newest"),
        F.some(
            F.col("_ingested_at") == (repair.batch and repair.batch.ingested_at)
        ).alias("repaired"),
    )
    source_updated_at = F.col("updated_at")
    outcome = (
        F.when(source_updated_at.isNull(), "deleted_at_source")
        .when(F.col("newest") > source_updated_at, "raw_newer")
        .when(source_updated_at > load.previous_watermark, "loaded")
        .when(
            F.col("repaired"),
            F.when(F.col("stored_rows") == 1, "recovered").otherwise("corrected"),
        )
        .otherwise("unchanged")
    )
    joined_df = id_stats_df.join(source_df.select("id", "updated_at"), "id", "left")
    return joined_df.select("id", "stored_rows", outcome.alias("outcome"))


def repair_gate_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline in repair mode and return every published event with its outcome."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.working_copy(dataset)
    sources = dataset.sources()
    report = run_nightly(warehouse, sources, gate=ValidationMode.REPAIR)
    if not report.succeeded:
        raise RuntimeError(str(report))
    raw_tables = warehouse.raws()
    stage_results = zip(sources, report.loads, report.repairs, strict=True)
    outcomes_df = union_with_table_name(
        {
            stage: get_outcomes_by_id(raw_tables[stage], sources[stage], load, repair)
            for stage, load, repair in stage_results
        }
    )
    events_df = (
        Marts(warehouse)
        .read(EVENT_MART)
        .withColumnsRenamed({"origen_tabla": "table_name", "origen_id": "id"})
    )
    return events_df.select(
        "table_name", "id", "insumo_codigo", "fecha", "cantidad"
    ).join(outcomes_df, ["table_name", "id"])
