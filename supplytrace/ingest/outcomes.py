"""Audit completed loads for missed rows, and classify the effect of each loaded row on raw."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, functions as F

from supplytrace.ingest.incremental import LoadResult
from supplytrace.operators.tables import union_with_table_name
from supplytrace.operators.versions import get_latest_versions_for_keys
from supplytrace.schema import TableSpec
from supplytrace.session import run_in_parallel, create_small_df
from supplytrace.sources.warehouse import Warehouse


def audit_loads(
    warehouse: Warehouse,
    sources: Mapping[TableSpec, DataFrame],
    loads: Sequence[LoadResult],
) -> DataFrame:
    """Return one row per load. ``rows_missed`` counts source versions in its watermark range that are missing from raw."""

    def audit_load(load: LoadResult) -> DataFrame:
        spec, cursor = load.spec, F.col(load.spec.cursor)
        in_load_range = (cursor > load.previous_watermark) & (cursor <= load.watermark)
        stored_df = (
            warehouse.raw(spec)
            .read()
            .filter(in_load_range)
            .select(spec.key, spec.cursor)
            .distinct()
        )
        return (
            sources[spec]
            .filter(in_load_range)
            .join(stored_df, stored_df.columns, "left_anti")
            .agg(
                F.lit(load.attempts).alias("attempts"),
                F.lit(load.previous_watermark).alias("previous_watermark"),
                F.lit(load.watermark).alias("watermark"),
                F.lit(load.rows).cast("long").alias("rows_inserted"),
                F.count("*").alias("rows_missed"),
            )
        )

    return union_with_table_name({load.spec: audit_load(load) for load in loads})


def classify_loaded_rows(
    warehouse: Warehouse, loads: Sequence[LoadResult]
) -> DataFrame:
    """Classify each loaded row by its ``effect`` on the current row for its id: new, ignored, same or changed."""
    effects_by_load = run_in_parallel(
        warehouse.spark, partial(_classify_rows_for_load, warehouse), loads
    )
    return union_with_table_name(
        {load.spec: df for load, df in effects_by_load.items()}
    )


def _classify_rows_for_load(warehouse: Warehouse, load: LoadResult) -> DataFrame:
    spec = load.spec
    loaded_df = history_df = create_small_df(warehouse.spark, [], spec.raw_schema)
    if load.batch:
        loaded_df = warehouse.archive(spec).read_batch(load.batch)
        history_df = (
            warehouse.raw(spec)
            .read()
            .filter(F.col("_ingested_at") < load.batch.ingested_at)
        )
    previous_df = get_latest_versions_for_keys(
        history_df, loaded_df, [spec.key], spec.version_order
    )
    row_struct = F.struct(*spec.columns)
    before = F.col("before")
    effect = (
        F.when(before.isNull(), "new")
        .when(before[spec.cursor] > F.col(spec.cursor), "ignored")
        .when(before == row_struct, "same")
        .otherwise("changed")
    )
    return loaded_df.join(
        previous_df.select(spec.key, row_struct.alias("before")), spec.key, "left"
    ).select(
        spec.key,
        spec.cursor,
        (F.col(spec.cursor) <= load.previous_watermark).alias("in_overlap"),
        effect.alias("effect"),
    )
