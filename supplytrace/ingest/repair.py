"""Repair raw tables by backfilling rows that the watermark skipped.

A row committed late with an old change time is never loaded, and fails the blocking check on every
subsequent nightly run. A repair loads only those rows, whereas a rewind would reload everything after them too.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.ingest.incremental import LoadResult, commit_load, land_batch
from supplytrace.ingest.outcomes import classify_loaded_rows
from supplytrace.ingest.watermarks import next_ingest_time, read_watermark
from supplytrace.operators.tables import conform_to_schema
from supplytrace.operators.versions import latest_version
from supplytrace.schema import TableSpec
from supplytrace.scratch import materialize
from supplytrace.session import run_in_parallel
from supplytrace.sources.archive import Batch
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.warehouse import Warehouse


def repair_table(
    warehouse: Warehouse, spec: TableSpec, source_df: DataFrame
) -> LoadResult:
    """Load, as one batch, the source rows up to the watermark that are missing or different in raw.

    Rows with an older change time than in raw are skipped, since they could never become the current version.
    The watermark is unchanged, and the repair is idempotent.
    """
    watermark = read_watermark(warehouse, spec)
    row_struct = F.struct(*spec.columns)
    stored = F.col("stored")
    cursor = F.col(spec.cursor)
    current_df = latest_version(
        warehouse.raw(spec).read(), [spec.key], spec.version_order
    )
    mismatched_df = materialize(
        conform_to_schema(source_df.filter(cursor <= watermark), spec.schema)
        .join(
            conform_to_schema(current_df, spec.schema).select(
                spec.key, row_struct.alias("stored")
            ),
            spec.key,
            "left",
        )
        .filter(
            stored.isNull() | ((stored != row_struct) & (stored[spec.cursor] <= cursor))
        )
        .drop("stored")
    )
    if mismatched_df.isEmpty():
        return LoadResult(spec, watermark, watermark)
    load = land_batch(
        warehouse,
        spec,
        mismatched_df,
        Batch(next_ingest_time(warehouse, spec)),
        watermark,
    )
    commit_load(warehouse, load)
    return load


def repair_tables(
    warehouse: Warehouse, sources: Mapping[TableSpec, DataFrame]
) -> list[LoadResult]:
    """Repair several tables in parallel."""
    repairs = run_in_parallel(
        warehouse.spark,
        lambda spec: repair_table(warehouse, spec, sources[spec]),
        sources,
    )
    return list(repairs.values())


def raw_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the four raw tables on a working copy, and list each row that was added or corrected."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.working_copy(dataset)
    return classify_loaded_rows(
        warehouse, repair_tables(warehouse, dataset.sources())
    ).drop("in_overlap")
