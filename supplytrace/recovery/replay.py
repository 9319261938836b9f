"""Rebuild a raw history from the archive, preserving the original batch ids and ingestion times."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.functions.dates import is_on_day
from supplytrace.operators.tables import surplus_rows
from supplytrace.recovery.audits import audit_archive
from supplytrace.schema import DELIVERIES
from supplytrace.sources.archive import Archive
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.table import StoredTable
from supplytrace.sources.warehouse import Warehouse


def replay_archive(archive: Archive, raw: StoredTable) -> int:
    """Overwrite ``raw`` with the contents of the archive, and return the row count.

    The table is published atomically, so retries create no duplicates. The output files also record each
    row's source directory as ``archive_month``. Raises ``ValueError`` if the replay would lose rows,
    for example because the archive path is wrong or the archive is incomplete.
    """
    if (
        incomplete_count := audit_archive(archive, raw.read())
        .filter("archive_rows < raw_rows")
        .count()
    ):
        raise ValueError(
            f"{archive.path} lacks rows of {incomplete_count} batches of {raw.path}, which stays as it is"
        )
    archive_month = F.regexp_extract(
        "archive_file", r"/(\d{4}/\d{2})/\d{4}-\d{2}-\d{2}_", 1
    )
    return raw.publish(
        archive.scan().withColumn("archive_month", archive_month).drop("archive_file")
    )


def replay_day(archive: Archive, raw: StoredTable, day: date) -> None:
    """Idempotently append the archived rows ingested on ``day`` that are missing from ``raw``."""
    raw.append(
        surplus_rows(
            archive.read(day), raw.read().filter(is_on_day("_ingested_at", day))
        )
    )


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw deliveries batch by batch, rebuild the table from the archive alone, and return it."""
    warehouse = Warehouse.scratch(spark)
    warehouse.archive(DELIVERIES).write_batches(
        Dataset(spark, data_dir).raw(DELIVERIES)
    )
    replay_archive(warehouse.archive(DELIVERIES), warehouse.raw(DELIVERIES))
    return warehouse.raw(DELIVERIES).scan()
