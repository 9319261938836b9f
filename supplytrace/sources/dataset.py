"""Read-only access to a directory of tables, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from supplytrace.operators.tables import union_with_table_name
from supplytrace.operators.versions import latest_version
from supplytrace.schema import (
    CATALOG_SCHEMA,
    EXPORT_SCHEMA,
    ROW_COUNT_SCHEMA,
    STAGES,
    STATE_SCHEMA,
    Stage,
    TableSpec,
)
from supplytrace.session import configure_session
from supplytrace.sources.files import FileSystem
from supplytrace.sources.table import (
    UNSORTED_LAYOUT,
    Layout,
    StoredTable,
    get_raw_layout,
)


class Dataset:
    """Reader for the tables under ``folder``, stored as ``<name>.parquet`` paths or as warehouse tables.

    Methods that accept ``*stages`` default to all four stages.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")
        self._files = FileSystem(spark, self.folder)

    def source(self, spec: TableSpec) -> DataFrame:
        """Read an operational source table."""
        return self._read(spec.name, spec.schema)

    def sources(self, *stages: Stage) -> dict[Stage, DataFrame]:
        """Read the operational source tables, keyed by stage."""
        return {stage: self.source(stage) for stage in stages or STAGES}

    def movements(self, stage: Stage) -> DataFrame:
        """Read source rows with a positive quantity, which excludes returns and empty line items."""
        return self.source(stage).filter("cantidad > 0")

    def raw(self, spec: TableSpec) -> DataFrame:
        """Read a raw history table, which holds every stored version of every row."""
        return self._read(spec.raw_name, spec.raw_schema, get_raw_layout(spec))

    def raws(self, *stages: Stage) -> dict[Stage, DataFrame]:
        """Read the raw history tables, keyed by stage."""
        return {stage: self.raw(stage) for stage in stages or STAGES}

    def history(self, *stages: Stage) -> DataFrame:
        """Return the union of the raw history tables, with a ``table_name`` column."""
        return union_with_table_name(self.raws(*stages))

    def current(self, *stages: Stage) -> DataFrame:
        """Return the latest version of each row in :meth:`history`."""
        return union_with_table_name(
            {
                stage: latest_version(raw_df)
                for stage, raw_df in self.raws(*stages).items()
            }
        )

    def state(self) -> DataFrame:
        """Read the log of committed loads."""
        return self._read("ingest_state", STATE_SCHEMA)

    def row_counts(self) -> DataFrame:
        """Read the recorded source row counts."""
        return self._read("source_row_counts", ROW_COUNT_SCHEMA)

    def catalog(self) -> DataFrame:
        """Read the item catalog, renaming its key to ``insumo_codigo`` to match the other tables."""
        return self._read("insumos", CATALOG_SCHEMA).withColumnRenamed(
            "codigo", "insumo_codigo"
        )

    def export(self) -> DataFrame:
        """Read the unvalidated, string-typed export of historical deliveries."""
        return self._read("backfill_entregas", EXPORT_SCHEMA)

    def _read(
        self, name: str, schema: StructType, layout: Layout = UNSORTED_LAYOUT
    ) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not self._files.exists(f"{path}.parquet") and self._files.exists(path):
            return StoredTable(self.spark, path, schema, layout).read()
        return self.spark.read.schema(schema).parquet(f"{path}.parquet")
