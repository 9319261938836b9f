"""The warehouse tables written by ingestion, stored under one root directory."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from supplytrace.schema import ROW_COUNT_SCHEMA, STAGES, STATE_SCHEMA, Stage, TableSpec
from supplytrace.scratch import new_scratch_path
from supplytrace.session import configure_session
from supplytrace.sources.archive import Archive
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.table import (
    MAX_ROWS_PER_FILE,
    UNSORTED_LAYOUT,
    Layout,
    StoredTable,
    get_raw_layout,
)


class Warehouse:
    """Access to the archive, raw history tables and log tables, which are empty until first written.

    If ``base`` is given, the raw history tables and state log extend those of that dataset, which is
    read in place and never modified. Only one run may write to a warehouse at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Dataset | None = None,
        file_rows: int = MAX_ROWS_PER_FILE,
    ):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self._base = base
        self._file_rows = file_rows
        self._tables: dict[str, StoredTable] = {}
        self._opening = Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def working_copy(cls, base: Dataset) -> Warehouse:
        """Create a scratch warehouse that inherits the history of ``base`` without copying any data."""
        return cls(base.spark, new_scratch_path(base.spark, "warehouse"), base)

    def archive(self, spec: TableSpec) -> Archive:
        """Return the batch archive for a table."""
        return Archive(self.spark, f"{self.root}/archive", spec, self._file_rows)

    def raw(self, spec: TableSpec) -> StoredTable:
        """Return the append-only raw history for a table."""
        layout = get_raw_layout(spec, self._file_rows)
        return self._table(
            spec.raw_name, spec.raw_schema, layout, lambda base: base.raw(spec)
        )

    def raws(self) -> dict[Stage, DataFrame]:
        """Read the four raw history tables, keyed by stage."""
        return {stage: self.raw(stage).read() for stage in STAGES}

    @property
    def state(self) -> StoredTable:
        """The log of committed loads, which holds the watermarks."""
        return self._table("ingest_state", STATE_SCHEMA, inherit=Dataset.state)

    @property
    def row_counts(self) -> StoredTable:
        """The log of row counts per source table and run."""
        return self._table("source_row_counts", ROW_COUNT_SCHEMA)

    def logs(self) -> dict[str, StoredTable]:
        """Return the two ingestion log tables, keyed by name."""
        return {"source_row_counts": self.row_counts, "ingest_state": self.state}

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        layout: Layout = UNSORTED_LAYOUT,
    ) -> StoredTable:
        """Return any other warehouse table by name, such as a mart or a quarantine table."""
        return self._table(name, schema, layout)

    def _table(
        self,
        name: str,
        schema: StructType | None,
        layout: Layout = UNSORTED_LAYOUT,
        inherit: Callable[[Dataset], DataFrame] | None = None,
    ) -> StoredTable:
        with self._opening:
            if name not in self._tables:
                inherited_df = inherit(self._base) if inherit and self._base else None
                self._tables[name] = StoredTable(
                    self.spark, f"{self.root}/{name}", schema, layout, inherited_df
                )
            return self._tables[name]
