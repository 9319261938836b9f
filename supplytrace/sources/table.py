"""A versioned Parquet table that supports appends and atomic replacement."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import basename
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import IntegerType, StructType

from supplytrace.functions.dates import month_number
from supplytrace.operators.skew import sort_with_salting
from supplytrace.schema import TableSpec, extended
from supplytrace.session import create_small_df
from supplytrace.sources.files import Commit, CommitLog, FileSystem

log = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 5_000_000
# A Parquet page is the smallest unit a reader can skip, so tables used for point lookups get smaller pages.
MAX_ROWS_PER_PAGE = 20_000
LOOKUP_ROWS_PER_PAGE = 1_000
RAW_MONTH = "raw_month"

# Spark uses the same UUID in the name of every part file from a single write.
WRITE_ID_PATTERN = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*$")


def create_parquet_writer(
    rows: DataFrame,
    file_rows: int = MAX_ROWS_PER_FILE,
    page_rows: int = MAX_ROWS_PER_PAGE,
) -> DataFrameWriter:
    """Create an append-mode writer with zstd compression and row limits per file and page."""
    writer = rows.write.mode("append").options(
        compression="zstd", maxRecordsPerFile=file_rows
    )
    return writer.option("parquet.page.row.count.limit", page_rows)


@dataclass(frozen=True)
class Layout:
    """Physical table layout: sort order, file and page sizes, and optional monthly partitioning on ``month_of``."""

    sort_by: tuple[str, ...] = ()
    month_of: str | None = None
    month_column: str = "month"
    file_rows: int = MAX_ROWS_PER_FILE
    page_rows: int = MAX_ROWS_PER_PAGE

    def stored_schema(self, schema: StructType) -> StructType:
        """Return ``schema`` with the partition column appended, if the layout has one."""
        return (
            extended(schema, **{self.month_column: IntegerType()})
            if self.month_of
            else schema
        )

    def with_month(self, rows: DataFrame) -> DataFrame:
        """Add the partition column to ``rows``, if the layout has one."""
        return (
            rows.withColumn(self.month_column, month_number(self.month_of))
            if self.month_of
            else rows
        )

    def without_month(self, rows: DataFrame) -> DataFrame:
        """Drop the partition column from ``rows``, if the layout has one."""
        return rows.drop(self.month_column) if self.month_of else rows

    def write(self, rows: DataFrame, path: str) -> None:
        """Append ``rows`` to ``path``. Large month partitions are split across tasks, and small ones share a task.

        Each file covers a narrow range of ``sort_by``, so readers can skip files using min/max statistics.
        Input that already has the partition column is assumed to come from this layout and is not reshuffled.
        """
        partition_cols = [self.month_column] if self.month_of else []
        sort_cols = [*partition_cols, *self.sort_by]
        if self.month_of and self.month_column in rows.columns:
            rows = rows.sortWithinPartitions(*sort_cols)
        elif sort_cols:
            rows = sort_with_salting(self.with_month(rows), sort_cols)
        writer = create_parquet_writer(rows, self.file_rows, self.page_rows)
        (writer.partitionBy(*partition_cols) if partition_cols else writer).parquet(
            path
        )


UNSORTED_LAYOUT = Layout()


def get_raw_layout(spec: TableSpec, file_rows: int = MAX_ROWS_PER_FILE) -> Layout:
    """Return the raw history layout: partitioned by business month, sorted by key and ingestion time."""
    return Layout(
        (spec.key, "_ingested_at"),
        spec.date,
        RAW_MONTH,
        file_rows,
        LOOKUP_ROWS_PER_PAGE,
    )


class StoredTable:
    """A versioned table that reads from its latest committed version.

    With a declared ``schema``, the table is empty until the first write. Otherwise it uses the schema
    of the latest published version. ``inherited_df`` is read as part of the table, without being copied
    or modified, until the first :meth:`publish` replaces it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        layout: Layout = UNSORTED_LAYOUT,
        inherited_df: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._layout = layout
        self._inherited = inherited_df
        self._versions = CommitLog(spark, path)
        self._before_first_publish = f"{path}/initial"
        self._files = FileSystem(spark, path)
        # Serialize appends: concurrent Spark jobs writing to one path would share its staging directory.
        self._appending = Lock()

    def location(self) -> str:
        """Return the directory of the current version."""
        return max(self._versions.paths().values(), default=self._before_first_publish)

    def note(self) -> dict:
        """Return the current version's commit metadata, or an empty dict if nothing has been published."""
        commit = self._versions.newest()
        return commit.note if commit else {}

    def scan(self) -> DataFrame:
        """Read the current version with all stored columns. Filtering on the month column prunes partitions."""
        commit = self._versions.newest()
        if commit:
            return self._read_folder(
                commit.path, StructType.fromJson(commit.note["schema"])
            )
        if self._schema is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        inherited_df = (
            create_small_df(self.spark, [], self._schema)
            if self._inherited is None
            else self._inherited
        )
        df = self._layout.with_month(inherited_df)
        if self._files.exists(self._before_first_publish):
            df = df.unionByName(
                self._read_folder(self._before_first_publish, self._schema)
            )
        return df

    def read(self) -> DataFrame:
        """Read the current version without the partition column."""
        df = self.scan()
        return (
            self._layout.without_month(df)
            if self._schema is None
            else df.select(*self._schema.names)
        )

    def writes(self) -> dict[str, list[str]]:
        """Group the current files by write. Keys are ``<write ID>/<file count>``, so they change if files are lost."""
        files_by_write = defaultdict(list)
        for file in self.scan().inputFiles():
            files_by_write[
                match[1] if (match := WRITE_ID_PATTERN.search(file)) else file
            ].append(file)
        return {
            f"{write_id}/{len(files)}": files
            for write_id, files in files_by_write.items()
        }

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read a subset of the table's files, such as those listed by :meth:`writes`."""
        if not files:
            return create_small_df(self.spark, [], self._schema)
        return self.spark.read.schema(self._schema).parquet(*files)

    def append(self, rows: DataFrame) -> None:
        """Append rows to the current version without modifying existing data."""
        with self._appending:
            self._layout.write(rows, self.location())

    def append_month(self, rows: DataFrame, month: int, expected: int) -> None:
        """Append exactly ``expected`` rows to a month partition, such as 202603, making them visible all at once.

        The partition is staged, validated by row count and moved into place. The replaced one stays in storage.
        """
        partition_name = f"{self._layout.month_column}={month}"
        attempt_id = uuid4().hex
        partition_dir = f"{self.location()}/{partition_name}"
        existing_df = self.read_files(self._files.matching(partition_dir))
        staging_dir = self._files.create_folder(
            f"{self.path}/month-{attempt_id}-incoming"
        )
        try:
            self._layout.write(existing_df.unionByName(rows), staging_dir)
            if (
                added_count := self._read_folder(staging_dir, self._schema).count()
                - existing_df.count()
            ) != expected:
                raise OSError(
                    f"{added_count} rows instead of {expected} were written for {partition_name}"
                )
            if self._files.exists(partition_dir):
                self._files.move(
                    partition_dir, f"{self.path}/month-{attempt_id}-replaced"
                )
            self._files.move(f"{staging_dir}/{partition_name}", partition_dir)
        finally:
            self._files.discard(staging_dir)

    def publish(self, rows: DataFrame, **metadata: object) -> int:
        """Replace the table atomically and return its row count. A failed write leaves the table unchanged.

        ``metadata`` is committed with the data and is available through :meth:`note`.
        The previous version is retained for in-flight queries. Older versions are deleted if this
        instance wrote them, and are otherwise listed by :meth:`leftovers`.
        """
        schema = self._layout.without_month(rows).schema
        with self._versions.writing() as commit:
            self._layout.write(rows, commit.path)
            row_count = self._read_folder(commit.path, schema).count()
            commit.note.update(metadata, schema=schema.jsonValue(), rows=row_count)
        self._move_views()
        self._versions.discard_own(keep=2)
        log.info("Published %d rows at %s", row_count, self.path)
        return row_count

    def offer_as(self, view_name: str) -> None:
        """Register the published table as a SQL view. The name is persisted so publishes in any run refresh it.

        An unqualified name creates a temporary view. A qualified one, such as ``marts.gaps``, creates a catalog view.
        """
        self._define_view(view_name)
        if not self._files.exists(marker_path := f"{self.path}/names/{view_name}.view"):
            self._files.write_text(marker_path, "")

    def replaced_versions(self) -> list[Commit]:
        """Return the superseded versions that are still in storage."""
        return list(self._versions.newest_first())[1:]

    def unfinished_versions(self) -> list[str]:
        """Return uncommitted version directories from in-progress publishes or killed processes."""
        return self._versions.unfinished()

    def leftovers(self) -> list[str]:
        """List directories from earlier runs that readers no longer use, for manual cleanup."""
        version_dirs = [
            *self._files.matching(self._before_first_publish),
            *self._versions.paths().values(),
        ]
        return [
            *version_dirs[:-2],
            *self.unfinished_versions(),
            *self._files.matching(f"{self.path}/month-*"),
        ]

    def _move_views(self) -> None:
        for marker_path in self._files.matching(f"{self.path}/names/*.view"):
            view_name = basename(marker_path).removesuffix(".view")
            database = view_name.rpartition(".")[0]
            if database and not self.spark.catalog.databaseExists(database):
                log.warning(
                    "The view %s is not in this session's catalog, and still names an older version",
                    view_name,
                )
            else:
                self._define_view(view_name)

    def _define_view(self, view_name: str) -> None:
        df = self.read()
        if "." not in view_name:
            df.createOrReplaceTempView(view_name)
            return
        if self.note()["rows"]:
            query = f"SELECT {', '.join(df.columns)} FROM parquet.`{self.location()}`"
        else:
            # An empty version has no data files for the catalog to infer the schema from.
            query = f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{df.schema.toDDL()}>>))"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

    def _read_folder(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(self._layout.stored_schema(schema)).parquet(path)
