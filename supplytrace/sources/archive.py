"""Archive of every extracted batch as zstd Parquet, used to rebuild lost raw tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from posixpath import basename
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.operators.skew import sort_with_salting
from supplytrace.operators.tables import conform_to_schema
from supplytrace.schema import TableSpec
from supplytrace.session import create_small_df
from supplytrace.sources.files import FileSystem
from supplytrace.sources.table import MAX_ROWS_PER_FILE, create_parquet_writer


@dataclass(frozen=True)
class Batch:
    """The ingestion timestamp and ID of a single table extract."""

    ingested_at: datetime
    id: str = field(default_factory=lambda: uuid4().hex)

    def stamp(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Add this batch's ingestion metadata columns and conform the result to the raw schema."""
        with_metadata_df = df.withColumns(
            {"_ingested_at": F.lit(self.ingested_at), "_batch_id": F.lit(self.id)}
        )
        return conform_to_schema(with_metadata_df, spec.raw_schema)


class Archive:
    """The archived batches of one table, each stored in ``source/<table>/<yyyy>/<mm>/<date>_<batch>``.

    Paths use the ingestion date. Each batch is a directory so that tasks can write to it in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        file_rows: int = MAX_ROWS_PER_FILE,
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/source/{spec.name}"
        self._root = root
        self._file_rows = file_rows
        self._files = FileSystem(spark, root)

    @contextmanager
    def writing_batch(self, df: DataFrame, batch: Batch) -> Iterator[DataFrame]:
        """Write ``df`` as ``batch`` and yield the archived rows. Roll back the batch if the block raises.

        Spark re-reads the source for every action, and a live source can change between reads.
        Downstream steps must therefore use the archived rows.
        """
        batch_dir = self._files.create_folder(
            self._folder(batch.ingested_at.date(), batch.id)
        )
        try:
            sorted_df = batch.stamp(df, self.spec).sortWithinPartitions(
                self.spec.cursor, self.spec.key
            )
            create_parquet_writer(sorted_df, self._file_rows).parquet(batch_dir)
            yield self.read_batch(batch)
        except BaseException:
            self._files.discard(batch_dir)
            raise

    def write_batch(self, df: DataFrame, batch: Batch) -> DataFrame:
        """Write ``df`` permanently as ``batch`` and return the archived rows."""
        with self.writing_batch(df, batch) as archived_df:
            return archived_df

    def write_batches(self, df: DataFrame) -> DataFrame:
        """Write rows to batches according to their existing ingestion metadata, and return the archived rows.

        A single Spark job writes all batches, and large batches are split across tasks.
        """
        batch_id = F.col("_batch_id")
        safe_id = F.when(batch_id.rlike(r"\A[\w-]{1,64}\z"), batch_id).otherwise(
            F.sha2(batch_id, 256)
        )
        partition_col = F.concat_ws(
            "_", F.date_format("_ingested_at", "yyyy-MM-dd"), safe_id
        ).alias("folder")
        with_partition_df = df.select(*self.spec.raw_schema.names, partition_col)
        sorted_df = sort_with_salting(
            with_partition_df, ["folder", self.spec.cursor, self.spec.key]
        )
        staging_dir = self._files.create_folder(f"{self._root}/incoming-{uuid4().hex}")
        try:
            create_parquet_writer(sorted_df, self._file_rows).partitionBy(
                "folder"
            ).parquet(staging_dir)
            batch_dirs = []
            for partition_dir in self._files.matching(f"{staging_dir}/folder=*"):
                day, batch_name = partition_dir.rpartition("=")[2].split("_", 1)
                batch_dirs.append(self._folder(date.fromisoformat(day), batch_name))
                self._files.move(partition_dir, batch_dirs[-1])
        finally:
            self._files.discard(staging_dir)
        return self._scan(batch_dirs).drop("archive_file")

    def scan(self, day: date | None = None) -> DataFrame:
        """Read all archived rows, or those ingested on ``day``, with each row's file path in ``archive_file``."""
        return self._scan(
            self._files.matching(self._folder(day, "*") if day else self.path)
        )

    def read(self, day: date | None = None) -> DataFrame:
        """Read all archived rows, or those ingested on ``day``, with the raw schema."""
        return self.scan(day).drop("archive_file")

    def read_after(self, cutoff: datetime | None) -> DataFrame:
        """Read rows ingested after ``cutoff``, or all rows if it is None. Directories for earlier days are skipped.

        Raises FileNotFoundError if the archive is missing, so a mistyped path is not treated as an empty archive.
        """
        if not self._files.exists(self._root):
            raise FileNotFoundError(f"There is no archive at {self._root}")
        if cutoff is None:
            return self.read()
        batch_dirs = self._files.matching(f"{self.path}/*/*/*")
        recent_df = self._scan(
            [path for path in batch_dirs if basename(path) >= cutoff.date().isoformat()]
        )
        return recent_df.filter(F.col("_ingested_at") > cutoff).drop("archive_file")

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows that :meth:`writing_batch` wrote for ``batch``."""
        return self._scan([self._folder(batch.ingested_at.date(), batch.id)]).drop(
            "archive_file"
        )

    def stream(self) -> DataFrame:
        """Read the archive as a file stream that picks up new files as they appear.

        Missing files are ignored: they belong to rolled-back batches, whose rows arrive with the retry.
        """
        if not self._files.exists(self.path):
            self._files.create_folder(self.path)
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        return reader.schema(self.spec.raw_schema).parquet(self.path)

    def _folder(self, day: date, batch_name: str) -> str:
        return (
            f"{self.path}/{day.year:04d}/{day.month:02d}/{day.isoformat()}_{batch_name}"
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.spec.raw_schema).withColumn(
                "archive_file", F.lit("")
            )
        reader = self.spark.read.schema(self.spec.raw_schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths).withColumn(
            "archive_file", F.col("_metadata.file_path")
        )
