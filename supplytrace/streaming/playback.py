"""Replay stored tables through a streaming job, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from supplytrace.schema import TableSpec
from supplytrace.scratch import scratch_folder
from supplytrace.session import run_in_parallel
from supplytrace.sources.files import FileSystem
from supplytrace.sources.table import create_parquet_writer

# Given a table and a batch count, returns each row's zero-based batch index.
BatchSplitter = Callable[[TableSpec, DataFrame, int], Column]


def in_any_order(spec: TableSpec, rows: DataFrame, portions: int) -> Column:
    """Assign raw versions to batches by hash, so older versions often arrive after newer ones."""
    return F.pmod(F.xxhash64(rows[spec.key], rows["_ingested_at"]), F.lit(portions))


def in_time_order(spec: TableSpec, rows: DataFrame, portions: int) -> Column:
    """Range-partition a table on its cursor column into batches of roughly equal size."""
    event_time = F.unix_micros(spec.cursor)
    (boundaries,) = rows.agg(
        F.percentile_approx(
            event_time, [(i + 1) / portions for i in range(portions)], 100
        )
    ).first()
    return sum(
        ((event_time > boundary).cast("int") for boundary in (boundaries or [])[:-1]),
        F.lit(0),
    )


def replay_as_streams(
    tables: Mapping[TableSpec, DataFrame],
    start_query: Callable[[dict[TableSpec, DataFrame]], StreamingQuery],
    splitter: BatchSplitter = in_any_order,
    columns: Collection[str] | None = None,
    portions: int = 3,
) -> None:
    """Replay ``tables`` as file streams in ``portions`` batches, selecting only ``columns`` if given.

    After each batch lands, ``start_query`` is called with one stream per table. Its query must process all
    available input and then stop, so the job restarts from its checkpoint between batches.
    """
    spark = next(iter(tables.values())).sparkSession
    with scratch_folder(spark, "playback") as root:
        fs = FileSystem(spark, root)

        def prepare_stream(spec: TableSpec) -> DataFrame:
            df = tables[spec].select(
                *[
                    name
                    for name in tables[spec].columns
                    if columns is None or name in columns
                ]
            )
            batched_df = df.withColumn("portion", splitter(spec, df, portions))
            create_parquet_writer(batched_df).partitionBy("portion").parquet(
                f"{root}/held/{spec}"
            )
            reader = spark.readStream.schema(df.schema).option(
                "recursiveFileLookup", True
            )
            return reader.parquet(fs.create_folder(f"{root}/arrived/{spec}"))

        streams = run_in_parallel(spark, prepare_stream, tables)
        for batch_index in range(portions):
            for spec in tables:
                for folder in fs.matching(f"{root}/held/{spec}/portion={batch_index}"):
                    fs.move(folder, f"{root}/arrived/{spec}/{batch_index}")
            start_query(streams).awaitTermination()
