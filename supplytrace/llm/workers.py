"""Helpers for running NumPy code in Spark tasks on chunks of bounded size."""

from __future__ import annotations

import os
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from supplytrace.llm.arrays import lengths_to_offsets, mark_run_starts
from supplytrace.operators.skew import task_count

CHUNK_BYTES = 4 << 20
ROWS_PER_STEP = 1024
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and add this checkout to the workers' ``PYTHONPATH``.

    Remote executors need the library installed or shipped with ``--py-files``.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, CHUNK_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def get_chunk_slices(values: pa.Array, size: int) -> list[slice]:
    """Return consecutive slices of about ``size`` bytes or list elements each, without splitting any value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = np.flatnonzero(
        mark_run_starts(
            lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size
        )
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)])]


def batch_by_size(
    items: Iterable, get_size: Callable[..., int], size: int
) -> Iterator[list]:
    """Yield batches of consecutive items, flushing each batch once its total size reaches ``size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def map_column(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, in chunks of about ``size`` bytes of the first column."""
    configure_workers(spark)

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(array[chunk] for array in arrays))
                for chunk in get_chunk_slices(arrays[0], size)
            ]
        )

    # The UDF is deterministic. Marking it nondeterministic stops Spark from re-evaluating it for each use and filter.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()(*columns)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func``, which returns the output columns, to chunks of ``df`` sized by the ``body`` column."""
    configure_workers(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply_in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in get_chunk_slices(batch["body"], CHUNK_BYTES):
                yield pa.record_batch(list(func(batch[chunk])), schema=arrow_schema)

    return df.mapInArrow(apply_in_chunks, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[Iterator[tuple]]], Iterator[tuple]],
    schema: str,
    order: Sequence[str] = (),
    numbered: int | None = None,
) -> DataFrame:
    """Group by ``keys``, stream each partition's groups to ``func`` and return the tuples it yields as a DataFrame.

    Each group is an iterator of named tuples sorted by ``order``. Unlike ``applyInArrow``, this has almost no
    per-group overhead, which matters when most groups have only two rows.

    If the first key is a zero-based index of large groups, set ``numbered`` to the group count to assign them
    to partitions round-robin.
    """
    configure_workers(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)
    column_names = df.columns

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        record_type = namedtuple("Record", column_names)
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_STEP):
                yield from map(
                    record_type,
                    *map(_values, batch.slice(start, ROWS_PER_STEP).columns),
                )

    def apply_to_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            group for _, group in groupby(iter_records(batches), attrgetter(*keys))
        )
        while output_rows := list(islice(results, ROWS_PER_STEP)):
            yield pa.record_batch(
                [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*output_rows), arrow_schema)
                ],
                arrow_schema,
            )

    # This stage is compute-heavy for its input size, so AQE must not coalesce the partitions.
    if numbered:
        partitioned_df = df.repartitionById(
            min(numbered, task_count(df)), F.col(keys[0]).cast("int")
        )
    else:
        partitioned_df = df.repartition(task_count(df), *keys)
    return partitioned_df.sortWithinPartitions(*keys, *order).mapInArrow(
        apply_to_groups, schema
    )


def _values(column: pa.Array) -> Sequence:
    """Convert an Arrow array to Python values. Lists become NumPy arrays instead, which is much faster."""
    return (
        column.to_numpy(zero_copy_only=False)
        if pa.types.is_list(column.type)
        else column.to_pylist()
    )
