"""SparkSession creation, configuration and utilities."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

# Use UTC for day and month boundaries, and write timestamps with microsecond precision and Parquet statistics.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the warehouse. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("supplytrace").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Call ``func`` on each item in a thread pool, so independent Spark jobs keep the cluster busy.

    Returns the results keyed by item. All calls finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
