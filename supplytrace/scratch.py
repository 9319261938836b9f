"""Scratch storage for intermediate tables and temporary warehouses, in a directory shared by all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from supplytrace.sources.files import FileSystem

Materializer = Callable[[DataFrame], DataFrame]

# Maps each checkpoint directory to this process's scratch directory and the FileSystem allowed to delete it.
_scratch_dirs: dict[str, tuple[str, FileSystem]] = {}
_scratch_dirs_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="supplytrace-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's scratch directory."""
    with _scratch_dirs_lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        if checkpoint_dir not in _scratch_dirs:
            fs = FileSystem(spark, checkpoint_dir)
            _scratch_dirs[checkpoint_dir] = (
                fs.create_folder(f"{checkpoint_dir}/supplytrace-{uuid4().hex}"),
                fs,
            )
        scratch_dir, _ = _scratch_dirs[checkpoint_dir]
    return f"{scratch_dir}/{label}-{uuid4().hex}"


def clear_scratch() -> None:
    """Delete this process's scratch directories. DataFrames backed by them become unreadable."""
    with _scratch_dirs_lock:
        while _scratch_dirs:
            _, (scratch_dir, fs) = _scratch_dirs.popitem()
            fs.discard(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so the result survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on exit so long-running streams do not accumulate tables."""
    with scratch_folder(rows.sparkSession, "rows") as temp_dir:
        yield _write_and_read(rows, f"{temp_dir}/table")


@contextmanager
def working_tables() -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are all deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new directory in scratch storage and delete it on exit."""
    path = new_scratch_path(spark, label)
    fs = FileSystem(spark, path)
    fs.create_folder(path)
    try:
        yield path
    finally:
        fs.discard(path)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
