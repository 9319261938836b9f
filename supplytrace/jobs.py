"""Discover the built-in jobs and load their reference SQL.

A job is a public function whose first parameters are ``spark`` and ``data_dir``. If its result can be expressed in
SQL, ``<job>.sql`` in the same directory holds the equivalent DuckDB query. The tests compare each job with that query.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

PACKAGE = Path(__file__).parent
JOB_PACKAGES = (
    "analytics",
    "history",
    "ingest",
    "marts",
    "models",
    "plans",
    "quality",
    "recovery",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return all warehouse jobs, keyed by name."""
    modules = [
        import_module(module_info.name)
        for package in JOB_PACKAGES
        for module_info in pkgutil.iter_modules(
            [str(PACKAGE / package)], f"{__package__}.{package}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(job: Job) -> str | None:
    """Return a job's reference query prefixed with the shared definitions, or None if it has no SQL file."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    definitions = (PACKAGE / "definitions.sql").read_text(encoding="utf-8")
    return f"{definitions}SELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"
