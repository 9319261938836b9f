"""Shared pytest fixtures for Spark sessions and datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from supplytrace.scratch import clear_scratch
from supplytrace.session import create_session, configure_session
from supplytrace.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_dataset
from tests.building import write_dataset
from tests.comparing import DATASETS

# The suite runs thousands of tiny jobs, so tune for small buffers and fast startup.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.driver.defaultJavaOptions": "-Duser.timezone=UTC",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            **TEST_SETTINGS,
            "spark.sql.warehouse.dir": tmp_path_factory.mktemp("catalog"),
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    clear_scratch()


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session with auto-broadcast disabled, so tiny inputs exercise the large-table code paths."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=DATASETS)
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
