"""Shared Spark session and directory fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from supplytrace.session import configure_session


@pytest.fixture(scope="session")
def session(spark):
    """Return a session with auto broadcast joins disabled, so tiny corpora use the same plans as large ones."""
    test_session = configure_session(spark.newSession())
    test_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    test_session.conf.set("spark.sql.shuffle.partitions", "3")
    return test_session


@pytest.fixture(scope="session")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
