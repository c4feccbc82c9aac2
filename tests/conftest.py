"""Shared fixtures: one local Spark session and the folders of the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from linkspark.session import build_session

@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="linkspark-tests-")
    session = build_session("local[4]", 4, app_name="linkspark-tests",
                            extra={"spark.checkpoint.dir": checkpoints,
                                   "spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
