"""Shared fixtures: one local Spark session and the folder of bundled test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from rollcall.session import make_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = make_session(master="local[4]", shuffle_partitions=4, app_name="rollcall-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="rollcall-test-")
