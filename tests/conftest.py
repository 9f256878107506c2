"""Shared fixtures: one local Spark session and the test-data folder."""
from __future__ import annotations

import os
import tempfile

import pytest

from orderlens.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="orderlens-tests-")
    s = build_session("local[*]", "orderlens-tests", {
        "spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": work, "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
