"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="linkpulse-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("linkpulse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.warehouse.dir", f"{work}/warehouse")
               .config("spark.checkpoint.dir", f"{work}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dirs():
    root = data_root()
    return {"sf0.01": f"{root}/sf0.01", "odd": f"{root}/odd"}
