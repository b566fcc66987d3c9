"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakeledger-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lakeledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="lakeledger-case-")
