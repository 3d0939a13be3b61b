"""Shared fixtures: one local Spark session and the test-table folder.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``); it has no default.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return value.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("clickpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", work)
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"
