"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy with nulls and repeats).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("crawl_seeds", "crawled_pages", "listing_records", "geocode_responses", "flat_listings")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="flatlens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("flatlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
