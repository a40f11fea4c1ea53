"""Shared fixtures. The TEST_DATA_DIR environment variable points to the directory containing the sample tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from subtide.session import PREFERRED_SETTINGS
from subtide.sources.folders import TableFolder, shallow_clone_tables
from subtide.sources.tables import RAW_TABLES
from subtide.sources.warehouse import Warehouse
from tests import small_shop
from tests.odd_tables import generate_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=PREFERRED_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def shop(spark, warehouse, tmp_path) -> Warehouse:
    """Return a warehouse whose raw layer is seeded with the five-customer `small_shop` dataset."""
    shallow_clone_tables(
        warehouse,
        TableFolder(spark, write_tables(tmp_path / "shop", small_shop.RAW_ROWS)),
        RAW_TABLES,
    )
    return warehouse


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that tests exercise the query plans used on a large cluster."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
