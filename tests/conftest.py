"""Shared fixtures: one local Spark session with its own scratch folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
               .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def storage(spark, tmp_path):
    """A fresh storage root (lake, CSV, stream outputs) for one test."""
    spark.conf.set("starmart.storage.root", str(tmp_path / "store"))
    spark.conf.set("starmart.warehouse.database", f"wh_{abs(hash(str(tmp_path))) % 10**8}")
    yield tmp_path / "store"
    spark.conf.unset("starmart.storage.root")
    spark.conf.unset("starmart.warehouse.database")
