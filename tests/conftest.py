"""Shared fixtures: a local Spark session and the table folders."""

from __future__ import annotations

import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path[:0] = [str(Path(__file__).resolve().parents[1]), str(Path(__file__).resolve().parent)]

from table_checks import data_root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="posflow-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("posflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/spark-warehouse")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "8")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_root().parent / "odd" if not (data_root() / "odd").exists() else data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd-rows snapshot next to the scale folders")
    return str(path)
