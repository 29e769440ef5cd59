"""Shared fixtures for the Spark session and sample tables."""

import os
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyboard import Database, Table, open_table
from tallyboard.operators import skew
from tallyboard.sources.scratch import remove_scratch
from tests.awkward import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    yield session
    remove_scratch()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Path:
    """Return a directory with a small edge-case dataset for every tracker table."""
    return write_tables(tmp_path_factory.mktemp("awkward"), size=100)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Path:
    """Return a directory in which every tracker table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the skew thresholds so that a key with a few dozen rows counts as a hot key."""
    monkeypatch.setattr(skew, "SAMPLE_EVERY", 3)
    monkeypatch.setattr(skew, "ALWAYS_HOT_FROM", 8)


@pytest.fixture
def database(spark) -> Database:
    """Return an empty in-memory Derby database embedded in the test JVM; no server is needed."""
    return Database(f"jdbc:derby:memory:test_{uuid4().hex};create=true", connections=3)


@pytest.fixture(params=["parquet", "database"])
def stored(request, spark, tmp_path, database) -> Callable[..., Table]:
    """Return a factory that opens and optionally populates a table, for both Parquet and JDBC."""
    location = tmp_path if request.param == "parquet" else database

    def open_test_table(name: str, df: DataFrame | None = None) -> Table:
        table = open_table(spark, location, name)
        if df is not None:
            table.write(df, "error")
        return table

    return open_test_table
