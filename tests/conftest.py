"""Shared fixtures: one local Spark session, the stored test tables, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["game_feeds", "schedule_docs", "release_pitches", "prediction_log", "model_versions"]


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("pitchlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if not os.environ.get("SPARK_CONF_DIR") and not _configured_checkpoint_dir():
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


def _configured_checkpoint_dir() -> str | None:
    """The checkpoint folder the installation's Spark defaults name, if any."""
    home = os.environ.get("SPARK_HOME") or os.path.dirname(__import__("pyspark").__file__)
    defaults = os.path.join(home, "conf", "spark-defaults.conf")
    if os.path.exists(defaults):
        for line in open(defaults):
            parts = line.split()
            if len(parts) >= 2 and parts[0] == "spark.checkpoint.dir":
                return parts[1]
    return None


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_views(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from '{tables_dir}/{t}.parquet'")
    return con
