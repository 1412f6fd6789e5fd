"""Jobs that follow a stored table as a stream take it whole, also when it is a folder of files."""

from __future__ import annotations

import os

import pytest

from pitchlake.plans import ingest

from .helpers import spark_rows

TABLES = ["game_feeds", "schedule_docs", "release_pitches", "prediction_log", "model_versions"]


@pytest.fixture(scope="module")
def in_folders(spark, small_tables, tmp_path_factory) -> str:
    """The small tables, each as a folder of several files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for table in TABLES:
        spark.read.parquet(os.path.join(small_tables, f"{table}.parquet")).repartition(3).write.parquet(
            os.path.join(folder, f"{table}.parquet"))
    return folder


def test_ingest_takes_every_landed_path(spark, small_tables, in_folders):
    expected = spark.read.parquet(os.path.join(small_tables, "game_feeds.parquet")).select("file_path").distinct()
    taken = ingest.run_ingest_feed_files(spark, in_folders).select("file_path")
    assert spark_rows(taken)[0] == spark_rows(expected)[0]
