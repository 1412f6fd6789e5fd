"""Shared storage, complete JSON documents, rounding, and whole-log monitoring."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pitchlake import store
from pitchlake.modeling.contract import PRODUCTION
from pitchlake.modeling.registry import ModelStore
from pitchlake.operators import history
from pitchlake.session import read_table
from pitchlake.sources.feeds import earliest_version_per_path, latest_version_per_path, parse_body, schedule_games


@pytest.fixture()
def shared(spark, scratch):
    """A path that only Hadoop's file systems can open."""
    name = os.path.basename(scratch).replace("-", "").lower()
    spark._jsc.hadoopConfiguration().set(f"fs.viewfs.mounttable.{name}.link./shared", f"file://{scratch}")
    return f"viewfs://{name}/shared"


def test_small_files_round_trip(spark, shared):
    path = f"{shared}/_note.json"
    assert not store.exists(path) and store.entries(f"{shared}/none") == []
    store.write_text(path, '{"é": 1}')
    assert store.exists(path) and store.read_text(path) == '{"é": 1}' and not store.has_rows(shared)


def test_history_keeps_earlier_batches_on_shared_storage(spark, small_tables, shared):
    log = read_table(spark, small_tables, "prediction_log")
    parts = [log.where(F.col("game_pk") % 2 == i) for i in (0, 1)]
    for part in parts:
        history.upsert_batch(spark, part, f"{shared}/history")
    assert history.read_history(spark, f"{shared}/history").count() == log.select(*history.HISTORY_KEY).distinct().count()


def test_registry_counts_up_on_shared_storage(spark, shared):
    registry = ModelStore(spark, f"{shared}/registry")
    assert [registry.register("m", PRODUCTION, {}, "champion") for _ in range(2)] == ["1", "2"]
    assert registry.versions().count() == 2


def test_only_one_complete_value_is_a_document(spark):
    bodies = ['{"gamePk":1}', '{"gamePk":2} trailing', '{"gamePk":3}{"gamePk":4}', '{"gamePk":5}]', '1,2', '{"a":', "", None, "[1]"]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    good = rows.select("i", parse_body(F.col("body")).alias("v")).where("v is not null").select("i", F.to_json("v").alias("v"))
    assert {r["i"]: r["v"] for r in good.collect()} == {0: '{"gamePk":1}', 8: "[1]"}


def test_one_version_of_each_path(spark):
    rows = [("a", 1, 5), ("b", 3, 5), ("b", 2, 6), ("b", 3, 7), ("c", 1, 1), ("c", 1, 1), (None, 4, 1), (None, 5, 1)]
    files = spark.createDataFrame(rows, "file_path string, at int, file_size long").withColumn(
        "file_modification_time", F.timestamp_seconds("at"))
    for choose, b, none in ((earliest_version_per_path, (2, 6), (4, 1)), (latest_version_per_path, (3, 7), (5, 1))):
        found = choose(files)
        assert found.columns == files.columns and found.count() == 4
        assert {r[0]: (r[1], r[2]) for r in found.collect()} == {"a": (1, 5), "b": b, "c": (1, 1), None: none}


def test_schedule_is_numbered_in_document_order(spark):
    def body(*dates):
        return '{"dates": [%s]}' % ", ".join('{"games": [%s]}' % ", ".join('{"gamePk": %s}' % g for g in games) for games in dates)

    rows = [(2024, 2, "x", body([7, 7], [0, 5])), (2024, 1, "y", body([3])), (2024, 1, "b", body([9, '"8"'], ["null"])),
            (2025, 1, "a", body([1])), (2025, 1, "a", body([1])), (2025, 5, "a", "{"), (None, 1, "a", body([2]))]
    docs = spark.createDataFrame(rows, "season int, at int, fetch_id string, body string").withColumn("fetched_at", F.timestamp_seconds("at"))
    found = sorted(((r[0] or 0, r[1], r[2]) for r in schedule_games(docs).collect()))
    assert found == [(0, 1, 2), (2024, 1, 9), (2024, 2, 8), (2024, 3, 3), (2024, 4, 7), (2024, 5, 7), (2024, 6, 5), (2025, 1, 1), (2025, 2, 1)]
    assert schedule_games(docs, [2024], 2).count() == 2
