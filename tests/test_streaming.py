"""Incremental ingest and streaming summaries equal their batch definitions, across reruns."""

from __future__ import annotations

import glob
import json
import os
import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pitchlake.operators import monitoring
from pitchlake.plans.batch import run_trace_games
from pitchlake.session import work_root
from pitchlake.streaming import summaries

from .feed_docs import RECORD_SCHEMA
from .helpers import spark_rows

BATCH_TIME = datetime(2024, 7, 3, tzinfo=timezone.utc)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, RECORD_SCHEMA).write.mode("append").parquet(folder)


def test_stream_daily_quality_counts_late_rows_in_their_day(spark, scratch):
    day = datetime(2025, 6, 1, 12, tzinfo=timezone.utc)
    rows = [("4", 0.01 * i, 0.02 * (i % 3), day + timedelta(days=i % 3)) for i in range(30)]
    schema = "model_version string, predicted_run_value double, actual_run_value double, scored_at timestamp"
    log = spark.createDataFrame(rows, schema)
    folder, out, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "q"), os.path.join(scratch, "ckpt")
    log.where(F.col("scored_at") > day).write.parquet(folder)
    summaries.stream_daily_quality(spark, spark.readStream.schema(log.schema).parquet(folder), out, ckpt)
    log.where(F.col("scored_at") <= day).write.mode("append").parquet(folder)
    got = summaries.stream_daily_quality(spark, spark.readStream.schema(log.schema).parquet(folder), out, ckpt)
    assert spark_rows(got)[0] == spark_rows(monitoring.model_quality(log))[0]


def _document_fields(folder):
    """How the stored files lay out the ``data`` column."""
    return {tuple(sorted(f.name for f in pq.read_schema(path).field("data").type))
            for path in glob.glob(os.path.join(folder, "part-*.parquet"))}


def test_traced_documents_are_stored_in_one_piece(spark, small_tables):
    stored = os.path.join(work_root(spark), "current-documents-*")
    before = set(glob.glob(stored))
    run_trace_games(spark, small_tables)
    new = set(glob.glob(stored)) - before
    assert new and all(_document_fields(folder) == {("metadata", "value")} for folder in new)
