"""Drift from stored summaries against the whole log.  All rows are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlake.streaming import drift

SCHEMA = "scored_at timestamp, model_version string, " + ", ".join(f"{c} double" for c in drift.COMPARED)


def made_up_log(spark, rows: int, days: int, seed: int):
    """Log rows over some days of two versions (one null), with nulls, NaN and few distinct labels."""
    second = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(days * 86_400))
    value = F.round(F.randn(seed) + F.col("id") % 7 / 10, 2)
    odd = F.when(F.col("id") % 11 == 0, F.lit(None)).when(F.col("id") % 13 == 0, F.lit(float("nan"))).otherwise(value)
    columns = {c: odd for c in drift.COMPARED} | {"actual_run_value": F.round(value / 2, 0)}
    return spark.range(rows).select(
        F.when(F.col("id") % 50 > 0, F.timestamp_seconds(F.lit(1_750_000_000) + second)).alias("scored_at"),
        F.when(F.col("id") % 3 > 0, F.lit("4")).alias("model_version"),
        *[v.alias(c) for c, v in columns.items()])


def expected(log, baseline: dict, days: int = 30) -> dict:
    frame = log.where("scored_at is not null").withColumn("day", F.expr("unix_date(to_date(scored_at))")).toPandas()
    frame["model_version"] = frame["model_version"].fillna("")
    out = {}
    for day, version in frame[["day", "model_version"]].drop_duplicates().itertuples(index=False):
        near = frame[(frame.model_version == version) & (frame.day <= day) & (frame.day > day - days)]
        for c in drift.COMPARED:
            seen, known = np.sort(near[c].dropna().to_numpy(float)), baseline[c]
            if len(seen):
                at = np.concatenate([seen, known])
                gap = np.searchsorted(seen, at, "right") / len(seen) - np.searchsorted(known, at, "right") / len(known)
                out[day, version, c] = (seen, np.abs(gap).max())
    return out


def check(result, wanted: dict) -> None:
    rows = result.withColumn("day", F.unix_date("day")).collect()
    assert len(rows) == len(wanted)
    for r in rows:
        seen, gap = wanted[r["day"], r["model_version"] or "", r["column_name"]]
        assert r["n"] == len(seen) and abs(r["ks_distance"] - gap) <= 0.02
        low, high = np.searchsorted(seen, r["median"], "left") + 1, np.searchsorted(seen, r["median"], "right")
        middle = -(-len(seen) // 2)
        assert low - len(seen) / 50 <= middle <= high + len(seen) / 50


@pytest.fixture()
def baseline(spark):
    rows = spark.range(60_000).select(*[F.round(F.randn(7) * 1.2, 2).alias(c) for c in drift.COMPARED]).persist()
    frame = rows.toPandas()
    return drift.summarise(rows, [], {c: c for c in drift.COMPARED}), {c: np.sort(frame[c].to_numpy()) for c in drift.COMPARED}


def test_late_rows_and_repeated_batches_change_nothing(spark, scratch, baseline):
    landing, path = os.path.join(scratch, "log"), os.path.join(scratch, "summaries")
    for seed in (1, 2):
        made_up_log(spark, 3_000, 40, seed).write.mode("append").parquet(landing)
        drift.add_arrivals(spark, spark.readStream.schema(SCHEMA).parquet(landing), path, os.path.join(scratch, "progress"))
    wanted = expected(spark.read.parquet(landing), baseline[1])
    check(drift.training_drift(drift.current_summaries(spark, path), baseline[0]), wanted)

    # A stop between the write of the last batch and its commit makes that batch run again.
    commits = os.path.join(scratch, "progress", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    drift.add_arrivals(spark, spark.readStream.schema(SCHEMA).parquet(landing), path, os.path.join(scratch, "progress"))
    check(drift.training_drift(drift.current_summaries(spark, path), baseline[0]), wanted)


def test_error_bounds_hold_for_large_days(spark, baseline):
    log = made_up_log(spark, 400_000, 3, 5).persist()
    check(drift.training_drift(drift.summarise_log(log), baseline[0]), expected(log, baseline[1]))


def test_no_baseline_gives_no_rows(spark):
    log = made_up_log(spark, 100, 2, 3)
    empty = drift.summarise(log.limit(0), [], {c: c for c in drift.COMPARED})
    assert drift.training_drift(drift.summarise_log(log), empty).count() == 0
