"""Calibration bins, reproducible splits and seeded samples on small built inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchlake.operators import  splits


def _preds(spark, values):
    return spark.createDataFrame([(float(v), float(v) * 2) for v in values],
                                 "predicted_run_value double, actual_run_value double")


def _keys(spark, n, dup_every=0):
    rows = [(1 + i // 200, (i % 200) // 4, 1 + i % 4) for i in range(n)]
    if dup_every:
        rows += rows[::dup_every]
    return spark.createDataFrame(rows, "game_pk bigint, at_bat_index int, pitch_number int")


def test_holdout_shares_and_stability(spark):
    df = _keys(spark, 20000)
    a = splits.holdout_split(df)
    shares = {r["split"]: r["count"] / 20000 for r in a.groupBy("split").count().collect()}
    assert shares["test"] == pytest.approx(0.20, abs=0.01)
    assert shares["validation"] == pytest.approx(0.16, abs=0.01)
    assert shares["train"] == pytest.approx(0.64, abs=0.01)
    b = splits.holdout_split(df.repartition(7)).withColumnRenamed("split", "again")
    joined = a.join(b, ["game_pk", "at_bat_index", "pitch_number"])
    assert joined.where(F.col("split") != F.col("again")).count() == 0


def test_repeated_rows_share_a_split(spark):
    df = splits.holdout_split(_keys(spark, 400, dup_every=3))
    per_key = df.groupBy("game_pk", "at_bat_index", "pitch_number").agg(F.count_distinct("split").alias("n"))
    assert per_key.where("n > 1").count() == 0


def test_sample_size_and_determinism(spark):
    df = _keys(spark, 3000)
    s1 = splits.sample_rows(df, n=100, seed=7)
    s2 = splits.sample_rows(df.repartition(5), n=100, seed=7)
    assert s1.count() == 100
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
    assert splits.sample_rows(df.limit(40), n=100).count() == 40
    assert s1.distinct().count() == 100


def test_season_split_falls_back_when_a_season_is_missing(spark):
    df = _keys(spark, 20000).withColumn("season", F.lit(2024))
    frame, strategy = splits.season_split(df)
    assert strategy == "random_75_25_fallback"
    share = frame.where("split = 'test'").count() / 20000
    assert share == pytest.approx(0.25, abs=0.01)
