"""Monitoring refresh equals a full recomputation; history upserts are idempotent and order-free."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pitchlake.operators import history, monitoring

from .helpers import spark_rows

LOG_SCHEMA = (
    "game_pk bigint, at_bat_index int, pitch_number int, season int, game_date date, pitcher_id bigint, "
    "pitcher_name string, pitch_type string, release_speed double, spin_rate double, spin_direction double, "
    "pfx_x_hnorm double, pfx_z double, release_x_hnorm double, release_z double, extension double, vaa double, "
    "p_throws string, stand string, predicted_run_value double, actual_run_value double, model_name string, "
    "model_version string, model_alias string, scored_at timestamp"
)
DAY0 = datetime(2025, 6, 1, tzinfo=timezone.utc)


def make_log(spark, days=5, per_day=40, shift_day=None, seed=1):
    rnd = random.Random(seed)
    rows = []
    for d in range(days):
        for i in range(per_day):
            speed = rnd.gauss(95, 1.5) + (8.0 if d == shift_day else 0.0)
            ptype = rnd.choice(["FF", "SI", "FF ", None])
            rows.append((7000 + d, i // 4, 1 + i % 4, 2025, (DAY0 + timedelta(days=d)).date(), 8000 + i % 5,
                         "P", ptype, speed, rnd.choice([2300.0, None, float("nan")]), 200.0, -3.0, 9.0, -1.2, 5.9,
                         6.3, -5.0, rnd.choice(["R", "L"]), rnd.choice(["R", "L", None]), rnd.gauss(0, 0.02),
                         rnd.choice([None, 0.025, -0.018]), "pitch_stuff_rv", rnd.choice(["3", "4", None]), "champion",
                         DAY0 + timedelta(days=d, hours=rnd.randint(0, 23))))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_identical_days_give_zero_drift_and_a_shift_is_found(spark):
    same = make_log(spark, days=1, seed=3)
    twice = same.unionByName(same.withColumn("scored_at", F.col("scored_at") + F.expr("INTERVAL 1 DAY")))
    ks = monitoring.numeric_drift(twice).where("column_name = 'spin_direction'").collect()
    assert ks and all(r["ks_statistic"] == 0.0 for r in ks)
    tv = monitoring.categorical_drift(twice).collect()
    assert tv and all(r["tv_distance"] == 0.0 for r in tv)
    shifted = make_log(spark, days=3, shift_day=2)
    speed = {(r["window"]["start"].day, r["model_version"]): r["ks_statistic"]
             for r in monitoring.numeric_drift(shifted).where("column_name = 'release_speed'").collect()}
    assert max(v for (d, _), v in speed.items() if d == 3) > 0.9


def test_history_upsert_is_idempotent_and_order_free(spark, scratch):
    log = make_log(spark, days=4)
    rescored = log.where("game_pk = 7001").withColumn("scored_at", F.col("scored_at") + F.expr("INTERVAL 3 DAYS")) \
        .withColumn("predicted_run_value", F.lit(0.5))
    batches = [log.where("game_pk < 7002"), log.where("game_pk >= 7002"), rescored]
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for batch in batches:
        history.upsert_batch(spark, batch, a, buckets=4)
    for batch in reversed(batches):
        history.upsert_batch(spark, batch, b, buckets=4)
    history.upsert_batch(spark, batches[0], b, buckets=4)
    got_a, cols = spark_rows(history.read_history(spark, a))
    got_b, _ = spark_rows(history.read_history(spark, b), cols)
    expected, _ = spark_rows(history.current_rows(log.unionByName(rescored)), cols)
    assert got_a == got_b == expected
    current = history.read_history(spark, a)
    assert current.groupBy(*history.HISTORY_KEY).count().where("count > 1").count() == 0
    assert current.where("game_pk = 7001").agg(F.min("predicted_run_value")).first()[0] == 0.5


def test_drift_equals_the_largest_gap_of_the_two_distributions(spark):
    log = make_log(spark, days=4, per_day=60, shift_day=3)
    got = {(r["window"]["start"].day, r["model_version"]): r["ks_statistic"]
           for r in monitoring.numeric_drift(log).where("column_name = 'release_speed'").collect()}
    speeds = {}
    for r in log.selectExpr("day(scored_at) as day", "model_version as v", "release_speed as x").collect():
        speeds.setdefault((r["day"], r["v"]), []).append(r["x"])

    def gap(a, b):
        return max(abs(sum(x <= at for x in a) / len(a) - sum(x <= at for x in b) / len(b)) for at in a + b)

    expected = {(d, v): gap(x, speeds[d - 1, v]) for (d, v), x in speeds.items() if (d - 1, v) in speeds}
    assert got == pytest.approx(expected)


def test_version_comparison_uses_current_predictions_on_shared_pitches(spark):
    base = make_log(spark, days=1, per_day=8).drop("model_version", "predicted_run_value", "actual_run_value")
    rows = base.withColumn("actual_run_value", F.lit(0.0))
    v3 = rows.withColumn("model_version", F.lit("3")).withColumn("predicted_run_value", F.lit(0.1))
    v4 = rows.where("pitch_number <= 2").withColumn("model_version", F.lit("4")) \
        .withColumn("predicted_run_value", F.lit(0.3))
    stale = v4.withColumn("scored_at", F.col("scored_at") - F.expr("INTERVAL 1 DAY")) \
        .withColumn("predicted_run_value", F.lit(9.0))
    out = monitoring.model_version_comparison(v3.unionByName(v4).unionByName(stale)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["version_a"], r["version_b"], r["pitches"]) == ("3", "4", 4)
    assert r["rmse_a"] == pytest.approx(0.1) and r["rmse_b"] == pytest.approx(0.3)
    assert r["mean_prediction_shift"] == pytest.approx(0.2)
