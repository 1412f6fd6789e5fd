"""Hand-worked cases for the derived pitch columns: labels, mirroring, approach angle."""

from __future__ import annotations

from decimal import Decimal

import pytest

from pitchlake.functions import pitch as P

LABEL_SCHEMA = ("play_event_type string, play_event string, call_description string, pitch_description string, "
                "is_in_play boolean, is_strike boolean")

# (play type, play event, call, description, in play, strike) -> (pitch_rv, is_whiff)
LABEL_CASES = [
    (("home_run", None, "Called Strike", None, None, None), ("0.140", 0)),
    ((None, "Home Run", "In play, run(s)", None, True, None), ("0.140", 0)),
    (("triple_play", None, "In play, out(s)", None, True, None), ("0.100", 0)),
    (("grounded_into_double_play", None, "Ball", None, None, None), ("0.075", 0)),
    (("single", None, "Swinging Strike", None, None, True), ("0.050", 1)),
    (("hit_by_pitch", None, "Hit By Pitch", None, None, None), ("0.045", 0)),
    (("walk", None, "Ball In Dirt", None, None, None), ("0.025", 0)),
    (("field_out", None, "Foul Ball", None, None, True), ("0.025", 0)),
    (("field_out", None, "Foul Tip", None, None, True), ("-0.005", 0)),
    (("strikeout", None, None, "Called Strike", None, True), ("-0.025", 0)),
    (("strikeout", None, "Swinging Strike (Blocked)", None, None, True), ("-0.040", 1)),
    (("field_out", None, "In play, out(s)", None, True, None), ("0.015", 0)),
    (("strikeout", None, "Missed Bunt", None, None, True), ("-0.018", 0)),
    ((None, None, None, None, None, None), ("0.000", 0)),
    (("homeXrun", None, None, None, None, None), ("0.140", 0)),
]


def test_run_value_rules(spark):
    df = spark.createDataFrame([c for c, _ in LABEL_CASES], LABEL_SCHEMA)
    out = P.with_run_value_labels(df).select("pitch_rv", "is_whiff").collect()
    got = [(r["pitch_rv"], r["is_whiff"]) for r in out]
    assert got == [(Decimal(v), w) for _, (v, w) in LABEL_CASES]
    assert dict(P.with_run_value_labels(df).dtypes)["pitch_rv"] == "decimal(3,3)"


def test_mirroring_only_for_upper_case_l(spark):
    rows = [("L", 2.0, 1.5), ("R", 2.0, 1.5), ("l", 2.0, 1.5), (None, 2.0, None), ("S", -1.0, -2.0)]
    df = spark.createDataFrame(rows, "p_throws string, pfx_x double, release_x double")
    out = [(r["pfx_x_hnorm"], r["release_x_hnorm"]) for r in P.with_hand_normalized(df).collect()]
    assert out == [(-2.0, -1.5), (2.0, 1.5), (2.0, 1.5), (2.0, None), (-1.0, -2.0)]


def test_approach_angle_example_and_guards(spark):
    rows = [(-135.0, 28.0, -5.0, -15.0), (-135.0, 0.0, -5.0, -15.0), (None, 28.0, -5.0, -15.0),
            (-10.0, 28.0, -5.0, -15.0), (-135.0, 28.0, None, -15.0)]
    df = spark.createDataFrame(rows, "vy0 double, ay double, vz0 double, az double")
    vaa = [r["vaa"] for r in P.with_approach_angle(df).collect()]
    assert vaa[0] == pytest.approx(-4.873229, abs=1e-6)
    assert vaa[1:] == [None, None, None, None]


def test_usable_condition_is_exact(spark):
    base = ("FF", 95.0, 2300.0, 1.0, 9.0, 6.2)
    rows = [base + ("R", "L"), base + ("R", "S"), base + ("r", "L"), base + ("R ", "L"), base + (None, "R"),
            ("FF", None, 2300.0, 1.0, 9.0, 6.2, "R", "R"), ("SL", 85.0, float("nan"), 1.0, 2.0, 6.0, "L", "L")]
    df = spark.createDataFrame(rows, "pitch_type string, release_speed double, spin_rate double, pfx_x double, "
                                     "pfx_z double, extension double, p_throws string, stand string")
    kept = df.where(P.usable_condition()).count()
    assert kept == 2


def test_silver_plan_has_no_python(spark, small_tables):
    from pitchlake.plans import batch

    plan = batch.run_silver_pitches(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
