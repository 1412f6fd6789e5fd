"""Release export checks, model registry resolution, and physical-plan properties."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pitchlake.modeling.registry import ModelStore
from pitchlake.modeling.contract import PRODUCTION
from pitchlake.operators import cohort, registry
from pitchlake.plans import batch, ingest
from pitchlake.session import read_table
from pitchlake.sources import release


def test_schema_check_reports_each_kind(spark, small_tables):
    export = read_table(spark, small_tables, "release_pitches")
    ok = {r["column_name"]: r["status"] for r in release.release_schema_check(export).collect()}
    assert set(ok.values()) == {"ok"} and len(ok) == 38
    bad = export.drop("vaa").withColumn("season", F.col("season").cast("string")).withColumn("extra_col", F.lit(1)) \
        .withColumn("pitch_rv", F.col("pitch_rv").cast("string"))
    got = {r["column_name"]: (r["status"], r["expected_type"], r["actual_type"])
           for r in release.release_schema_check(bad).collect()}
    assert got["vaa"] == ("missing", "double", None)
    assert got["season"] == ("type_differs", "int", "string")
    assert got["extra_col"] == ("extra", None, "int")
    assert got["pitch_rv"][0] == "type_differs"
    with pytest.raises(release.ReleaseSchemaError):
        release.require_release_schema(bad)


def test_csv_export_loads_as_silver(spark, small_tables, scratch):
    export = read_table(spark, small_tables, "release_pitches")
    csv = os.path.join(scratch, "export.csv")
    export.write.option("header", True).csv(csv)
    silver = ingest.release_csv_to_silver(release.load_release_csv(spark, csv), os.path.join(scratch, "silver"))
    numbers = ["game_pk", "season", "release_speed", "pitch_rv"]
    sums = [silver_or_export.agg(*[F.round(F.sum(c), 6) for c in numbers], F.count("*")).first() for silver_or_export in (silver, export)]
    assert silver.columns == export.columns and [float(x) for x in sums[0]] == [float(x) for x in sums[1]]


def test_alias_resolution_prefers_latest_then_larger_version(spark):
    rows = [("7", "m", ["champion"], "2025-01-01 00:00:00", ["a"], "t"),
            ("10", "m", ["champion", "x"], "2025-01-01 00:00:00", ["a", "b"], "t"),
            ("3", "m", ["challenger"], "2024-01-01 00:00:00", ["a"], "t"),
            ("4", "m", [], "2026-01-01 00:00:00", ["a"], "t")]
    versions = spark.createDataFrame(rows, "model_version string, model_name string, aliases array<string>, "
                                           "created_at string, ordered_inputs array<string>, target string") \
        .withColumn("created_at", F.to_timestamp("created_at"))
    got = {r["alias"]: r["model_version"] for r in registry.resolve_model_alias(versions).collect()}
    assert got == {"champion": "7", "x": "10", "challenger": "3"}


def test_validation_refuses_unknown_alias_and_missing_inputs(spark, small_tables):
    versions = read_table(spark, small_tables, "model_versions")
    source = read_table(spark, small_tables, "release_pitches")
    ok = registry.validate_scoring_inputs(versions, source).first()
    assert ok["model_version"] == "4" and ok["missing"] == [] and ok["rows_to_score"] > 0
    with pytest.raises(registry.ScoringInputError):
        registry.validate_scoring_inputs(versions, source, alias="nobody")
    with pytest.raises(registry.ScoringInputError):
        registry.validate_scoring_inputs(versions, source.drop("vaa", "stand"))
    with pytest.raises(registry.ScoringInputError):
        registry.validate_scoring_inputs(versions, source, season=1999)


def test_registering_moves_the_alias(spark, small_tables, scratch):
    store = ModelStore(spark, scratch)
    store.seed_from(read_table(spark, small_tables, "model_versions"))
    version = store.register("pitch_stuff_rv", PRODUCTION, {"n_estimators": 5}, alias="champion")
    assert version == "6"
    assert store.resolve("champion")["model_version"] == "6"
    holders = [r["model_version"] for r in store.versions().collect() if "champion" in (r["aliases"] or [])]
    assert holders == ["6"]


def test_cohort_filter_reaches_the_scan(spark, small_tables):
    df = cohort.fastball_cohort(read_table(spark, small_tables, "release_pitches"), season=2025).select("game_pk")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "pitch_type" in plan and "season" in plan
    assert "ReadSchema: struct<game_pk:bigint,season:int,pitch_type:string>" in plan


def test_log_reports_read_only_the_columns_they_use(spark, small_tables):
    plan = batch.run_model_quality(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "release_speed" not in plan.split("ReadSchema:")[1].split("\n")[0]
