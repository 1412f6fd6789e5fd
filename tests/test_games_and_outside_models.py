"""Tracing games, extending the export from feeds, and scoring with models from elsewhere."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlake import reference_sql
from pitchlake.modeling import outside
from pitchlake.operators.cohort import BASIC_INPUTS, TARGET, fastball_cohort
from pitchlake.operators.registry import ScoringInputError
from pitchlake.plans import batch, ingest
from pitchlake.session import read_table

from .conftest import duck_views
from .helpers import duck_rows, spark_rows


def current_views(tables_dir: str):
    """DuckDB over the stored tables, with only the current document of each game in ``game_feeds``."""
    con = duck_views(tables_dir)
    con.execute(f"create table chosen as {reference_sql.load('latest_feed_per_game')}")
    con.execute(f"create view all_feeds as select * from '{tables_dir}/game_feeds.parquet'")
    con.execute("create or replace view game_feeds as select distinct f.* from all_feeds f "
                "join chosen using (file_path, file_modification_time)")
    return con


def test_extending_half_of_the_export_adds_the_other_games(spark, small_tables, scratch):
    export, records = (read_table(spark, small_tables, t) for t in ("release_pitches", "game_feeds"))
    half = export.where(F.col("game_pk") % 2 == 0)
    silver = ingest.extend_release_silver(half, records, os.path.join(scratch, "silver"))
    assert silver.schema.simpleString() == export.schema.simpleString()
    assert silver.join(half.select("game_pk").distinct(), "game_pk", "left_semi").exceptAll(
        half.select("game_pk", *[c for c in half.columns if c != "game_pk"])).isEmpty()
    assert silver.count() > half.count()


def test_traced_games_equal_sql(spark, small_tables):
    got, columns = spark_rows(batch.run_trace_games(spark, small_tables))
    sql = f"""
    with events as (select * from ({reference_sql.load('pitch_events')})),
    usable as (select * from ({reference_sql.load('usable_pitches')})),
    champion as (select model_version from ({reference_sql.load('resolve_model_alias')}) where alias = 'champion'),
    games as (select game_pk from scheduled union select game_pk from chosen
              union select game_pk from release_pitches union select game_pk from prediction_log)
    select game_pk, game_pk in (select game_pk from scheduled) as scheduled,
      (select count(distinct file_path) from all_feeds where file_name = 'game_data_' || g.game_pk || '.json') as landed_files,
      game_pk in (select game_pk from chosen) as readable,
      (select count(*) from (select distinct at_bat_index, pitch_number from events e where e.game_pk = g.game_pk)) as feed_pitches,
      (select count(*) from (select distinct at_bat_index, pitch_number from usable e
                             where e.game_pk = g.game_pk and pitch_type in ('FF', 'SI'))) as feed_fastballs,
      (select count(*) from (select distinct at_bat_index, pitch_number from release_pitches e
                             where e.game_pk = g.game_pk and pitch_type in ('FF', 'SI'))) as release_fastballs,
      (select count(*) from (select distinct at_bat_index, pitch_number from prediction_log e
                             where e.game_pk = g.game_pk and model_version in (from champion))) as scored_fastballs
    from games g"""
    con = current_views(small_tables)
    con.execute(f"create table scheduled as select distinct game_pk from ({reference_sql.load('schedule_games')})")
    expected = duck_rows(con, sql, columns)
    assert got == expected and len(got) > 0


def test_linear_model_has_the_least_squared_error(spark, small_tables, scratch):
    silver = read_table(spark, small_tables, "release_pitches")
    odd = fastball_cohort(silver, 2024).withColumn("vx0", F.lit(1.0)).withColumn(
        "spin_rate", F.when(F.col("pitch_number") == 2, F.lit(float("inf"))).otherwise(F.col("spin_rate")))
    model = outside.fit_linear(odd, [*BASIC_INPUTS, "vx0"], TARGET)
    frame = odd.select(*BASIC_INPUTS, TARGET).toPandas().astype(float)
    known = frame[np.isfinite(frame).all(axis=1)]
    x = np.column_stack([np.ones(len(known)), known[BASIC_INPUTS]])
    best = x @ np.linalg.lstsq(x, known[TARGET], rcond=None)[0]
    assert np.allclose(model.predict(known.assign(vx0=1.0)), best, atol=1e-9)

    # A missing input counts as its mean, whatever the other rows hold.
    outside.save_model(model, os.path.join(scratch, "model.pkl"))
    again = outside.load_model(os.path.join(scratch, "model.pkl"))
    gap = known.assign(vx0=1.0).head(2).assign(spin_rate=[np.nan, np.inf])
    filled = gap.assign(spin_rate=known["spin_rate"].mean())
    assert np.allclose(again.predict(gap), model.predict(filled), atol=1e-12)


class Halver:
    """A model in the manner of other libraries: it lists its inputs and predicts from a frame."""

    feature_names_in_ = np.array(["extension", "release_speed"])

    def predict(self, rows):
        assert list(rows.columns) == ["extension", "release_speed"]
        return (rows["release_speed"] / 2).fillna(-1.0)
