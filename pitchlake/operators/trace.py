"""Where games and pitches go missing between schedule, feeds, silver, export and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.pitch import usable_condition
from pitchlake.operators.cohort import FASTBALL_TYPES, fastball_cohort

PITCH = ["at_bat_index", "pitch_number"]
STAGES = ["scheduled", "landed_files", "readable", "feed_pitches", "feed_fastballs", "release_fastballs", "scored_fastballs"]
FLAGS = ["scheduled", "readable"]
LANDED_NAME = r"^game_data_(.*)\.json$"


def landed_files(records: DataFrame) -> DataFrame:
    """Distinct landed paths per game that a file name stands for, readable or not."""
    game = F.expr(f"try_cast(regexp_extract(file_name, r'{LANDED_NAME}', 1) as bigint)")
    named = records.select(game.alias("game_pk"), "file_name", "file_path")
    exact = F.concat(F.lit("game_data_"), F.col("game_pk").cast("string"), F.lit(".json"))
    return named.where(F.col("file_name") == exact).groupBy("game_pk").agg(F.count_distinct("file_path").alias("landed_files"))


def _distinct_pitches(rows: DataFrame, name: str) -> DataFrame:
    """Distinct pitches per game, null parts of a key matching each other."""
    return rows.select("game_pk", *PITCH).distinct().groupBy("game_pk").agg(F.count(F.lit(1)).alias(name))


def feed_pitches(events: DataFrame) -> DataFrame:
    """Distinct pitches of each game's feed, and how many of them are fastballs fit for modelling."""
    fit = F.coalesce(usable_condition() & F.col("pitch_type").isin(*FASTBALL_TYPES), F.lit(False))
    pitches = events.select("game_pk", *PITCH, fit.alias("fit")).groupBy("game_pk", *PITCH).agg(F.max("fit").alias("fit"))
    return pitches.groupBy("game_pk").agg(F.count(F.lit(1)).alias("feed_pitches"), F.count_if("fit").alias("feed_fastballs"))


def trace_games(scheduled: DataFrame, records: DataFrame, current: DataFrame, events: DataFrame,
                export: DataFrame, log: DataFrame, champion: DataFrame) -> DataFrame:
    """One row per game that any stage knows, with the pitches each stage holds of it.

    ``current`` names the games with a readable document, ``events`` the pitch
    events of those documents, ``champion`` the model version whose
    predictions count.  A landed file alone does not make a game known.
    """
    known = F.lit(True).alias("known")
    stages = [
        scheduled.select("game_pk", known).distinct().withColumn("scheduled", F.lit(True)),
        current.select("game_pk", known).distinct().withColumn("readable", F.lit(True)),
        export.select("game_pk", known).distinct(),
        log.select("game_pk", known).distinct(),
        landed_files(records),
        feed_pitches(events),
        _distinct_pitches(fastball_cohort(export), "release_fastballs"),
        _distinct_pitches(log.join(champion, "model_version", "left_semi"), "scored_fastballs"),
    ]
    every = stages[0].withColumn("game_pk", F.col("game_pk").cast("bigint"))
    for stage in stages[1:]:
        every = every.unionByName(stage.withColumn("game_pk", F.col("game_pk").cast("bigint")), allowMissingColumns=True)
    found = every.where(F.col("game_pk").isNotNull()).groupBy("game_pk").agg(F.max("known").alias("known"), *[F.max(c).alias(c) for c in STAGES])
    return found.where("known").select(
        "game_pk", *[F.coalesce(c, F.lit(False) if c in FLAGS else F.lit(0).cast("bigint")).alias(c) for c in STAGES])
