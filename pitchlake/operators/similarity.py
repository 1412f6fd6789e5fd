"""Pitchers who throw alike."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.cohort import BASIC_INPUTS, fastball_cohort, finite


def similar_pitchers(silver: DataFrame, least: int = 250, nearest: int = 5) -> DataFrame:
    """For each pitcher's four-seamer and sinker, the pitchers whose mean pitch of that type is nearest.

    Means are compared in standard deviations of each input over all pitches of
    the type; ties go to the smaller id.  Pitches are summed up before anything is
    compared, so the pairs depend on the number of pitchers with ``least``
    pitches, a few hundred a season, and not on the number of pitches.
    """
    thrown = fastball_cohort(silver)
    for c in BASIC_INPUTS:
        thrown = thrown.where(finite(c))
    profiles = thrown.groupBy("pitch_type", "pitcher_id").agg(
        F.count(F.lit(1)).alias("pitches"), *[F.avg(c).alias(c) for c in BASIC_INPUTS]).where(F.col("pitches") >= least)
    spread = thrown.groupBy("pitch_type").agg(*[F.stddev_samp(c).alias(f"{c}_spread") for c in BASIC_INPUTS])
    others = profiles.select("pitch_type", F.col("pitcher_id").alias("similar_pitcher_id"), *[F.col(c).alias(f"other_{c}") for c in BASIC_INPUTS])
    # An input that never varies has no say.
    steps = [F.when(F.col(f"{c}_spread") > 0, F.pow((F.col(c) - F.col(f"other_{c}")) / F.col(f"{c}_spread"), F.lit(2))).otherwise(0.0)
             for c in BASIC_INPUTS]
    pairs = profiles.join(spread, "pitch_type").join(others, "pitch_type").where("pitcher_id != similar_pitcher_id").select(
        "pitcher_id", "pitch_type", "similar_pitcher_id", F.sqrt(reduce(add, steps)).alias("distance"))
    order = Window.partitionBy("pitcher_id", "pitch_type").orderBy("distance", "similar_pitcher_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
        "pitcher_id", "pitch_type", "rank", "similar_pitcher_id", "distance")
