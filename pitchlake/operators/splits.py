"""Reproducible train / validation / test assignment and seeded sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.hashing import unit_hash
from pitchlake.operators.cohort import KEY


def holdout_split(df: DataFrame, test: float = 0.2, validation: float = 0.2, seed: int = 42,
                  keys=KEY) -> DataFrame:
    """Add ``split``: 'test' with probability ``test``, else 'validation' with ``validation``, else 'train'.

    Rows sharing a pitch key share a split, so repeated rows never straddle a fit and its test.
    """
    u_test = unit_hash(seed, "test", *keys)
    u_val = unit_hash(seed, "validation", *keys)
    split = (
        F.when(u_test < F.lit(test), F.lit("test"))
        .when(u_val < F.lit(validation), F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return df.withColumn("split", split)


def season_split(df: DataFrame, train_season: int = 2024, test_season: int = 2025, seed: int = 42,
                 test_share: float = 0.25, keys=KEY) -> tuple[DataFrame, str]:
    """Split by season, or randomly 75/25 when either season has no rows.

    Returns the split frame and the strategy name.
    """
    counts = {
        r["season"]: r["n"]
        for r in df.where(F.col("season").isin(train_season, test_season))
        .groupBy("season").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    if counts.get(train_season, 0) > 0 and counts.get(test_season, 0) > 0:
        strategy = f"season_{train_season}_train_{test_season}_test"
        out = df.where(F.col("season").isin(train_season, test_season)).withColumn(
            "split", F.when(F.col("season") == train_season, F.lit("train")).otherwise(F.lit("test"))
        )
    else:
        strategy = f"random_{round((1 - test_share) * 100)}_{round(test_share * 100)}_fallback"
        out = df.withColumn(
            "split", F.when(unit_hash(seed, "season_fallback", *keys) < F.lit(test_share), F.lit("test"))
            .otherwise(F.lit("train"))
        )
    return out.withColumn("strategy", F.lit(strategy)), strategy


def sample_rows(df: DataFrame, n: int = 2000, seed: int = 42, keys=KEY) -> DataFrame:
    """Seeded sample of ``min(n, rows)`` rows without replacement.

    Rows are ordered by a per-row hash (ties broken by every column) and the
    first ``n`` kept: each partition keeps only its own first ``n`` before the
    merge, so the sample never gathers the whole input.
    """
    u = unit_hash(seed, "sample", *keys)
    ordered = df.withColumn("_u", u).orderBy("_u", *df.columns).limit(int(n))
    return ordered.drop("_u")
