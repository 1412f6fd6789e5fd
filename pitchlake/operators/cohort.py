"""Fastball cohort and the complete-case modelling frame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FASTBALL_TYPES = ("FF", "SI")
KEY = ["game_pk", "at_bat_index", "pitch_number"]
BASIC_INPUTS = ["release_speed", "spin_rate", "pfx_x_hnorm", "pfx_z", "extension"]
NUMERIC_INPUTS = [
    "release_speed", "spin_rate", "spin_direction", "pfx_x_hnorm", "pfx_z",
    "release_x_hnorm", "release_z", "extension", "vaa",
]
CATEGORICAL_INPUTS = ["p_throws", "stand"]
PRODUCTION_INPUTS = NUMERIC_INPUTS + CATEGORICAL_INPUTS
TARGET = "pitch_rv"
TRAINING_COLUMNS = KEY + ["season", "pitcher_id", "pitch_type"] + NUMERIC_INPUTS + CATEGORICAL_INPUTS + [TARGET]


def fastball_cohort(df: DataFrame, season: int | None = None, types=FASTBALL_TYPES) -> DataFrame:
    """Rows whose pitch type is exactly one of ``types`` (case and spaces matter)."""
    cond = F.col("pitch_type").isin(*types)
    if season is not None:
        cond = cond & (F.col("season") == F.lit(int(season)))
    return df.where(cond)


def present(c: str) -> Column:
    """Non-null and, for floating columns, not NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def finite(c: str) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return F.coalesce(F.abs(F.col(c)) < F.lit(float("inf")), F.lit(False))


def complete_condition(numeric=NUMERIC_INPUTS, categorical=CATEGORICAL_INPUTS, target=TARGET) -> Column:
    cond = present(target)
    for c in numeric:
        cond = cond & present(c)
    for c in categorical:
        cond = cond & F.col(c).isNotNull()
    return cond


def with_double_target(df: DataFrame, target: str = TARGET) -> DataFrame:
    return df.withColumn(target, F.col(target).cast("double"))


def training_rows(silver: DataFrame, numeric=NUMERIC_INPUTS, categorical=CATEGORICAL_INPUTS) -> DataFrame:
    """Complete fastball rows of all seasons with the target as double."""
    rows = with_double_target(fastball_cohort(silver)).where(complete_condition(numeric, categorical))
    return rows.select(*TRAINING_COLUMNS)


def target_stats(silver: DataFrame) -> DataFrame:
    """Per season: rows, mean and sample deviation of the target over complete numeric rows."""
    rows = with_double_target(fastball_cohort(silver)).where(complete_condition(NUMERIC_INPUTS, []))
    return rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(TARGET).alias("mean_rv"), F.stddev_samp(TARGET).alias("std_rv")
    )
