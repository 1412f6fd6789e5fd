"""Bring logged run values up to date with the latest game feeds.

A scored pitch keeps the label it had when it was scored, though its game may be
corrected later.  The log is stored by day of scoring, so that a refresh rewrites
only the days on which a label changed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.cohort import KEY, TARGET
from pitchlake.operators.monitoring import ACTUAL, day_start
from pitchlake.session import write_and_reread
from pitchlake.streaming.monitor import MonitorTables, from_micros, recompute_days

#: Day of scoring as text, by which the stored log is partitioned; "none" for rows without a time.
DAY = "scored_day"


def write_log(log: DataFrame, path: str) -> None:
    """Store a log, or replace the days that ``log`` holds in a stored one."""
    day = F.coalesce(F.date_format(day_start(F.col("scored_at")), "yyyy-MM-dd"), F.lit("none"))
    log.withColumn(DAY, day).hint("rebalance", DAY).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)


def current_labels(silver: DataFrame) -> DataFrame:
    """The label of each pitch whose rows agree on it; rows with a null key part are left out."""
    return silver.na.drop(subset=KEY).groupBy(*KEY).agg(
        F.min(TARGET).cast("double").alias("label"), F.max(TARGET).cast("double").alias("other")).where("label = other").drop("other")


def refresh_labels(stored: DataFrame, silver: DataFrame, path: str, where: MonitorTables) -> list[datetime]:
    """Correct ``actual_run_value`` in the log stored at ``path`` and the metrics of the days it changes.

    ``stored`` reads that log.  Rows whose pitch the feeds lack, or label in two ways,
    keep their value.  Returns the changed days; rows without a scoring time are
    corrected too, but belong to no day.  A second run changes nothing.
    """
    labelled = stored.join(current_labels(silver), KEY, "left")
    changed = F.col("label").isNotNull() & ~F.col("label").eqNullSafe(F.col(ACTUAL))
    # Stored apart, since the days that are read here are overwritten below.
    labelled = write_and_reread(labelled.withColumn("changed", changed), "labelled-log")
    days = [r[0] for r in labelled.where("changed").select(DAY).distinct().collect()]
    if not days:
        return []
    touched = labelled.where(F.col(DAY).isin(days)).withColumn(ACTUAL, F.coalesce("label", ACTUAL))
    write_log(touched.select(*[c for c in stored.columns if c != DAY]), path)
    starts = [from_micros(r[0]) for r in labelled.where(F.col("changed") & F.col("scored_at").isNotNull()).select(
        F.unix_micros(day_start(F.col("scored_at")))).distinct().collect()]
    if starts:
        recompute_days(stored.sparkSession.read.parquet(path), starts, where)
    return sorted(starts)
