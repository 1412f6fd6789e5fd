"""Drift of scored pitches from the training data, from small stored summaries.

Each day, model version and column has one current summary: a KLL quantile
sketch of the values logged that day.  Arriving log rows are summarised and
merged into the summaries of their days, so no day of the log is read again.
Every micro-batch writes the summaries that it changed to a folder of its own,
``batch=<number>``; the newest batch holds a summary's current state.  A batch
that is repeated after a failure merges with the batches before it only and
replaces what it wrote, so no row counts twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake import store
from pitchlake.operators.cohort import TARGET, present, training_rows
from pitchlake.operators.monitoring import ACTUAL, NUMERIC_MONITORED, PREDICTED
from pitchlake.operators.ranks import same_keys

COMPARED = [c for c in NUMERIC_MONITORED if c != PREDICTED]
SUMMARY_KEY = ["day", "model_version", "column_name"]
SUMMARY_SCHEMA = "day date, model_version string, column_name string, summary binary"
# Sketches of this size miss a value's rank by about 0.13% of the rows, and hold up to 4,000 values exactly.
SKETCH_SIZE = 4000
# Distributions are compared at this many equally likely values each, which adds at most 1/400 to the error.
STEPS = 400


def summarise(rows: DataFrame, group: list[str], columns: dict[str, str]) -> DataFrame:
    """One sketch per group and column; ``columns`` maps a summary's name to the column it covers."""
    sketches = [F.kll_sketch_agg_double(F.when(present(c), F.col(c)), F.lit(SKETCH_SIZE)).alias(name) for name, c in columns.items()]
    named = [F.struct(F.lit(name).alias("column_name"), F.col(name).alias("summary")) for name in columns]
    return rows.groupBy(*group).agg(*sketches).select(*group, F.inline(F.array(*named)))


def summarise_log(log: DataFrame) -> DataFrame:
    """Summaries of log rows by UTC day of scoring; rows without a scoring time are left out."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("scored_at") / F.lit(86_400_000_000)).cast("int"))
    values = log.where(F.col("scored_at").isNotNull()).select(
        day.alias("day"), "model_version", *[F.col(c).cast("double").alias(c) for c in COMPARED])
    return summarise(values, ["day", "model_version"], {c: c for c in COMPARED})


def summarise_training(silver: DataFrame, season: int = 2024) -> DataFrame:
    """One summary per column over the season's training rows; the label stands for the logged actual value."""
    rows = training_rows(silver).where(F.col("season") == season)
    return summarise(rows, [], {c: TARGET if c == ACTUAL else c for c in COMPARED})


def current_summaries(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame:
    """The stored summary of each day, model version and column, optionally as it was before a batch."""
    if not store.has_rows(path):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    written = spark.read.schema(f"{SUMMARY_SCHEMA}, batch bigint").parquet(path)
    if before_batch is not None:
        written = written.where(F.col("batch") < before_batch)
    return written.groupBy(*SUMMARY_KEY).agg(F.max_by("summary", "batch").alias("summary"))


def add_arrivals(spark: SparkSession, log_stream: DataFrame, path: str, checkpoint: str) -> None:
    """Merge every log row that arrived since the last call into the summaries at ``path``, then stop."""

    def merge(batch: DataFrame, number: int) -> None:
        arrived = summarise_log(batch)
        stored = current_summaries(spark, path, number).select(
            *[F.col(c).alias(f"_{c}") for c in SUMMARY_KEY], F.col("summary").alias("_summary"))
        both = F.kll_sketch_merge_double("summary", "_summary")
        merged = arrived.join(stored, same_keys(arrived, stored, {c: f"_{c}" for c in SUMMARY_KEY}), "left").select(
            *SUMMARY_KEY, F.coalesce(both, "summary").alias("summary"))
        merged.write.mode("overwrite").parquet(os.path.join(path, f"batch={number}"))

    query = (log_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _even_values(summary: str) -> Column:
    """The values at ranks 1/STEPS, 2/STEPS ... 1."""
    return F.kll_sketch_get_quantile_double(summary, F.array(*[F.lit(i / STEPS) for i in range(1, STEPS + 1)]))


def _largest_gap(left: str, right: str) -> Column:
    """Kolmogorov-Smirnov distance of two lists of ``STEPS`` equally likely values.

    Walks through both lists in order of value and notes how far one is ahead
    whenever a value is complete.
    """
    def marked(values: str, step: int) -> Column:
        return F.transform(F.col(values), lambda v: F.struct(v.alias("value"), F.lit(step).alias("step")))

    start = F.struct(F.lit(None).cast("double").alias("value"), F.lit(0).alias("ahead"), F.lit(0).alias("widest"))

    def walk(state: Column, point: Column) -> Column:
        complete = state["value"] != point["value"]
        return F.struct(point["value"].alias("value"), (state["ahead"] + point["step"]).alias("ahead"),
                        F.when(complete, F.greatest(state["widest"], F.abs(state["ahead"]))).otherwise(state["widest"]).alias("widest"))

    points = F.array_sort(F.concat(marked(left, 1), marked(right, -1)))
    return F.aggregate(points, start, walk, lambda end: end["widest"] / F.lit(float(STEPS)))


def training_drift(summaries: DataFrame, baseline: DataFrame, days: int = 30) -> DataFrame:
    """Per day with log rows, version and column: rows, median and distance from the baseline over the last ``days``.

    Values of the ``days`` calendar days that end with the day count.  Only
    summaries are read: a day's is merged into each of the ``days`` windows it
    belongs to.  A column without values in the window, or without baseline
    values, gives no row.
    """
    last = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    # Dealt by version and column, so that the merging needs no further shuffle of sketches.
    windows = summaries.repartition("model_version", "column_name").select(
        last.alias("last_day"), *SUMMARY_KEY, "summary")
    merged = windows.groupBy("last_day", "model_version", "column_name").agg(
        F.kll_merge_agg_double("summary", F.lit(SKETCH_SIZE)).alias("summary"),
        F.max(F.col("day") == F.col("last_day")).alias("has_rows"),
    ).where("has_rows").withColumn("n", F.kll_sketch_get_n_double("summary")).where("n > 0")
    known = baseline.where(F.kll_sketch_get_n_double("summary") > 0).select("column_name", _even_values("summary").alias("expected"))
    return merged.withColumn("seen", _even_values("summary")).join(known, "column_name").select(
        F.col("last_day").alias("day"), "model_version", "column_name", "n",
        F.kll_sketch_get_quantile_double("summary", F.lit(0.5)).alias("median"),
        _largest_gap("seen", "expected").alias("ks_distance"))
