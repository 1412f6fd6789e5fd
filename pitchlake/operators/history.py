"""Prediction history: one current prediction per pitch and model version.

The history is a Parquet table partitioned by a hash bucket of ``game_pk``.
A batch rewrites only the buckets its keys fall in (dynamic partition
overwrite), so the table is updated in place by key and never rewritten
whole.  Within a key the row with the latest ``scored_at`` wins, then the
largest prediction (nulls last); applying a batch twice changes nothing and
batch order does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake import store
from pitchlake.session import ensure_rdd_checkpoint_dir

HISTORY_KEY = ["game_pk", "at_bat_index", "pitch_number", "model_version"]
BUCKET = "key_bucket"


def key_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("game_pk")), F.lit(int(buckets))).cast("int")


def current_rows(rows: DataFrame) -> DataFrame:
    """Keep one row per key: latest ``scored_at``, then largest prediction."""
    w = Window.partitionBy(*HISTORY_KEY).orderBy(
        F.col("scored_at").desc_nulls_last(), F.col("predicted_run_value").desc_nulls_last()
    )
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert_batch(spark: SparkSession, batch: DataFrame, history_path: str, buckets: int = 64) -> None:
    """Merge one scoring batch into the history table at ``history_path``."""
    ensure_rdd_checkpoint_dir(spark)
    columns = batch.columns
    incoming = batch.withColumn(BUCKET, key_bucket(buckets))
    if store.has_rows(history_path):
        touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
        stored = spark.read.parquet(history_path).where(F.col(BUCKET).isin(touched))
        merged = current_rows(stored.select(*columns, BUCKET).unionByName(incoming))
        # Materialise before overwriting the partitions it was read from.
        merged = merged.checkpoint(eager=True)
    else:
        merged = current_rows(incoming)
    (
        merged.repartition(BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(history_path)
    )


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.parquet(history_path).drop(BUCKET)
