"""Live summary tables kept current from streams.

Both jobs are streaming aggregations whose state lives in the checkpoint, so
a restart resumes the running totals.  The whole result (a few rows per
season and pitch type, or per day and model version) is rewritten on every
trigger through ``foreachBatch``; there is no watermark, so a late row still
updates its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.metrics import both_present, regression_aggs
from pitchlake.operators import monitoring
from pitchlake.operators.reports import mean_run_value


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _run_complete(aggregated: DataFrame, out_path: str, checkpoint: str):
    query = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(_overwrite(out_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"summary stream failed: {query.exception()}")
    return query


def pitch_type_totals(silver_rows: DataFrame) -> DataFrame:
    """Streaming pitch counts and mean run value (4 places) per season and pitch type."""
    return silver_rows.groupBy("season", "pitch_type").agg(
        F.count(F.lit(1)).alias("pitches"),
        mean_run_value(),
    )


def stream_pitch_type_summary(spark: SparkSession, silver_stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    _run_complete(pitch_type_totals(silver_stream), out_path, checkpoint)
    return spark.read.parquet(out_path).orderBy("season", "pitch_type")


def daily_quality(log_rows: DataFrame) -> DataFrame:
    """Streaming regression quality per UTC day and model version."""
    rows = monitoring.daily(log_rows).where(both_present(monitoring.ACTUAL, monitoring.PREDICTED))
    return rows.groupBy("window_start", "model_version").agg(
        *regression_aggs(monitoring.ACTUAL, monitoring.PREDICTED)
    ).select(monitoring.window_of(F.col("window_start")).alias("window"), "model_version",
             "rows", "mse", "rmse", "mae", "r2")


def stream_daily_quality(spark: SparkSession, log_stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    _run_complete(daily_quality(log_stream), out_path, checkpoint)
    return spark.read.parquet(out_path)
