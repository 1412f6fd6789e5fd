"""Batch jobs over a folder of stored tables.

Each ``run_*`` function takes a session and the folder holding the tables
(``game_feeds``, ``schedule_docs``, ``release_pitches``, ``prediction_log``,
``model_versions``, one Parquet file each) and returns the job's result as a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators import calibration, cohort, events, monitoring, registry, reports, similarity, splits, trace
from pitchlake.session import read_table, run_timestamp, whole_documents, write_and_reread
from pitchlake.sources import feeds

PREDICTION_LOG = "prediction_log"


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed file versions as bronze: each path once, its earliest version."""
    return feeds.bronze_from_records(read_table(spark, tables_dir, "game_feeds"), run_timestamp())


def _pitch_events(spark, tables_dir):
    return events.pitch_events(bronze(spark, tables_dir))


def _silver(spark, tables_dir):
    return events.silver_pitches(bronze(spark, tables_dir))


def _release(spark, tables_dir):
    return read_table(spark, tables_dir, "release_pitches")


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, PREDICTION_LOG)


# Feed documents and silver -------------------------------------------------

def run_schedule_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.schedule_games(read_table(spark, tables_dir, "schedule_docs"))


def run_pending_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    scheduled = feeds.schedule_games(read_table(spark, tables_dir, "schedule_docs"))
    return feeds.pending_games(scheduled, read_table(spark, tables_dir, "game_feeds"))


def run_quarantine_bad_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected file versions, in a table of their own apart from bronze."""
    return write_and_reread(feeds.quarantine_reasons(read_table(spark, tables_dir, "game_feeds")), "quarantined-feeds")


def run_latest_feed_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.latest_feed_per_game(read_table(spark, tables_dir, "game_feeds"))


def run_explode_play_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.explode_play_events(bronze(spark, tables_dir))


def run_pitch_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pitch_events(spark, tables_dir)


def run_hand_normalized_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.hand_normalized_movement(_pitch_events(spark, tables_dir))


def run_approach_angle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.approach_angles(_pitch_events(spark, tables_dir))


def run_run_value_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.run_value_labels(_pitch_events(spark, tables_dir))


def run_usable_pitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.usable_pitches(_pitch_events(spark, tables_dir)).select(
        "game_pk", "at_bat_index", "pitch_number", "file_path", "pitch_type", "p_throws", "stand",
        "release_speed", "spin_rate", "pfx_x", "pfx_z", "extension",
    )


def run_silver_pitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir)


def run_pitch_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pitch_type_summary(_silver(spark, tables_dir))


def run_duplicate_pitch_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.duplicate_pitch_keys(_silver(spark, tables_dir))


def run_reconcile_silver_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reconcile_silver_sources(_release(spark, tables_dir), _silver(spark, tables_dir))


# Release export and training frames -----------------------------------------

def run_fastball_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort.fastball_cohort(_release(spark, tables_dir))


def run_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort.training_rows(_release(spark, tables_dir))


def run_season_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.season_coverage(_release(spark, tables_dir))


def run_approx_distinct_pitchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_season_coverage(_release(spark, tables_dir))


def run_target_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort.target_stats(_release(spark, tables_dir))


def run_training_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.training_profile(_release(spark, tables_dir))


def run_season_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame, _ = splits.season_split(cohort.training_rows(_release(spark, tables_dir)))
    return frame.select("game_pk", "at_bat_index", "pitch_number", "season", "split", "strategy")


def holdout_frame(spark: SparkSession, tables_dir: str, season: int = 2024) -> DataFrame:
    rows = cohort.training_rows(_release(spark, tables_dir)).where(F.col("season") == season)
    return splits.holdout_split(rows)


def run_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout_frame(spark, tables_dir).select("game_pk", "at_bat_index", "pitch_number", "season", "split")


EXPLANATION_COLUMNS = ["game_pk", "at_bat_index", "pitch_number", "season"] + cohort.NUMERIC_INPUTS + \
    cohort.CATEGORICAL_INPUTS + [cohort.TARGET]


def run_explanation_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = holdout_frame(spark, tables_dir).where(F.col("split") == "test").select(*EXPLANATION_COLUMNS)
    return splits.sample_rows(test, n=2000, seed=42)


# Prediction log --------------------------------------------------------------

def run_regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitchlake.functions.metrics import both_present, regression_aggs
    log = _log(spark, tables_dir).where(both_present(monitoring.ACTUAL, monitoring.PREDICTED))
    aggs = regression_aggs(monitoring.ACTUAL, monitoring.PREDICTED)
    return log.groupBy("model_version").agg(*aggs).select("model_version", "rows", "rmse", "mae", "r2")


def _version_rows(spark, tables_dir, model_version="4"):
    return _log(spark, tables_dir).where(F.col("model_version") == F.lit(model_version))


def run_calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calibration.calibration_bins(_version_rows(spark, tables_dir))


def run_approx_calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calibration.approx_calibration_bins(_version_rows(spark, tables_dir))


def run_pitcher_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pitcher_leaderboard(_log(spark, tables_dir))


def run_top_pitchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_pitchers(reports.pitcher_leaderboard(_log(spark, tables_dir)))


def run_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.table_profile(_log(spark, tables_dir))


def run_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.column_profile(_log(spark, tables_dir))


def run_approx_column_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.approx_column_quartiles(_log(spark, tables_dir))


def run_model_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.model_quality(_log(spark, tables_dir))


def run_sliced_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.sliced_metrics(_log(spark, tables_dir))


def run_summary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.summary_drift(monitoring.column_profile(_log(spark, tables_dir)))


def run_numeric_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.numeric_drift(_log(spark, tables_dir))


def run_sliced_numeric_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.sliced_numeric_drift(_log(spark, tables_dir))


def run_categorical_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.categorical_drift(_log(spark, tables_dir))


def run_monitor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.monitor_report(monitoring.table_profile(_log(spark, tables_dir)))


def run_resolve_model_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.resolve_model_alias(read_table(spark, tables_dir, "model_versions"))


def run_validate_scoring_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.validate_scoring_inputs(read_table(spark, tables_dir, "model_versions"), _release(spark, tables_dir))


def run_model_version_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.model_version_comparison(_log(spark, tables_dir))


def run_calibration_by_pitch_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calibration.calibration_by_pitch_type(_log(spark, tables_dir))


def run_pitcher_season_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pitcher_season_trend(_log(spark, tables_dir))


def run_trace_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every game from schedule to the champion's predictions, with the pitches that each stage holds."""
    records = read_table(spark, tables_dir, "game_feeds")
    with whole_documents(spark):
        documents = write_and_reread(
            feeds.to_bronze_rows(feeds.current_documents(records), run_timestamp())
            .withColumn("document_game", feeds.game_pk_of(F.col("data"))), "current-documents")
    champion = registry.resolve_model_alias(read_table(spark, tables_dir, "model_versions")).where(F.col("alias") == "champion")
    return trace.trace_games(
        feeds.schedule_entries(read_table(spark, tables_dir, "schedule_docs")), records,
        documents.select(F.col("document_game").alias("game_pk")), events.pitch_events(documents),
        _release(spark, tables_dir), _log(spark, tables_dir), champion)


def run_similar_pitchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.similar_pitchers(_release(spark, tables_dir))
