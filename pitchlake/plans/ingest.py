"""Ingest jobs: landed feeds to bronze and silver, the refresh rebuild, the release route.

Every job writes under a fresh folder of the session's work root (see
:mod:`pitchlake.session`) and returns the table it built, read back.
"""

from __future__ import annotations

import json
import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators import cohort, events, reports
from pitchlake.session import (DOCUMENT_FILES, fresh_folder, read_table, run_timestamp, stream_table, table_path,
                               whole_documents, write_and_reread)
from pitchlake.sources import feeds, release, tables
from pitchlake.streaming import feeds as feed_streams
from pitchlake.streaming import summaries

log = logging.getLogger(__name__)

SILVER_COMMENT = "One typed row per usable pitch from landed game feeds, with derived features and run-value labels."


@dataclass
class FeedTables:
    """Locations of one feed ingest: bronze, silver and their separate checkpoints."""

    root: str

    @property
    def bronze(self) -> str:
        return os.path.join(self.root, "bronze_game_feeds")

    @property
    def silver(self) -> str:
        return os.path.join(self.root, "silver_pitches")

    @property
    def bronze_checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoints", "bronze")

    @property
    def silver_checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoints", "silver")


def game_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored landed-file records as a stream source."""
    return stream_table(spark, tables_dir, "game_feeds", feed_streams.FILE_RECORD_SCHEMA)


def ingest(spark: SparkSession, records_stream: DataFrame, where: FeedTables):
    return feed_streams.ingest_feed_files(records_stream, where.bronze, where.bronze_checkpoint, run_timestamp())


def run_ingest_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    where = FeedTables(fresh_folder(spark, "feeds"))
    ingest(spark, game_feed_records(spark, tables_dir), where)
    return feed_streams.read_bronze(spark, where.bronze)


def run_silver_from_bronze_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    where = FeedTables(fresh_folder(spark, "feeds"))
    ingest(spark, game_feed_records(spark, tables_dir), where)
    feed_streams.silver_from_bronze_stream(spark, where.bronze, where.silver, where.silver_checkpoint)
    return spark.read.parquet(where.silver)


def feeds_to_silver(spark: SparkSession, schedule_docs: DataFrame, landed_records: DataFrame,
                    records_stream: DataFrame, where: FeedTables, seasons=(2024, 2025), max_games: int = 0,
                    refresh: bool = False, table_name: str | None = None) -> DataFrame:
    """The whole feed job: schedule, pending games, bronze, silver, publication and summary.

    Pending games are reported, not fetched.  Returns the silver table after the run.
    """
    scheduled = feeds.schedule_games(schedule_docs, seasons, max_games)
    pending = feeds.pending_games(scheduled, landed_records, refresh)
    pending_by_season = {r["season"]: r["n"] for r in pending.groupBy("season").agg(F.count(F.lit(1)).alias("n")).collect()}
    bronze_query = ingest(spark, records_stream, where)
    silver_query = feed_streams.silver_from_bronze_stream(spark, where.bronze, where.silver, where.silver_checkpoint)
    if table_name:
        tables.publish_table(spark, table_name, where.silver, SILVER_COMMENT,
                             {tables.CHANGE_TRACKING_PROPERTY: "true"})
    silver = spark.read.parquet(where.silver)
    summary = reports.pitch_type_summary(silver).collect()
    report = {
        "bronze_table": where.bronze,
        "silver_table": table_name or where.silver,
        "files_seen": feed_streams.files_seen(bronze_query),
        "bronze_rows_read_by_silver": feed_streams.files_seen(silver_query),
        "silver_rows": silver.count(),
        "pending_games": pending_by_season,
        "pitch_type_summary": [r.asDict() for r in summary],
    }
    log.info("feeds_to_silver %s", json.dumps(report, default=str))
    return silver


def run_feeds_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    where = FeedTables(fresh_folder(spark, "feeds"))
    return feeds_to_silver(
        spark, read_table(spark, tables_dir, "schedule_docs"), read_table(spark, tables_dir, "game_feeds"),
        game_feed_records(spark, tables_dir), where, table_name="pitchlake.silver_pitches",
    )


def refresh_silver(spark: SparkSession, records: DataFrame, where: FeedTables) -> DataFrame:
    """Rebuild silver into new tables from the latest version of every landed path.

    The new bronze holds one row per path (its latest version); silver is
    then derived by the same stream job with its own new checkpoint.  Tables
    built before are left as they are.
    """
    cols = ["file_path", "file_name", "file_size", "file_modification_time", "body"]
    latest = feeds.latest_version_per_path(records.select(*cols))
    latest_bronze = feeds.to_bronze_rows(latest, run_timestamp())
    with whole_documents(spark):
        tables.replace_table(latest_bronze, where.bronze, overwrite=False, options=DOCUMENT_FILES)
    feed_streams.silver_from_bronze_stream(spark, where.bronze, where.silver, where.silver_checkpoint)
    return spark.read.parquet(where.silver)


def run_refresh_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_silver(spark, read_table(spark, tables_dir, "game_feeds"), FeedTables(fresh_folder(spark, "refresh")))


def run_stream_pitch_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    where = FeedTables(fresh_folder(spark, "feeds"))
    ingest(spark, game_feed_records(spark, tables_dir), where)
    feed_streams.silver_from_bronze_stream(spark, where.bronze, where.silver, where.silver_checkpoint)
    silver_stream = spark.readStream.schema(spark.read.parquet(where.silver).schema).parquet(where.silver)
    return summaries.stream_pitch_type_summary(
        spark, silver_stream, os.path.join(where.root, "pitch_type_summary"),
        os.path.join(where.root, "_checkpoints", "pitch_type_summary"),
    )


# Release export ---------------------------------------------------------------

def release_csv_to_silver(export: DataFrame, silver_path: str, overwrite: bool = True) -> DataFrame:
    """Load the export as silver unchanged (after the schema check), then report coverage and a preview."""
    release.require_release_schema(export)
    tables.replace_table(export, silver_path, overwrite=overwrite)
    spark = export.sparkSession
    silver = spark.read.parquet(silver_path)
    report = {
        "silver_table": silver_path,
        "rows_written": silver.count(),
        "season_coverage": [r.asDict() for r in reports.season_coverage(silver).collect()],
        "preview": [r.asDict() for r in silver.limit(5).collect()],
    }
    log.info("release_csv_to_silver %s", json.dumps(report, default=str))
    return silver


def run_release_csv_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = spark.read.parquet(table_path(tables_dir, "release_pitches"))
    return release_csv_to_silver(export, os.path.join(fresh_folder(spark, "release"), "silver_pitches"))


def run_release_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release.release_schema_check(read_table(spark, tables_dir, "release_pitches"))


def extend_release_silver(export: DataFrame, records: DataFrame, silver_path: str) -> DataFrame:
    """One silver table of the whole export plus the fastballs of games that only the feeds have.

    A game comes from one side: the export's rows stay as they are, and feeds of
    games it holds are not even parsed for pitches.  Reports the seasons covered.
    """
    release.require_release_schema(export)
    documents = feeds.current_documents(records, besides=export)
    added = cohort.fastball_cohort(events.silver_pitches(feeds.to_bronze_rows(documents, run_timestamp())))
    same_types = added.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in export.schema.fields])
    tables.replace_table(export.unionByName(same_types), silver_path)
    silver = export.sparkSession.read.parquet(silver_path)
    coverage = [r.asDict() for r in reports.season_coverage(silver).collect()]
    log.info("extend_release_silver %s", json.dumps({"silver_table": silver_path, "season_coverage": coverage}, default=str))
    return silver


def run_extend_release_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extend_release_silver(
        read_table(spark, tables_dir, "release_pitches"), read_table(spark, tables_dir, "game_feeds"),
        os.path.join(fresh_folder(spark, "extended-release"), "silver_pitches"))


def publish_release(records: DataFrame, path: str) -> DataFrame:
    """Publish the fastballs of every game's current feed as text files, and prove that they read back unchanged."""
    silver = events.silver_pitches(feeds.to_bronze_rows(feeds.current_documents(records), run_timestamp()))
    pitches = write_and_reread(cohort.fastball_cohort(silver).select(
        *[F.col(name).cast(kind).alias(name) for name, kind in release.PUBLISHED_COLUMNS]), "release")
    release.write_published(pitches, path)
    published = release.read_published(records.sparkSession, path)
    release.require_same_rows(pitches, published)
    return published


def run_publish_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_release(read_table(spark, tables_dir, "game_feeds"), os.path.join(fresh_folder(spark, "published"), "pitches"))
