"""Landed game-feed files and schedule documents.

A landed file record carries ``file_path, file_name, file_size,
file_modification_time`` and the raw ``body`` text.  Records may repeat a path
(a file rewritten later) and bodies may be cut off mid-document.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.ranks import running_totals, same_keys
from pitchlake.session import write_and_reread

BRONZE_COLUMNS = [
    "file_path", "data", "file_name", "file_size",
    "file_modification_time", "file_batch_time", "last_update_time",
]

# Accepted game id shapes: a JSON integer, or a string of decimal digits.
INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
DIGITS = r"^[0-9]+$"

END_OF_BODY = "@end@"


def parse_body(body: Column) -> Column:
    """The body as one variant value; null unless it is one complete JSON value.

    The parser ignores text after a value, so the body is read as the first item
    of a list whose second item must then be the one added here.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END_OF_BODY}"]')))
    complete = F.filter(F.array(listed), lambda v: F.try_variant_get(v, "$[1]", "string") == END_OF_BODY)
    return F.try_variant_get(F.get(complete, F.lit(0)), "$[0]", "variant")


def game_pk_of(doc: Column) -> Column:
    """Top-level ``gamePk`` as bigint when it is an integer or a digit string, else null."""
    raw = F.try_variant_get(doc, "$.gamePk", "variant")
    kind = F.schema_of_variant(raw)
    as_text = F.try_variant_get(raw, "$", "string")
    is_int = kind.isin(*INTEGER_VARIANT_TYPES)
    is_digits = (kind == F.lit("STRING")) & as_text.rlike(DIGITS)
    return F.when(is_int | is_digits, F.try_variant_get(raw, "$", "bigint"))


def _one_per(records: DataFrame, keys: list[str], order) -> DataFrame:
    """The first file version of each key.  Only files whose key repeats are moved to be compared."""
    # Stored, so that Spark knows how few they are when it plans the joins.
    repeated = write_and_reread(
        records.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-files")
    same = same_keys(records, repeated, {k: f"_{k}" for k in keys})
    w = Window.partitionBy(*keys).orderBy(*order)
    versions = records.join(repeated, same, "left_semi").withColumn("_rn", F.row_number().over(w))
    return records.join(repeated, same, "left_anti").unionByName(versions.where(F.col("_rn") == 1).drop("_rn"))


def earliest_version_per_path(records: DataFrame) -> DataFrame:
    """Keep one version of each file path: the earliest landed."""
    return _one_per(records, ["file_path"], [F.col("file_modification_time").asc()])


def latest_version_per_path(records: DataFrame) -> DataFrame:
    """Keep the latest version of each path (ties: the larger file)."""
    return _one_per(records, ["file_path"], [F.col("file_modification_time").desc(), F.col("file_size").desc()])


def to_bronze_rows(records: DataFrame, batch_time: datetime) -> DataFrame:
    """Shape file records as bronze rows: parsed document plus lineage."""
    return records.select(
        "file_path",
        parse_body(F.col("body")).alias("data"),
        "file_name",
        F.col("file_size").cast("bigint").alias("file_size"),
        "file_modification_time",
        F.lit(batch_time).cast("timestamp").alias("file_batch_time"),
        F.current_timestamp().alias("last_update_time"),
    )


def bronze_from_records(records: DataFrame, batch_time: datetime) -> DataFrame:
    """Batch equivalent of the bronze stream: each path once, earliest version."""
    cols = ["file_path", "file_name", "file_size", "file_modification_time", "body"]
    return to_bronze_rows(earliest_version_per_path(records.select(*cols)), batch_time)


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """File versions that cannot feed silver, each with the first failing reason."""
    doc = parse_body(F.col("body"))
    reason = (
        F.when(doc.isNull(), F.lit("unparsable"))
        .when(game_pk_of(doc).isNull(), F.lit("no_game_pk"))
    )
    return (
        records.select("file_path", "file_modification_time", "file_size", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def latest_feed_per_game(records: DataFrame) -> DataFrame:
    """One current document per game: the latest version, ties to the smaller path."""
    valid = records.select(
        game_pk_of(parse_body(F.col("body"))).alias("game_pk"), "file_path", "file_modification_time"
    ).where(F.col("game_pk").isNotNull())
    # Order key: latest time first, then the smaller path.
    order_key = F.struct((-F.unix_micros("file_modification_time")).alias("t"), F.col("file_path").alias("p"))
    chosen = F.min_by(F.struct("file_path", "file_modification_time"), order_key)
    return valid.groupBy("game_pk").agg(
        chosen.alias("c"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("file_path").alias("paths"),
    ).select(
        "game_pk", F.col("c.file_path").alias("file_path"),
        F.col("c.file_modification_time").alias("file_modification_time"), "versions", "paths",
    )


def current_documents(records: DataFrame, besides: DataFrame | None = None) -> DataFrame:
    """The file versions that ``latest_feed_per_game`` chooses, each once, with their bodies.

    Games that ``besides`` lists in ``game_pk`` are left out.
    """
    latest = latest_feed_per_game(records)
    if besides is not None:
        latest = latest.join(besides.select("game_pk").distinct(), "game_pk", "left_anti")
    chosen = write_and_reread(latest.select(
        F.col("file_path").alias("_path"), F.col("file_modification_time").alias("_time")), "current-feeds")
    found = records.join(chosen, same_keys(records, chosen, {"file_path": "_path", "file_modification_time": "_time"}), "left_semi")
    return _one_per(found, ["file_path", "file_modification_time"], [F.col("file_size").desc()])


def schedule_entries(docs: DataFrame) -> DataFrame:
    """Every scheduled game entry with its document-order sort keys."""
    doc = parse_body(F.col("body"))
    dates = docs.select(
        "season", "fetched_at", "fetch_id",
        F.posexplode(F.try_variant_get(doc, "$.dates", "array<variant>")).alias("date_pos", "date_doc"),
    )
    games = dates.select(
        "season", "fetched_at", "fetch_id", "date_pos",
        F.posexplode(F.try_variant_get(F.col("date_doc"), "$.games", "array<variant>")).alias("game_pos", "game"),
    )
    return games.select(
        "season", "fetched_at", "fetch_id", "date_pos", "game_pos",
        F.try_variant_get(F.col("game"), "$.gamePk", "bigint").alias("game_pk"),
    ).where(F.col("game_pk").isNotNull() & (F.col("game_pk") != 0))


def schedule_games(docs: DataFrame, seasons=None, max_games: int = 0) -> DataFrame:
    """Scheduled game ids per season in document order, optionally the first N per season."""
    if seasons is not None:
        docs = docs.where(F.col("season").isin(list(seasons)))
    entries = schedule_entries(docs).select(
        "season", "game_pk", F.struct("fetched_at", "fetch_id", "date_pos", "game_pos").alias("place"), F.lit(1).alias("entry"))
    numbered = running_totals(entries, ["season"], "place", ["entry"]).withColumnRenamed("run_entry", "entry_order")
    if max_games and max_games > 0:
        numbered = numbered.where(F.col("entry_order") <= F.lit(int(max_games)))
    return numbered.select(
        F.col("season").cast("int"), F.col("entry_order").cast("int"), F.col("game_pk").cast("bigint")
    )


LANDED_PATH = r"season=([^/]*)/game_data_([^/]*)\.json$"


def landed_games(records: DataFrame) -> DataFrame:
    """(season, game id) text pairs named by landed file paths."""
    return records.select(
        F.regexp_extract("file_path", LANDED_PATH, 1).alias("season_text"),
        F.regexp_extract("file_path", LANDED_PATH, 2).alias("game_text"),
    ).where(F.col("file_path").rlike(LANDED_PATH)).distinct()


def pending_games(scheduled: DataFrame, records: DataFrame, refresh: bool = False) -> DataFrame:
    """Scheduled (season, game) pairs with no landed file; all of them when refreshing."""
    pairs = scheduled.select("season", "game_pk").distinct()
    if refresh:
        return pairs
    keyed = pairs.withColumns(
        {"season_text": F.col("season").cast("string"), "game_text": F.col("game_pk").cast("string")}
    )
    return keyed.join(landed_games(records), ["season_text", "game_text"], "left_anti").select("season", "game_pk")
