"""Bronze documents to play events, pitch events and the silver pitch table.

Documents are unnested in three steps so each level's fields are read once:
game fields and the plays array from the document, play fields and the
events array from each play, then event fields from each event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions import pitch as P

# Extracted pitch-event fields: (column, level, JSON path, type).  Level 'game'
# reads the whole document, 'play' an element of liveData.plays.allPlays and
# 'event' an element of that play's playEvents.
PITCH_EVENT_FIELDS: list[tuple[str, str, str, str]] = [
    ("game_pk", "game", "$.gamePk", "int"),
    ("season", "game", "$.gameData.game.season", "int"),
    ("game_date", "game", "$.gameData.datetime.officialDate", "date"),
    ("away_team_id", "game", "$.gameData.teams.away.id", "int"),
    ("away_team_name", "game", "$.gameData.teams.away.name", "string"),
    ("home_team_id", "game", "$.gameData.teams.home.id", "int"),
    ("home_team_name", "game", "$.gameData.teams.home.name", "string"),
    ("at_bat_index", "play", "$.about.atBatIndex", "int"),
    ("inning", "play", "$.about.inning", "int"),
    ("play_event", "play", "$.result.event", "string"),
    ("play_event_type", "play", "$.result.eventType", "string"),
    ("pitcher_id", "play", "$.matchup.pitcher.id", "int"),
    ("pitcher_name", "play", "$.matchup.pitcher.fullName", "string"),
    ("p_throws", "play", "$.matchup.pitchHand.code", "string"),
    ("batter_id", "play", "$.matchup.batter.id", "int"),
    ("batter_name", "play", "$.matchup.batter.fullName", "string"),
    ("stand", "play", "$.matchup.batSide.code", "string"),
    ("pitch_index", "event", "$.index", "int"),
    ("pitch_number", "event", "$.pitchNumber", "int"),
    ("is_pitch", "event", "$.isPitch", "boolean"),
    ("call_code", "event", "$.details.call.code", "string"),
    ("call_description", "event", "$.details.call.description", "string"),
    ("pitch_description", "event", "$.details.description", "string"),
    ("pitch_code", "event", "$.details.code", "string"),
    ("pitch_type", "event", "$.details.type.code", "string"),
    ("pitch_type_description", "event", "$.details.type.description", "string"),
    ("is_in_play", "event", "$.details.isInPlay", "boolean"),
    ("is_strike", "event", "$.details.isStrike", "boolean"),
    ("is_ball", "event", "$.details.isBall", "boolean"),
    ("balls_count", "event", "$.count.balls", "int"),
    ("strikes_count", "event", "$.count.strikes", "int"),
    ("pre_balls_count", "event", "$.preCount.balls", "int"),
    ("pre_strikes_count", "event", "$.preCount.strikes", "int"),
    ("release_speed", "event", "$.pitchData.startSpeed", "double"),
    ("end_speed", "event", "$.pitchData.endSpeed", "double"),
    ("extension", "event", "$.pitchData.extension", "double"),
    ("pfx_x", "event", "$.pitchData.coordinates.pfxX", "double"),
    ("pfx_z", "event", "$.pitchData.coordinates.pfxZ", "double"),
    ("plate_x", "event", "$.pitchData.coordinates.pX", "double"),
    ("plate_z", "event", "$.pitchData.coordinates.pZ", "double"),
    ("vx0", "event", "$.pitchData.coordinates.vX0", "double"),
    ("vy0", "event", "$.pitchData.coordinates.vY0", "double"),
    ("vz0", "event", "$.pitchData.coordinates.vZ0", "double"),
    ("ax", "event", "$.pitchData.coordinates.aX", "double"),
    ("ay", "event", "$.pitchData.coordinates.aY", "double"),
    ("az", "event", "$.pitchData.coordinates.aZ", "double"),
    ("release_x", "event", "$.pitchData.coordinates.x0", "double"),
    ("release_z", "event", "$.pitchData.coordinates.z0", "double"),
    ("spin_rate", "event", "$.pitchData.breaks.spinRate", "double"),
    ("spin_direction", "event", "$.pitchData.breaks.spinDirection", "double"),
    ("induced_vertical_break", "event", "$.pitchData.breaks.breakVerticalInduced", "double"),
    ("horizontal_break", "event", "$.pitchData.breaks.breakHorizontal", "double"),
]

PITCH_EVENT_COLUMNS = [f[0] for f in PITCH_EVENT_FIELDS] + ["file_path", "file_batch_time"]

SILVER_COLUMNS = [
    "game_pk", "at_bat_index", "pitch_number", "season", "game_date", "pitcher_id", "pitcher_name",
    "pitch_type", "p_throws", "stand", "release_speed", "spin_rate", "spin_direction", "pfx_x", "pfx_z",
    "pfx_x_hnorm", "release_x", "release_x_hnorm", "release_z", "extension", "plate_x", "plate_z",
    "vx0", "vy0", "vz0", "ax", "ay", "az", "vaa", "pitch_rv", "is_whiff", "call_code",
    "call_description", "pitch_description", "play_event", "play_event_type",
    "pre_balls_count", "pre_strikes_count", "file_path", "file_batch_time",
]


def _fields(source: str, level: str, names=None):
    return [
        F.try_variant_get(F.col(source), path, typ).alias(name)
        for name, lvl, path, typ in PITCH_EVENT_FIELDS
        if lvl == level and (names is None or name in names)
    ]


def _plays(bronze: DataFrame, game_names=None) -> DataFrame:
    # A null document has no plays, so it needs no filter, for which it would be parsed again.
    return bronze.select(
        *_fields("data", "game", game_names),
        "file_path", "file_batch_time",
        F.explode(F.try_variant_get(F.col("data"), "$.liveData.plays.allPlays", "array<variant>")).alias("play"),
    )


def _events(plays: DataFrame, play_names=None) -> DataFrame:
    keep = [c for c in plays.columns if c != "play"]
    return plays.select(
        *keep,
        *_fields("play", "play", play_names),
        F.explode(F.try_variant_get(F.col("play"), "$.playEvents", "array<variant>")).alias("event"),
    )


def explode_play_events(bronze: DataFrame) -> DataFrame:
    """One row per play event, pitch or not, with its game and at-bat."""
    events = _events(_plays(bronze, ["game_pk"]), ["at_bat_index"])
    return events.select(
        "game_pk", "at_bat_index",
        F.try_variant_get(F.col("event"), "$.index", "int").alias("event_index"),
        F.try_variant_get(F.col("event"), "$.isPitch", "boolean").alias("is_pitch"),
        F.try_variant_get(F.col("event"), "$.type", "string").alias("event_type"),
        "file_path",
    )


def pitch_events(bronze: DataFrame) -> DataFrame:
    """The 52 typed game, play and event fields of every pitch event."""
    events = _events(_plays(bronze))
    pitches = events.where(F.try_variant_get(F.col("event"), "$.isPitch", "boolean") == F.lit(True))
    cols = [c for c in events.columns if c != "event"]
    flat = pitches.select(*cols, *_fields("event", "event"))
    return flat.select(*PITCH_EVENT_COLUMNS)


def hand_normalized_movement(events: DataFrame) -> DataFrame:
    out = P.with_hand_normalized(events)
    return out.select("game_pk", "at_bat_index", "pitch_number", "file_path", "p_throws",
                      "pfx_x", "pfx_x_hnorm", "release_x", "release_x_hnorm")


def approach_angles(events: DataFrame) -> DataFrame:
    return P.with_approach_angle(events).select(
        "game_pk", "at_bat_index", "pitch_number", "file_path", "vy0", "ay", "vz0", "az", "vaa"
    )


def run_value_labels(events: DataFrame) -> DataFrame:
    return P.with_run_value_labels(events).select(
        "game_pk", "at_bat_index", "pitch_number", "file_path", "call_text", "play_text", "is_whiff", "pitch_rv"
    )


def usable_pitches(events: DataFrame) -> DataFrame:
    return events.where(P.usable_condition())


def silver_from_events(events: DataFrame) -> DataFrame:
    """Derive features and labels over usable pitch events; project the 40 silver columns."""
    derived = P.with_run_value_labels(P.with_approach_angle(P.with_hand_normalized(usable_pitches(events))))
    return derived.select(*SILVER_COLUMNS)


def silver_pitches(bronze: DataFrame) -> DataFrame:
    """Bronze documents to silver pitch rows; every pitch type kept, nothing deduplicated."""
    return silver_from_events(pitch_events(bronze))


def duplicate_pitch_keys(silver: DataFrame) -> DataFrame:
    """Pitch keys carried by more than one silver row (null key parts group together)."""
    keys = ["game_pk", "at_bat_index", "pitch_number"]
    return (
        silver.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("file_path").alias("paths"))
        .where(F.col("rows") > 1)
    )
