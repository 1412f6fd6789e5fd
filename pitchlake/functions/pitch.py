"""Pitch-level derived columns: mirroring, approach angle, outcome texts, labels.

All are plain Spark expressions so they stay inside whole-stage code
generation and serve batch and streaming plans alike.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distance in feet from y = 50 ft (where release velocity is measured) to the
# front edge of home plate: 50 - 17/12, fixed at the value the labelled data
# was produced with.
PLATE_FRONT_DISTANCE_FT = 48.583333

# Rule-based run value of a pitch: the first matching rule wins.  Each rule is
# (tested text column, LIKE patterns, value).  '_' in a pattern is the LIKE
# wildcard for one character, so 'home_run' also matches 'home run'.
RUN_VALUE_TEXT_RULES: list[tuple[str, tuple[str, ...], str]] = [
    ("play_text", ("%home_run%", "%home run%"), "0.140"),
    ("play_text", ("%triple%",), "0.100"),
    ("play_text", ("%double%",), "0.075"),
    ("play_text", ("%single%",), "0.050"),
    ("call_text", ("%hit by pitch%",), "0.045"),
    ("call_text", ("%ball%",), "0.025"),
    ("call_text", ("%foul%",), "-0.005"),
    ("call_text", ("%called strike%",), "-0.025"),
    ("call_text", ("%swinging strike%",), "-0.040"),
]
# Flag rules applied after the text rules: (boolean column, value).
RUN_VALUE_FLAG_RULES: list[tuple[str, str]] = [
    ("is_in_play", "0.015"),
    ("is_strike", "-0.018"),
]
RUN_VALUE_DEFAULT = "0.000"
RUN_VALUE_TYPE = "decimal(3,3)"
WHIFF_PATTERN = "%swinging strike%"


def mirror_for_left_hand(value: Column, hand: Column) -> Column:
    """Negate a horizontal measure for left-handed pitchers ('L' exactly)."""
    return F.when(hand == F.lit("L"), -value).otherwise(value)


def with_hand_normalized(df: DataFrame, hand: str = "p_throws") -> DataFrame:
    """Add ``pfx_x_hnorm`` and ``release_x_hnorm``; ``spin_direction`` is left as is."""
    return df.withColumns(
        {
            "pfx_x_hnorm": mirror_for_left_hand(F.col("pfx_x"), F.col(hand)),
            "release_x_hnorm": mirror_for_left_hand(F.col("release_x"), F.col(hand)),
        }
    )


def approach_angle(vy0: Column, ay: Column, vz0: Column, az: Column,
                   distance: float = PLATE_FRONT_DISTANCE_FT) -> Column:
    """Vertical approach angle (degrees) at the front of the plate.

    Null when an input is null, ``ay`` is 0 or the discriminant is not positive.
    The division stays inside the guard.
    """
    disc = vy0 * vy0 - F.lit(2.0) * ay * F.lit(distance)
    vyf = -F.sqrt(disc)
    t = (vyf - vy0) / ay
    vzf = vz0 + az * t
    ok = vy0.isNotNull() & ay.isNotNull() & vz0.isNotNull() & az.isNotNull() & (ay != 0) & (disc > 0)
    return F.when(ok, F.degrees(-F.atan(vzf / vyf))).cast("double")


def with_approach_angle(df: DataFrame) -> DataFrame:
    return df.withColumn("vaa", approach_angle(F.col("vy0"), F.col("ay"), F.col("vz0"), F.col("az")))


def with_outcome_text(df: DataFrame) -> DataFrame:
    """``call_text`` and ``play_text``: lower-cased first non-null description."""
    return df.withColumns(
        {
            "call_text": F.lower(F.coalesce(F.col("call_description"), F.col("pitch_description"), F.lit(""))),
            "play_text": F.lower(F.coalesce(F.col("play_event_type"), F.col("play_event"), F.lit(""))),
        }
    )


def whiff_flag(call_text: Column) -> Column:
    return F.when(call_text.like(WHIFF_PATTERN), F.lit(1)).otherwise(F.lit(0)).cast("int")


def run_value(text_rules=None, flag_rules=None, default: str = RUN_VALUE_DEFAULT) -> Column:
    """Chained CASE over the rules; a null text or flag never matches."""
    text_rules = RUN_VALUE_TEXT_RULES if text_rules is None else text_rules
    flag_rules = RUN_VALUE_FLAG_RULES if flag_rules is None else flag_rules

    def dec(v: str) -> Column:
        return F.lit(Decimal(v)).cast(RUN_VALUE_TYPE)

    expr = None
    for column, patterns, value in text_rules:
        cond = None
        for pattern in patterns:
            c = F.col(column).like(pattern)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, dec(value)) if expr is None else expr.when(cond, dec(value))
    for column, value in flag_rules:
        cond = F.col(column) == F.lit(True)
        expr = F.when(cond, dec(value)) if expr is None else expr.when(cond, dec(value))
    return expr.otherwise(dec(default)).cast(RUN_VALUE_TYPE)


def with_run_value_labels(df: DataFrame) -> DataFrame:
    """Add ``call_text``, ``play_text``, ``is_whiff`` and ``pitch_rv``."""
    texted = with_outcome_text(df)
    return texted.withColumns({"is_whiff": whiff_flag(F.col("call_text")), "pitch_rv": run_value()})


USABLE_REQUIRED = ["pitch_type", "release_speed", "spin_rate", "pfx_x", "pfx_z", "extension"]
HAND_CODES = ["R", "L"]


def usable_condition() -> Column:
    cond = F.col("p_throws").isin(*HAND_CODES) & F.col("stand").isin(*HAND_CODES)
    for c in USABLE_REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond
