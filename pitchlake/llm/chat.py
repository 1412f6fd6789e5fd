"""Rebuild conversations from their event logs and render them for training.

A chat service logs what happened: a message starts, text streams in, a user
edits, an answer is generated again.  The final messages are folded from that
log, put in order and written with turn marks, together with a mask of the text
that a model should learn to produce.

Events have ``conv_id``, ``seq`` (order within the conversation), ``message_id``,
``event``, ``role`` and ``text``.  Kinds of ``event``:

``start``       opens a message of ``role``
``delta``       adds ``text`` to the message
``edit``        replaces all text so far by ``text``
``regenerate``  drops all text so far; deltas follow
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Role whose text is trained on.
LEARNED = "assistant"


def messages(events: DataFrame) -> DataFrame:
    """One row per message: ``conv_id``, ``place`` (its first ``seq``), ``message_id``, ``role`` and final ``text``.

    Null texts are empty; a message without a role has an empty one.  Events with
    equal ``seq`` apply in the order of their kind and text; repeated events
    apply again.  Null ids form conversations and messages of their own.
    """
    log = events.groupBy("conv_id", "message_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "event", "role", F.coalesce("text", F.lit("")).alias("text")))).alias("log"))
    last = F.coalesce(
        F.array_max(F.transform("log", lambda e, i: F.when(e["event"].isin("edit", "regenerate"), i + 1))), F.lit(1))
    kept = F.slice("log", F.col("last"), F.size("log"))
    return log.withColumn("last", last).select(
        "conv_id", F.col("log")[0]["seq"].alias("place"), "message_id",
        F.coalesce(F.array_max(F.transform("log", lambda e: e["role"])), F.lit("")).alias("role"),
        F.array_join(F.transform(kept, lambda e: F.when(e["event"].isin("edit", "delta"), e["text"]).otherwise("")), "").alias("text"),
    )


def escape(text: Column) -> Column:
    """Lengthen every ``<|`` by a stroke, so that no text can contain a turn mark."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def render(found: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, its rendered text in pieces.

    Joined, the pieces' ``text`` is the training text; ``learned`` marks the
    pieces under the loss mask.  Each turn is a mark with the role, the escaped
    text and an end mark.  Line ends in roles are written as ``<|n|>``.
    """
    turns = found.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "message_id", "role", "text"))).alias("turns"))

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def turn(t: Column) -> Column:
        role = F.replace(escape(t["role"]), F.lit("\n"), F.lit("<|n|>"))
        return F.array(
            piece(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
            piece(escape(t["text"]), t["role"] == LEARNED),
            piece(F.lit(END + "\n"), F.lit(False)),
        )

    return turns.select("conv_id", F.flatten(F.transform("turns", turn)).alias("segments"))


def full_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask in order, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def read_back(rendered: Column) -> Column:
    """The turns (``role``, ``text``) of a rendered text."""
    turns = F.filter(F.split(rendered, r"<\|im_start\|>", -1), lambda t, i: i > 0)

    def turn(t: Column) -> Column:
        role = F.substring_index(t, "\n", 1)
        text = F.substr(t, F.length(role) + 2, F.length(t) - F.length(role) - 2 - len(END))
        return F.struct(unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def digests(rendered: DataFrame) -> DataFrame:
    """Sizes and checksums of rendered conversations, taken from the rendered text itself."""
    texts = rendered.select("conv_id", full_text().alias("formatted"), learned_text().alias("learned"))
    parsed = texts.select("conv_id", "learned", F.length("formatted").alias("size"), read_back(F.col("formatted")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("size").cast("long").alias("formatted_chars"))
