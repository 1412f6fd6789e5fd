"""Repair damaged conversations by the cheapest edits.

A sound conversation is empty, or an optional system message followed by pairs of
a user's and an assistant's message.  Turns may be kept, given another role or
deleted, and empty ones inserted.  A repair is a derivation in a weighted
hypergraph: an item says "these rows lead from this state to that one", and each
edit, or two items side by side, derives a new one.  Items come off an agenda in
the order of cost, then audit (the edits' initials), and no deduction makes an item
lighter, so the first time an item comes off is final (Knuth, "A generalization of
Dijkstra's algorithm", 1977).

Rows of one conversation are cut into segments, which are derived apart and then
joined two by two, so a very long conversation is spread over many tasks.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.ranks import running_totals, same_keys
from pitchlake.session import write_and_reread

#: What the edits cost, and what a truncated turn adds unless it is deleted.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
SPACES = " \t\n\x0b\x0c\r"
#: Rows derived together.
SEGMENT = 256

#: States: nothing yet (0), after a system (1), user (2) or assistant (3) message.
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
STATES, COMPLETE = range(4), (0, 3)
#: Turns as letters: the role's initial, or o for another one; capitals are truncated, digits must go.
WHOLE, CUT, WRONG = "suao", "SUAO", "0123"
INITIALS = str.maketrans(CUT + WRONG, WHOLE * 2)
SOUND_PAIRS = {"su", "ua", "au"}

Items = dict[tuple[int, int], tuple[int, str]]


@lru_cache(1 << 14)
def derive(rows: str) -> Items:
    """The lightest cost and audit by which ``rows`` lead from one state to another."""
    found: Items = {}
    for enter in STATES:
        agenda, final = [(0, "", 0, enter)], set()
        while agenda:
            cost, audit, at, state = heappop(agenda)
            if (at, state) in final:
                continue
            final.add((at, state))
            if at == len(rows):
                found[enter, state] = cost, audit
            else:
                row = rows[at]
                heappush(agenda, (cost + DELETE, audit + "D", at + 1, state))
                if row not in WRONG:
                    whole = cost + TRUNCATED * (row in CUT)
                    if (state, row.lower()) in AFTER:
                        heappush(agenda, (whole + KEEP, audit + "K", at + 1, AFTER[state, row.lower()]))
                    for role in "ua":
                        if (state, role) in AFTER:
                            heappush(agenda, (whole + REROLE, audit + "R", at + 1, AFTER[state, role]))
            for role in "ua":
                if (state, role) in AFTER:
                    heappush(agenda, (cost + INSERT, audit + "I", at, AFTER[state, role]))
    return found


def join(left: Items, right: Items) -> Items:
    """Items over both stretches of rows."""
    found: Items = {}
    for (enter, middle), (cost, audit) in left.items():
        for (start, leave), (more, rest) in right.items():
            if start == middle:
                item = cost + more, audit + rest
                found[enter, leave] = min(found.get((enter, leave), item), item)
    return found


def lightest(parts: list[Items]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of equally cheap ones, that whose audit sorts first."""
    while len(parts) > 1:
        parts = [join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return min(parts[0][0, leave] for leave in COMPLETE if (0, leave) in parts[0])


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns with their ``place`` (from 1) in the conversation, stored.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts become
    one space.  Turns without a number come first; equal numbers are ordered by
    role, then text.  Null ids form a conversation of their own.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")).alias("row"),
        F.lit(1).alias("n"))
    return write_and_reread(running_totals(rows, ["conv_id"], "row", ["n"]).select(
        "conv_id", F.col("run_n").alias("place"), "row.*"), "numbered-turns")


def fault(first: Column) -> Column:
    """The first fault of a turn, or null; ``first``: no turn before has its role and text."""
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    return F.when(end == "", "blank").when(~first, "duplicate").when(~end.isin(*".!?"), "truncated")


def find_repairs(numbered: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation that ``number_turns`` returned.

    ``gaps`` counts missing turn numbers between the first and last, ``illegal``
    neighbours whose roles cannot follow each other, and ``blank``, ``duplicate``
    and ``truncated`` turns by their first fault.  ``audit`` has one letter per
    edit: Keep, Rerole, Delete or Insert.  An empty table gives an empty result.
    """
    first = numbered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("at")).select(
        F.col("conv_id").alias("conv"), "at")
    rows = numbered.join(first, same_keys(numbered, first, {"conv_id": "conv", "place": "at"}), "left").select(
        "conv_id", "place", "turn", F.left("role", F.lit(1)).alias("initial"), fault(F.col("at").isNotNull()).alias("fault"))
    kind = F.when(F.col("initial").isin(*WHOLE[:3]), F.col("initial")).otherwise(WHOLE[3])
    letter = F.when(F.col("fault").isin("blank", "duplicate"), F.translate(kind, WHOLE, WRONG)).when(
        F.col("fault") == "truncated", F.translate(kind, WHOLE, CUT)).otherwise(kind)

    @F.pandas_udf("enter array<int>, leave array<int>, cost array<bigint>, audit array<string>")
    def items(rows: pd.Series) -> pd.DataFrame:
        found = [derive(r) for r in rows]
        return pd.DataFrame({
            "enter": [[k[0] for k in f] for f in found], "leave": [[k[1] for k in f] for f in found],
            "cost": [[v[0] for v in f.values()] for f in found], "audit": [[v[1] for v in f.values()] for f in found]})

    def repaired(batches):
        for batch in batches:
            out = []
            for segments in batch["segments"]:
                parts = [{(a, b): (c, d) for a, b, c, d in zip(s["items"]["enter"], s["items"]["leave"], s["items"]["cost"], s["items"]["audit"])}
                         for s in segments]
                roles = "".join(s["rows"] for s in segments).translate(INITIALS)
                out.append((*lightest(parts), sum(a + b not in SOUND_PAIRS for a, b in zip(roles, roles[1:]))))
            found = pd.DataFrame(out, columns=["cost", "audit", "illegal"])
            yield pd.concat([batch.drop(columns="segments").reset_index(drop=True), found], axis=1)

    def count(name: str) -> Column:
        return F.count_if(F.col("fault") == name).alias(name)

    measured = rows.withColumn("letter", letter).groupBy("conv_id", F.floor((F.col("place") - 1) / SEGMENT).alias("segment")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "letter"))), lambda r: r["letter"]), "").alias("rows"),
        count("blank"), count("duplicate"), count("truncated"))
    turns = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    whole = measured.withColumn("items", items("rows")).groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(F.struct("segment", "rows", "items"))).alias("segments"))
    kind_of_id = numbered.schema["conv_id"].dataType.simpleString()
    found = whole.mapInPandas(repaired, f"conv_id {kind_of_id}, blank long, duplicate long, truncated long, cost long, audit string, illegal long")
    turns = turns.withColumnRenamed("conv_id", "conv")
    return found.join(turns, same_keys(found, turns, {"conv_id": "conv"})).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def apply_repairs(numbered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``at`` (from 0), ``edit``, ``role`` and ``text``.  Inserted turns have an empty text."""
    def edits(batches):
        for batch in batches:
            ids, parts, held = [], [], 0
            for conv, audit in zip(batch["conv_id"], batch["audit"]):
                letters = np.frombuffer(audit.encode(), "S1")
                kept = letters != b"D"
                at = np.arange(kept.sum())
                # An odd number of turns starts with a system message.
                parts.append((at, letters[kept], (at - len(at) % 2) % 2, np.where(letters == b"I", 0, np.cumsum(letters != b"I"))[kept]))
                ids += [conv] * len(at)
                held += len(at)
                if held > 100_000:
                    yield table(ids, parts)
                    ids, parts, held = [], [], 0
            if parts:
                yield table(ids, parts)

    def table(ids, parts):
        at, edit, role, place = map(np.concatenate, zip(*parts))
        return pd.DataFrame({"conv_id": pd.Series(ids, dtype=object), "at": at, "edit": edit.astype("U1"),
                             "new_role": np.array(["user", "assistant"])[role], "place": place})

    kind_of_id = numbered.schema["conv_id"].dataType.simpleString()
    steps = repairs.select("conv_id", "audit").mapInPandas(edits, f"conv_id {kind_of_id}, at long, edit string, new_role string, place long")
    rows = numbered.select(F.col("conv_id").alias("conv"), F.col("place").alias("old"), "role", "text")
    return steps.join(rows, same_keys(steps, rows, {"conv_id": "conv", "place": "old"}), "left").select(
        "conv_id", "at", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def digests(repaired: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation's turns, written as ``role:text`` lines."""
    lines = F.transform(F.sort_array(F.collect_list(F.struct("at", F.concat_ws(":", "role", "text").alias("line")))), lambda r: r["line"])
    return repaired.groupBy("conv_id").agg(F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
