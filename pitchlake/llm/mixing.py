"""Mix sources of documents to target weights, measured in words.

Each source gets a budget of words.  Whole passes over a source cover as much of
its budget as they can; the rest is a choice of documents whose sizes add up to
it.  Sources are counted by exact document size first, so this choice is made on
counts: from the longest down, every size gives the same share of its documents,
and a bounded knapsack then swaps a few short documents to close the small gap
that is left.  Which documents of a size are taken depends on a seed and their
ids only.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.text import words
from pitchlake.session import write_and_reread

MAX_REPEATS = 3


def budgets(sizes: Mapping[str, int], weights: Mapping[str, float], most: int = MAX_REPEATS) -> dict[str, float]:
    """Words per source: the sum of all sizes shared by weight, at most ``most`` times a source's own size.

    What a source cannot take is shared among the others by their weights.
    """
    rest, open_sources, targets = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if rest * weights[s] > most * sizes[s] * total}
        if not full:
            targets |= {s: rest * weights[s] / total for s in open_sources}
            break
        targets |= {s: float(most * sizes[s]) for s in full}
        rest -= sum(most * sizes[s] for s in full)
        open_sources -= full
    return targets


def fit_budget(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their lengths add up to ``budget``, or nearly.

    ``lengths`` are positive and ascending.  Short and long documents are taken in
    equal shares.  Memory depends on the longest document only.
    """
    total = sum(n * c for n, c in zip(lengths, counts))
    if budget >= total:
        return list(counts)
    # What one size cannot give in whole documents is shared by all shorter ones.
    taken, due, gap, below = [0] * len(lengths), 0.5, budget, total
    for i in reversed(range(len(lengths))):
        due += gap / below * counts[i]
        below -= counts[i] * lengths[i]
        least = max(0, -((below - gap) // lengths[i]))
        taken[i] = min(max(int(due), least), counts[i], gap // lengths[i])
        due = min(max(due - taken[i], 0.0), 1.0)
        gap -= taken[i] * lengths[i]
        if not below:
            break
    # Bits of ``sums`` are the reachable sums, from ``reach`` words less than now up to the budget and as far beyond it;
    # ``steps`` keeps which of them each bundle of documents added.  Single documents of all sizes are tried first.
    reach = 4 * lengths[-1]
    goal = reach + gap
    sums, window, steps, bundle = 1 << reach, (1 << goal + reach + 1) - 1, [], 1
    while bundle <= max(counts) and not sums >> goal & 1:
        for i, n in enumerate(lengths):
            for free, sign in ((counts[i] - taken[i], 1), (taken[i], -1)):
                size = min(bundle, free - bundle + 1)
                if size <= 0 or sums >> goal & 1:
                    continue
                moved = size * n * sign
                added = (sums << moved if sign > 0 else sums >> -moved) & window & ~sums
                if added:
                    steps.append((i, size * sign, added))
                    sums |= added
        bundle *= 2
    at = (sums & (1 << goal + 1) - 1).bit_length() - 1
    for i, n, added in reversed(steps):
        if added >> at & 1:
            taken[i] += n
            at -= n * lengths[i]
    return taken


def _plan(pdf: pd.DataFrame) -> pd.DataFrame:
    """Passes and single documents for the sizes of one source."""
    pdf = pdf.sort_values("size", ignore_index=True)
    target, own = float(pdf["target"].iloc[0]), int((pdf["size"] * pdf["n"]).sum())
    passes = min(int(target // own), MAX_REPEATS) if own else 0
    rest = 0 if passes == MAX_REPEATS else round(target - passes * own)
    some = pdf["size"] > 0
    pdf["passes"], pdf["extra"] = passes, 0
    pdf.loc[some, "extra"] = fit_budget(pdf.loc[some, "size"].tolist(), pdf.loc[some, "n"].tolist(), rest)
    return pdf[["source_key", "size", "passes", "extra"]]


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, seed: int = 1, key: str | Column = "doc_id",
        text: str = "text", source: str = "source") -> DataFrame:
    """Every row's ``key`` with ``size`` in words, ``source_size``, ``target`` and ``copies`` (0 to 3).

    ``weights`` gives each source a weight; without it, sources in code point
    order, null last, weigh 1, 2, 3 and so on in turn.  A null text has size 0
    and costs nothing, so it gets as many copies as its source has whole passes.
    Rows that repeat a key are chosen one by one.  Equal input gives equal output
    whatever the partitioning.  An empty table gives an empty result.

    The driver sees one row per source; sizes of a source meet in one task as
    counts per different size.
    """
    key = F.col(key) if isinstance(key, str) else key
    order = F.xxhash64(F.lit(seed), key)
    sized = write_and_reread(docs.select(
        key.alias("key"), F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("source_key"),
        F.size(words(F.col(text))).cast("long").alias("size"), order.alias("order"),
        F.shiftrightunsigned(order, 56).alias("slice"),
    ), "sizes")
    slices = sized.groupBy("source_key", "size", "slice").agg(F.count("*").alias("n"))
    lengths = slices.groupBy("source_key", "size").agg(F.sum("n").alias("n"))
    sources = {r[0]: int(r[1]) for r in lengths.groupBy("source_key").agg(F.sum(F.col("n") * F.col("size"))).collect()}
    names = sorted(sources, key=lambda s: (s == "", s))
    shares = {s: i % 3 + 1 for i, s in enumerate(names)} if weights is None else {s: weights[s[1:] if s else None] for s in names}
    targets = budgets(sources, shares)
    told = sized.sparkSession.createDataFrame(
        [(s, sources[s], targets[s]) for s in names], "source_key string, source_size bigint, target double")
    plan = lengths.join(F.broadcast(told), "source_key").groupBy("source_key").applyInPandas(
        _plan, "source_key string, size bigint, passes bigint, extra bigint")
    # The extra documents of a size come from its first slices; only the last of these is cut.
    earlier = Window.partitionBy("source_key", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    quotas = write_and_reread(
        slices.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(plan, ["source_key", "size"])
        .select("source_key", "size", "slice", "passes", (F.col("extra") - F.col("before")).alias("quota")),
        "quotas",
    )
    place = F.row_number().over(Window.partitionBy("source_key", "size", "slice").orderBy("order", "key"))
    return (
        sized.join(quotas, ["source_key", "size", "slice"])
        .withColumn("copies", F.col("passes") + (place <= F.col("quota")).cast("long"))
        .join(F.broadcast(told), "source_key")
        .select("key", "size", "source_size", "target", "copies")
    )


def mixed_documents(docs: DataFrame, weights: Mapping[str | None, float] | None = None, seed: int = 1) -> DataFrame:
    """The documents of the mix, repeated as often as it takes them, with all their columns."""
    mark = F.xxhash64("doc_id", "text", "source")
    copies = mix(docs, weights, seed, mark).groupBy("key").agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows"))
    # Rows equal in id, text and source share their copies.
    place = F.row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    rows = docs.select(F.struct("*").alias("row"), mark.alias("key")).join(copies.where("_copies > 0"), "key")
    own = F.floor((F.col("_copies") - place + F.col("_rows") - 1) / F.col("_rows"))
    return (
        rows.withColumn("_own", own.cast("int")).where("_own > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("_own"))).alias("_copy")).select("row.*")
    )
