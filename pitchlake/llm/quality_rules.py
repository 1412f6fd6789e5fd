"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was measured
and one bit per failed rule; policies are named sets of rules applied to the
bits afterwards, so a new policy, or the effect of leaving a rule out, needs
neither the texts nor a second evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.text import joined, words

#: Words in the windows whose repetition is measured; the ledger builds their hashes by doubling.
WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutters", "n_capitals")


@dataclass(frozen=True)
class Rule:
    """``fails`` holds for documents that break the rule; ``bit`` never changes once ledgers are stored."""

    bit: int
    name: str
    fails: Column


def rules() -> tuple[Rule, ...]:
    n = F.col("n_words")
    return (
        Rule(0, "too_few_words", n < 20),
        Rule(1, "repeated_passages", 100 * F.col("n_repeat_words") > 30 * n),
        Rule(2, "symbols", 100 * F.col("n_symbols") > 20 * n),
        Rule(3, "repeated_lines", 100 * F.col("n_dup_lines") > 50 * F.col("n_lines")),
        Rule(4, "stuttering", 100 * F.col("n_stutters") > 30 * n),
        Rule(5, "shouting", 100 * F.col("n_capitals") > 40 * F.col("word_chars")),
        Rule(6, "long_words", F.col("word_chars") > 40 * n),
    )


#: Policy versions: the rules that reject a document.  Add versions, never change one.
POLICIES = {
    "v1": ("too_few_words", "repeated_passages"),
    "v2": ("too_few_words", "repeated_passages", "symbols", "repeated_lines", "stuttering", "shouting", "long_words"),
}
CURRENT = "v2"


def mask(policy: str) -> int:
    """The failure bits that a policy looks at."""
    return sum(1 << r.bit for r in rules() if r.name in POLICIES[policy])


def _covered(windows: Column) -> Column:
    """Words inside windows that occur at least twice, given (hash, start) pairs sorted by hash."""
    twice = F.filter(windows, lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"]) | (w["hash"] == F.get(windows, i + 1)["hash"]))
    starts = F.sort_array(F.transform(twice, lambda w: w["start"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda seen, s: F.struct(
            (seen["words"] + s + WINDOW - F.greatest(seen["end"], s)).alias("words"), (s + WINDOW).alias("end")
        ),
        lambda seen: seen["words"],
    )


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` (packed in ``row``), their measurements, and ``failed``: one bit per broken rule.

    Counts are of code points and words over the whole text; a null or empty
    text measures 0 everywhere and breaks the word minimum.  Repeated rows each
    get a ledger row.  Columns of ``docs`` may have any names, since they stay
    inside ``row``.  No row moves between tasks.
    """
    body = F.coalesce(F.col("row")[text], F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.struct("*").alias("row")).select(
        "row",
        words(body).alias("_words"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(body, F.lit(r"\p{Lu}")).alias("n_capitals"),
        lines.alias("_lines"),
    )
    hashed = split.select(
        "row", "n_symbols", "n_capitals",
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_words"),
        F.length(F.array_join("_words", "")).alias("word_chars"),
        F.size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
    )
    hashed = (
        hashed.withColumn("n_words", F.size("_words"))
        .withColumn("n_stutters", F.size(F.filter(F.col("_words"), lambda w, i: w == F.get(F.col("_words"), i - 1))))
        .withColumn("_pairs", joined(F.col("_words"), 1))
        .withColumn("_fours", joined(F.col("_pairs"), 2))
        .withColumn("_eights", joined(F.col("_fours"), 4))
        .withColumn("_windows", F.slice("_eights", 1, F.greatest(F.size("_eights") - (WINDOW - 1), F.lit(0))))
        .drop("_words", "_pairs", "_fours", "_eights", "_lines")
    )
    # Only texts with a repeated window need the positions.
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = hashed.withColumn(
        "_windows",
        F.when(repeated, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))),
    )
    measured = placed.withColumn("n_repeat_words", F.coalesce(_covered(F.col("_windows")), F.lit(0)))
    # Spark would otherwise move a later filter on the measurements, and so their whole computation, below each step.
    measured = measured.select(
        "row", F.explode_outer(F.array(F.struct(*[F.col(m).cast("long").alias(m) for m in MEASURES]))).alias("measures")
    ).select("row", "measures.*")
    bits = [F.when(r.fails, F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("long") for r in rules()]
    failed = bits[0]
    for b in bits[1:]:
        failed = failed.bitwiseOR(b)
    return measured.withColumn("failed", failed)


def passes(policy: str = CURRENT) -> Column:
    """True for ledger rows that break no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def filter_documents(docs: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The documents that the policy keeps, with their own columns."""
    return ledger(docs).where(passes(policy)).select("row.*")


def ablation(judged: DataFrame, policy: str = CURRENT) -> DataFrame:
    """Per rule of the policy: documents that break it, and documents that no other rule would reject.

    ``judged`` is a ledger, stored or not.  Documents are first counted per
    combination of failure bits (at most 128), so the rest works on that.
    """
    kinds = judged.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("failed")).count()
    each = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
        for r in rules() if r.name in POLICIES[policy]
    ]))
    return (
        kinds.select("failed", "count", each.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("broken"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("only_this_rule"),
        )
    )
