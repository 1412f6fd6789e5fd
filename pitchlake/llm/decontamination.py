"""Find test-set passages inside training documents, also where words were changed.

Spaced seeds: a seed hashes five words of a nine- or ten-word window and ignores
the others, so a changed word in an ignored place does not hide the window.  The
two masks used here find every 15-word passage in which up to three words were
replaced.  Documents and test items that share a seed are then compared word by
word along that alignment, and only long, mostly equal stretches are reported: the
best-scoring one, 15 words of an item in a row, or the whole item.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places within a window that each seed looks at.
MASKS = ((0, 2, 3, 6, 8), (0, 1, 2, 7, 9))
#: Shortest stretch reported, in words, and the least share of equal words in it.
MIN_WORDS = 12
MIN_EQUAL = 0.8
#: Words of a test item in a row that count as a leak by their equal words alone, wherever the others stand.
PASSAGE = 15
#: What a differing word costs, in equal words, when the best stretch of an alignment is sought.
PENALTY = 2
#: Words of test items whose seeds are sent to the executors at a time (about 100 MB); larger sets go in several blocks.
BLOCK_WORDS = 500_000


def word_hashes(text: Column) -> Column:
    """Hashes of the letter and digit runs of a text in lower case."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", -1)
    return F.transform(F.array_remove(parts, ""), lambda w: F.xxhash64(w))


def _seed(hashes: Column, start: Column, mask: int) -> Column:
    """Null where the window does not fit."""
    places = MASKS[mask]
    seed = F.xxhash64(F.lit(mask), *[F.get(hashes, start + p) for p in places])
    return F.when((start >= 0) & (start + places[-1] < F.size(hashes)), seed)


def _blocks(items: DataFrame) -> list[DataFrame]:
    """The test items in parts of about ``BLOCK_WORDS`` words, by hash of their id."""
    total = items.agg(F.sum(F.size("item_words"))).first()[0] or 0
    n = max(1, ceil(total / BLOCK_WORDS))
    return [items.where(F.pmod(F.xxhash64("item_id", "item_words"), F.lit(n)) == i) for i in range(n)]


def _longest_overlap(doc: Column, item: Column, shift: Column) -> Column:
    """Words and equal words of the longest leaked stretch when item word k lies on document word k + shift; null if none."""
    def same_at(k: Column, word: Column) -> Column:
        return F.coalesce(F.get(doc, k + shift) == word, F.lit(False))

    # Each word with the one that leaves the passage when it enters.
    equal = F.transform(item, lambda w, k: F.struct(
        same_at(k, w).alias("same"), same_at(k - PASSAGE, F.get(item, k - PASSAGE)).alias("left")))
    zero = F.struct(*[F.lit(0).alias(c) for c in (
        "score", "words", "same", "best", "best_words", "best_same", "all_same", "passage", "best_passage")])

    def step(at: Column, word: Column) -> Column:
        same, going = word["same"], at["score"] > 0
        score = F.greatest(F.lit(0), at["score"] + F.when(same, 1).otherwise(-PENALTY))
        words = F.when(going, at["words"]).otherwise(0) + 1
        equal_words = F.when(going, at["same"]).otherwise(0) + same.cast("int")
        better = score > at["best"]
        passage = at["passage"] + same.cast("int") - word["left"].cast("int")
        return F.struct(
            score.alias("score"), words.alias("words"), equal_words.alias("same"),
            F.greatest(score, at["best"]).alias("best"),
            F.when(better, words).otherwise(at["best_words"]).alias("best_words"),
            F.when(better, equal_words).otherwise(at["best_same"]).alias("best_same"),
            (at["all_same"] + same.cast("int")).alias("all_same"),
            passage.alias("passage"), F.greatest(passage, at["best_passage"]).alias("best_passage"),
        )

    def leaked(at: Column) -> Column:
        size = F.size(item)

        def stretch(words: Column, same: Column, least: Column) -> Column:
            return F.when((words >= least) & (same >= MIN_EQUAL * words), F.struct(words.alias("words"), same.alias("equal_words")))

        return F.array_max(F.array(
            stretch(at["best_words"], at["best_same"], F.least(F.lit(MIN_WORDS), size)),
            stretch(F.least(F.lit(PASSAGE), size), at["best_passage"], F.lit(0)),
            stretch(size, at["all_same"], F.lit(0)),
        ))

    return F.aggregate(equal, zero, step, leaked)


def overlaps(docs: DataFrame, tests: DataFrame, key: str | Column = "doc_id", text: str = "text", item: str = "item_id",
             item_text: str = "text") -> DataFrame:
    """Pairs of ``key`` and ``item_id`` that share a stretch of words, with its length and number of equal words.

    Whole texts are searched against whole items.  Texts and items that are null
    or shorter than a seed share nothing.  Each pair appears once, with its
    longest stretch; rows that repeat a key are one document.  Documents are not
    moved between tasks: the test items come to them, in blocks of bounded size.
    """
    key = F.col(key) if isinstance(key, str) else key
    items = tests.select(F.col(item).alias("item_id"), word_hashes(F.col(item_text)).alias("item_words"))
    places = docs.select(key.alias("key"), word_hashes(F.col(text)).alias("words")).select(
        "key", "words",
        # The outer form keeps Spark from computing the words a second time for a filter.
        F.explode_outer(F.when(F.size("words") > MASKS[0][-1], F.sequence(F.lit(0), F.size("words") - MASKS[0][-1] - 1))).alias("at"),
    )
    seeded = places.select(
        "key", "words", "at",
        F.explode(F.array(*[F.struct(F.lit(m).alias("mask"), _seed(F.col("words"), F.col("at"), m).alias("seed")) for m in range(len(MASKS))])).alias("s"),
    ).select("key", "words", "at", F.col("s.mask").alias("mask"), F.col("s.seed").alias("seed"))
    before = F.lit(None).cast("bigint")
    for m in range(len(MASKS)):
        before = F.when(F.col("mask") == m, _seed(F.col("words"), F.col("at") - 1, m)).otherwise(before)
    found = None
    for block in _blocks(items):
        starts = block.where(F.size("item_words") > MASKS[0][-1]).select(
            "item_id", "item_words", F.explode(F.sequence(F.lit(0), F.size("item_words") - MASKS[0][-1] - 1)).alias("item_at"))
        seeds = None
        for m in range(len(MASKS)):
            one = starts.select("item_id", "item_at", _seed(F.col("item_words"), F.col("item_at"), m).alias("seed"),
                                _seed(F.col("item_words"), F.col("item_at") - 1, m).alias("seed_before"))
            seeds = one if seeds is None else seeds.union(one)
        hits = seeded.join(F.broadcast(seeds.where("seed is not null")), "seed")
        # Neighbouring seeds of one alignment hit together; the first of them is enough.
        hits = hits.where(~F.coalesce(F.col("seed_before") == before, F.lit(False)))
        hits = hits.join(F.broadcast(block), "item_id").select(
            "key", "item_id", _longest_overlap(F.col("words"), F.col("item_words"), F.col("at") - F.col("item_at")).alias("overlap"))
        found = hits if found is None else found.union(hits)
    return found.groupBy("key", "item_id").agg(F.max("overlap").alias("overlap")).where("overlap is not null").select(
        "key", "item_id", F.col("overlap.words").alias("words"), F.col("overlap.equal_words").alias("equal_words"))


def remove_leaks(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """The documents that share no passage with the test items, with all their columns."""
    mark = F.xxhash64("doc_id", "text")
    leaks = overlaps(docs, tests, mark).select(F.col("key").alias("_mark")).distinct()
    return docs.select(F.struct("*").alias("row"), mark.alias("_mark")).join(leaks, "_mark", "left_anti").select("row.*")
