"""Find phrases whose words stand together far more often than their parts suggest.

Phrases are counted by dynamic itemset counting (Brin et al., "Dynamic Itemset
Counting and Implication Rules for Market Basket Data", 1997).  The corpus lies in
shards that are scanned in a cycle.  Words are counted from the first scan on, and a
longer phrase as soon as the two phrases that it consists of, without its last and
without its first word, are known to be frequent.  Each phrase is counted for one
full cycle from then on, so lengths are counted side by side and every count that is
reported is exact.  What can never be frequent is never counted, which keeps most
longer phrases out of the shuffles.

A phrase is counted by a 64-bit hash of its language and words.  Tasks learn from a
table of fixed size since when a phrase is frequent.  Phrases may share an entry in
that table: then some are counted that need not be, and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.session import fresh_folder, write_and_reread

#: Occurrences that make a phrase frequent, and words in the longest phrase.
LEAST, LONGEST = 10, 3
SHARDS = 2
#: Phrases reported of each language.
TOP = 2000
#: A phrase gives way to a longer one that holds it and has this share of its occurrences.
SHARE = 50

#: Entries of the table of frequent phrases, which every task holds (4 MB for each length).
SLOTS = 1 << 22
#: Bits of the table by which phrases are found again to be named (4 MB for each length).
MARKS = 1 << 25
#: Parts in which the shards are stored.  Most phrases are named from the first alone.
PARTS = 8
NEVER = 255
#: Bytes of text and distinct phrases that a task works on at a time.
CHUNK, HELD = 1 << 21, 2_000_000

SPACE, BREAK = 1, 2
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")], KIND[list(b".,;:!?\n\x0b\x0c\r")] = SPACE, BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: A random number for each byte, and an odd base: together they hash words by a polynomial.
CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
NUMBERS = "size tinyint, key bigint, begin tinyint, n bigint"


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(left * np.uint64(BASE) + right)


@lru_cache(4)
def powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)]))


@dataclass
class Words:
    """Words of lower-case text ``data``: where they start and end, ``keys``, and whether one and the next are in one piece."""

    data: np.ndarray
    language: np.uint64
    starts: np.ndarray = field(init=False)
    ends: np.ndarray = field(init=False)
    keys: np.ndarray = field(init=False)
    joined: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        kind = KIND[self.data]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], kind == 0, [False]])))
        self.starts, self.ends = edges[::2], edges[1::2]
        size = 1 << len(self.data).bit_length()
        sums = np.concatenate([[np.uint64(0)], np.cumsum(CODES[self.data] * powers(BASE, size)[:len(self.data)])])
        hashes = (sums[self.ends] - sums[self.starts]) * powers(pow(BASE, -1, 1 << 64), size)[self.starts]
        self.keys = mixed(hashes ^ self.language)
        piece = np.searchsorted(np.flatnonzero(kind == BREAK), self.starts)
        self.joined = piece[1:] == piece[:-1]

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: the keys of all runs of so many words, and which of them lie in one piece."""
        keys, whole = self.keys, np.ones(len(self.keys), bool)
        for size in range(1, LONGEST + 1):
            yield size, keys, whole
            keys, whole = paired(keys[:-1], self.keys[size:]), whole[:-1] & self.joined[size - 1:]

    def text(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that start with the words ``at``."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(self.keys), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[KIND[self.data] == 0])])
        parts = [words.take(pa.array(at + i)).cast(pa.string()) for i in range(size)]
        return pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]


def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """Texts of each language together, cut between pieces."""
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            texts.setdefault(language, []).append(text)
        for language, found in texts.items():
            data = LOWER[np.frombuffer(b"\n".join(found), np.uint8)]
            del found[:]
            stops, start = np.append(np.flatnonzero(KIND[data] == BREAK), len(data)), 0
            name = np.frombuffer(b"%b\n" % language.encode(), np.uint8)
            key = mixed(np.cumsum(CODES[name] * powers(BASE, 1 << len(name).bit_length())[:len(name)])[-1:])[0]
            while start < len(data):
                end = int(stops[min(np.searchsorted(stops, start + CHUNK), len(stops) - 1)]) + 1
                yield language, Words(data[start:end], key)
                start = end


def slot(keys: np.ndarray, slots: int) -> np.ndarray:
    return (keys & np.uint64(slots - 1)).astype(np.int64)


Counts = tuple[np.ndarray, np.ndarray, np.ndarray]


def summed(parts: list[Counts]) -> Counts:
    """Distinct keys, the step from which each is counted, and the sums of their counts."""
    keys, begin, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], begin[order[first]], np.add.reduceat(counts[order], first)


def count_active(shard: DataFrame, since, step: int, shards: int) -> DataFrame:
    """Counts of the phrases that are in their cycle at this step; a phrase may have several rows.

    ``since`` is a broadcast list of tables: the step from which a phrase of each length is known to be frequent.
    Size 0 stands for the language itself with all its words.
    """
    def rows(size: int, parts: list[Counts]) -> Iterator[pa.RecordBatch]:
        keys, begin, counts = summed(parts)
        for i in range(0, len(keys), 200_000):
            part = slice(i, i + 200_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys[part]), size, np.int8)), pa.array(keys[part].view(np.int64)),
                 pa.array(begin[part].astype(np.int8)), pa.array(counts[part])], ["size", "key", "begin", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {size: [] for size in range(LONGEST + 1)}
        weight = dict.fromkeys(held, 0)
        for _, words in read_words(batches):
            begin = np.zeros(len(words.keys) + 1, np.int16)
            if step < shards:
                held[0].append((np.array([words.language]), begin[:1], np.array([len(words.keys)])))
            for size, keys, whole in words.phrases():
                begin = np.maximum(begin[:-1], begin[1:])
                at = np.flatnonzero(whole & (begin <= step) & (step < begin + shards))
                if len(at):
                    found, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
                    held[size].append((found, begin[at[first]], counts))
                    weight[size] += len(found)
                    if weight[size] > HELD:
                        held[size] = [summed(held[size])]
                        weight[size] = len(held[size][0][0])
                        if weight[size] > HELD / 2:
                            yield from rows(size, held[size])
                            held[size], weight[size] = [], 0
                if size < LONGEST:
                    begin = np.where(whole, since.value[size - 1][slot(keys, SLOTS)], NEVER).astype(np.int16)
        for size, parts in held.items():
            if parts:
                yield from rows(size, parts)

    return shard.mapInArrow(count, NUMBERS)


def entries(phrases: DataFrame, slots: int) -> list[tuple[int, np.ndarray]]:
    """For each length, where the phrases stand in a table of so many entries."""
    found = phrases.select("size", F.col("key").bitwiseAND(slots - 1).cast("int").alias("slot")).distinct().toArrow()
    return [(size, found["slot"].filter(pc.equal(found["size"], size)).to_numpy()) for size in range(1, LONGEST + 1)]


def name_phrases(corpus: DataFrame, phrases: DataFrame) -> DataFrame:
    """The counted ``phrases`` that occur in ``corpus``, with ``lang`` and ``phrase``."""
    marks = np.zeros((LONGEST, MARKS // 8), np.uint8)
    for size, at in entries(phrases, MARKS):
        np.bitwise_or.at(marks[size - 1], at >> 3, (1 << (at & 7)).astype(np.uint8))
    wanted = corpus.sparkSession.sparkContext.broadcast(marks)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {size: np.zeros(0, np.uint64) for size in range(LONGEST + 1)}
        for language, words in read_words(batches):
            found = [(0, np.array([words.language]), None)]
            for size, keys, whole in words.phrases():
                place = slot(keys, MARKS)
                at = np.flatnonzero(whole & (wanted.value[size - 1][place >> 3] >> (place & 7) & 1).astype(bool))
                found.append((size, keys[at], at))
            for size, keys, at in found:
                keys, first = np.unique(keys, return_index=True)
                new = ~np.isin(keys, seen[size], assume_unique=True)
                if new.any():
                    seen[size] = np.concatenate([seen[size], keys[new]])
                    phrase = words.text(at[first[new]], size) if size else pa.array([""])
                    n = int(new.sum())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, size, np.int8)), pa.array(keys[new].view(np.int64)), pa.array([language] * n), phrase],
                        ["size", "key", "lang", "phrase"])

    names = corpus.mapInArrow(name, "size tinyint, key bigint, lang string, phrase string").distinct()
    return write_and_reread(names.join(phrases, ["size", "key"]), "phrase-names")


def count_phrases(docs: DataFrame, least: int = LEAST, shards: int = SHARDS) -> DataFrame:
    """Every phrase of one to three words with at least ``least`` occurrences in its language.

    Returns ``lang``, ``phrase``, ``size`` and ``n``; the empty phrase of size 0
    counts all words of the language.  Text is lower-cased (A to Z only) and cut at
    ``.,;:!?`` and line breaks; no phrase crosses a cut.  Null texts are empty, a null
    language is ``und``, and repeated rows count again.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "phrase-shards")
    docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"),
                (F.monotonically_increasing_id() % PARTS).alias("part")).write.partitionBy("part").parquet(folder)
    corpus = spark.read.schema("lang string, text string, part long").parquet(folder)
    since = [np.full(SLOTS, NEVER, np.uint8) for _ in range(LONGEST - 1)]
    step, last, total = 0, shards - 1, spark.createDataFrame([], NUMBERS)
    while step <= last:
        shared = spark.sparkContext.broadcast(since)
        counts = count_active(corpus.where(F.col("part") % shards == step % shards).select("lang", "text"), shared, step, shards)
        step += 1
        # Phrases that are still rare after their cycle are done with.
        total = write_and_reread(counts.union(total).groupBy("size", "key").agg(F.min("begin").alias("begin"), F.sum("n").alias("n")).where(
            (F.col("n") >= least) | (F.col("begin") + shards > step)), "phrase-counts")
        shared.destroy()
        for size, at in entries(total.where((F.col("n") >= least) & (F.col("size") < LONGEST)), SLOTS)[:-1]:
            new = at[since[size - 1][at] == NEVER]
            since[size - 1][new] = step
            if len(new):
                last = step + shards - 1
    common = name_phrases(corpus.where("part = 0").select("lang", "text"), total)
    others = name_phrases(corpus.where("part > 0").select("lang", "text"), total.join(common, ["size", "key"], "left_anti"))
    return common.union(others).select("lang", "phrase", F.col("size").cast("int").alias("size"), "n")


def score(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with their weakest cut: ``a`` occurrences against ``l`` and ``r`` of the two parts.

    ``score`` is a million times a * a / (l * r), rounded down; it is exact for counts below 10 ** 15.
    """
    longer = phrases.where("size > 1").withColumnRenamed("n", "a")
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    l = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    r = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    exact = F.expr("cast(1000000 * cast(a as decimal(15)) * cast(a as decimal(15)) div (cast(l as decimal(15)) * cast(r as decimal(15))) as bigint)")
    cut = F.struct(exact.alias("score"), "k", "l", "r")
    return cuts.join(l, ["lang", "left"]).join(r, ["lang", "right"]).groupBy("lang", "phrase", "size", "a").agg(
        F.min(cut).alias("cut")).select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language by score, then occurrences, then text.

    A phrase is left out if a longer frequent one holds it and has ``SHARE`` percent
    of its occurrences or more.  ``n`` is the number of words in the language.  An
    empty table gives an empty result.
    """
    phrases = write_and_reread(count_phrases(docs, least, shards), "phrases")
    inside = phrases.where(F.col("size") > 2).select(
        "lang", F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"),
        "n").groupBy("lang", "phrase").agg(F.max("n").alias("longest"))
    words = phrases.where("size = 0").select("lang", "n")
    order = F.desc("score"), F.desc("a"), "phrase"
    # The best of each slice first, so that no task orders all phrases of a language.
    sliced = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    kept = score(phrases).join(inside, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < SHARE * F.col("a")))
    kept = kept.withColumn("place", F.row_number().over(sliced)).where(F.col("place") <= top)
    return kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top).join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
