"""Near-duplicate documents by SimHash fingerprints, found through anchor points.

Two fingerprints are linked when they differ in at most two of 64 bits.  To find
all links without comparing all fingerprints, the 64-bit space is covered by a
code: a value is an anchor when the positions of its set bits, combined by
exclusive or, give 0.  Position 0 does not change that sum, so the code is a
perfect Hamming code on the other 63 bits, and flipping one bit turns any value
into an anchor (covering radius 1).  Two linked fingerprints have a value
between them at most one flip from each; its anchor is thus within two flips of
both.  Every fingerprint goes to all anchors within that distance (at most 33)
and is compared only with those that share an anchor.  An anchor can hold no
more than 2,081 different fingerprints, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.components import components
from pitchlake.session import write_and_reread

SHINGLE = 3
MAX_BITS = 2
_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 if it has no words.

    A-Z become lower case; words end at ASCII white space.  Each run of
    ``shingle`` words is hashed as often as it occurs, and a bit is set if over
    half of the hashes have it.  Shorter texts hash all their words at once.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _AT_ONCE):
        part = words[start:start + _AT_ONCE + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(docs[text])


def anchors(value: Column) -> Column:
    """All anchors within two flips of a 64-bit value (a stored column)."""
    def bit(i: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), i)

    off = F.lit(0)
    for k in range(6):
        places = sum(1 << i for i in range(64) if i >> k & 1)
        odd = F.bit_count(value.bitwiseAND(F.lit(places - (1 << 64) if places >> 63 else places))).bitwiseAND(F.lit(1))
        off = off + odd * (1 << k)
    two = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: i < i.bitwiseXOR(off)),
        lambda i: value.bitwiseXOR(bit(i)).bitwiseXOR(bit(i.bitwiseXOR(off))),
    )
    none = F.when(off == 0, F.array(value)).otherwise(F.array().cast("array<bigint>"))
    return F.concat(F.array(value.bitwiseXOR(bit(off))), none, two)


def _spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all values reachable from one another in steps of at most ``max_bits`` bits."""
    links, new = [], np.ones(len(values), bool)
    for first in range(len(values)):
        todo = [first] if new[first] else []
        new[first] = False
        while todo:
            at = todo.pop()
            near = np.flatnonzero(new & (np.bitwise_count(values ^ values[at]) <= max_bits))
            new[near] = False
            links += [(values[at], values[i]) for i in near]
            todo += near.tolist()
    return links


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all different values of ``fingerprint`` within ``max_bits`` of each other.

    Within an anchor only as many links are returned as connect what belongs together.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover distances up to {MAX_BITS} bits")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [link for v in batch["fingerprints"] for link in _spanning_links(np.asarray(v, np.int64).view(np.uint64), max_bits)]
            yield pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return (
        prints.select("fingerprint").distinct()
        .select("fingerprint", F.explode(anchors(F.col("fingerprint"))).alias("anchor"))
        .groupBy("anchor").agg(F.collect_list("fingerprint").alias("fingerprints"))
        .where(F.size("fingerprints") > 1)
        .select("fingerprints")
        .mapInPandas(compare, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, key: str | Column = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's ``key`` and ``fingerprint``, with ``component``: the smallest key reachable over links.

    Rows with equal fingerprints belong together, those of texts without words
    (null, empty or blank; fingerprint 0) as well.  Null keys are larger than
    any other.  Repeated rows are all returned, other columns are not.
    """
    key = F.col(key) if isinstance(key, str) else key
    prints = write_and_reread(docs.select(key.alias("key"), fingerprints(docs, text, shingle).alias("fingerprint")), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    groups = write_and_reread(components(links(prints, max_bits)).withColumnRenamed("node", "fingerprint"), "groups")
    smallest = groups.join(first, "fingerprint").groupBy("root").agg(F.min("first").alias("smallest"))
    grouped = groups.join(smallest, "root").select("fingerprint", "smallest")
    # Stored, so that the last join is between two plain tables and a very common fingerprint can be split.
    names = write_and_reread(
        first.join(grouped, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component")),
        "components",
    )
    return prints.join(names, "fingerprint").select("key", "fingerprint", "component")


def keep_one(docs: DataFrame, text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The one with the smallest ``doc_id`` stays (a null id is larger than any);
    of rows that are equal in id and text, one stays.
    """
    mark = F.xxhash64(F.col("doc_id"), F.col(text))
    key = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), mark.alias("mark"))
    found = near_duplicates(docs, key, text)
    kept = found.where(F.col("key") == F.col("component")).select(F.col("key.mark").alias("_mark")).distinct()
    rows = docs.select(F.struct("*").alias("row"), mark.alias("_mark")).join(kept, "_mark", "left_semi")
    one = Window.partitionBy("_mark", "row.doc_id").orderBy("_mark")
    return rows.withColumn("_copy", F.row_number().over(one)).where("_copy = 1").select("row.*")
