"""Cut documents into shards along a Hilbert curve over their metadata.

Language, source and size are quantised to 16 levels each.  A Hilbert curve
visits the 4,096 cells so that neighbours on the curve are neighbours in the
grid; documents are put in curve order and cut into runs of equal length.  Each
shard, and each file written from it, then covers a small range of every
dimension, so that readers can skip files by their column statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 4
LEVELS = 1 << BITS
#: Slices of a cell, each numbered by a task of its own.
SLICES = 64


def hilbert_index(point: tuple[int, ...], bits: int = BITS) -> int:
    """Place of a grid point on the Hilbert curve (Skilling, "Programming the Hilbert curve", 2004)."""
    x = list(point)
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(len(x)):
            if x[i] >> b & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = 0
    for b in range(bits - 1, 0, -1):
        if x[-1] >> b & 1:
            turn ^= (1 << b) - 1
    x = [v ^ turn for v in x]
    return sum((v >> b & 1) << b * len(x) + len(x) - 1 - i for i, v in enumerate(x) for b in range(bits))


def curve(*levels: Column) -> Column:
    """Place on the curve of three columns with levels 0 to 15, read from a table of all cells."""
    cells = [hilbert_index((a, b, c)) for a in range(LEVELS) for b in range(LEVELS) for c in range(LEVELS)]
    table = F.split(F.lit(",".join(map(str, cells))), ",").cast("array<int>")
    at = F.lit(0)
    for level in levels:
        at = at * LEVELS + level
    return F.get(table, at.cast("int"))


def _level(name: Column) -> Column:
    """Level of a name: 0 for null, else 1 to 15 by hash."""
    return F.when(name.isNull(), 0).otherwise(F.pmod(F.xxhash64(name), F.lit(LEVELS - 1)) + 1)


def size_of(text: Column) -> Column:
    """UTF-8 bytes of a text and one more; 1 for a null text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def checksum_of(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")))


def shards(docs: DataFrame, count: int = 8, size: Column | None = None, check: Column | None = None) -> DataFrame:
    """``docs`` in ``row``, each with its ``shard`` (0 to ``count`` - 1) and ``slot`` in it, in curve order.

    Shards differ by one row at most; slots are gapless from 0.  Within a cell,
    documents are ordered by id and checksum, null ids first; repeated rows each
    get a slot.  Null texts and metadata have cells of their own.  Rows move
    once, to the place on the curve where they are written.  To plan shards
    without moving texts, give ``docs`` without them but with ``size`` and ``check``.
    """
    size = size_of(F.col("text")) if size is None else size
    check = checksum_of(F.col("text")) if check is None else check
    placed = docs.select(
        F.struct("*").alias("row"),
        curve(_level(F.col("lang")), _level(F.col("source")), F.least(F.lit(LEVELS - 1), F.floor(F.log2(size)))).alias("cell"),
        F.pmod(F.xxhash64(F.col("doc_id"), check), F.lit(SLICES)).cast("int").alias("slice"),
        check.alias("check"),
    )
    # At most 4,096 cells and 262,144 slices, whatever the number of documents.
    slices = placed.groupBy("cell", "slice").agg(F.count("*").alias("n"))
    cells = slices.groupBy("cell").agg(F.sum("n").alias("n"))
    before = cells.select(
        "cell",
        (F.sum("n").over(Window.orderBy("cell")) - F.col("n")).alias("cell_start"),
        F.sum("n").over(Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    starts = slices.join(F.broadcast(before), "cell").select(
        "cell", "slice", "total",
        (F.col("cell_start") + F.sum("n").over(Window.partitionBy("cell").orderBy("slice")) - F.col("n")).alias("start"),
    )
    order = Window.partitionBy("cell", "slice").orderBy(F.col("row.doc_id"), "check")
    at = F.col("start") + F.row_number().over(order) - 1
    ranged = placed.repartitionByRange("cell", "slice").join(F.broadcast(starts), ["cell", "slice"])
    return (
        ranged.withColumn("at", at)
        .withColumn("shard", F.expr(f"cast(at * {count} div total as int)"))
        .withColumn("slot", F.expr(f"at - (shard * total + {count - 1}) div {count}"))
        .select("row", "shard", "slot")
    )
