"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.session import write_and_reread


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of ``a``, and ``a``, to the smallest of them all.

    Works on joins of whole links against one row per node, which Spark can
    split where a node has very many links.
    """
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a != b")


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: columns ``node``, ``root``.

    ``links`` has columns ``a`` and ``b``; repeated links, both directions and
    loops are allowed.  Nodes without a link to another node do not appear,
    except roots, which appear with themselves.  An empty table gives an empty
    result.

    Alternates two star contractions (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) until every node is linked to its root alone.
    The number of passes grows with the logarithm of the longest path.
    """
    down = write_and_reread(_downward(links), "links")
    before = None
    while True:
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours move to the smallest neighbour, then smaller ones do.
        spread = _larger_to_smallest(both)
        down = write_and_reread(_downward(_to_smallest(spread)), "links")
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return down.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _downward(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, each once, without loops."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _larger_to_smallest(both: DataFrame) -> DataFrame:
    """Per node ``a``, links from its larger neighbours to the smallest of ``a`` and its neighbours."""
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
