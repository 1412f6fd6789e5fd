"""Running totals in value order that never gather a whole group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.session import write_and_reread


def same_keys(left: DataFrame, right: DataFrame, keys: dict[str, str]) -> Column:
    """Join condition on pairs of key columns; nulls match each other."""
    return reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in keys.items()])


def running_totals(rows: DataFrame, group: list[str], value: str, columns: list[str]) -> DataFrame:
    """Add ``run_<c>`` (sum up to this value) and ``all_<c>`` (sum of the group) for each column.

    ``rows`` holds one row per group and value.  Groups are cut into contiguous
    value ranges; sums are taken inside each range and shifted by the totals of
    the ranges before it, a small table of groups x ranges.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so that every later use sees the same ranges.
    ranged = write_and_reread(
        rows.repartitionByRange(parts, *group, value).withColumn("_range", F.spark_partition_id()), "value-ranges")
    inside = Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*group, "_range").agg(*[F.sum(c).alias(c) for c in columns]).select(
        *[F.col(k).alias(f"_of_{k}") for k in [*group, "_range"]],
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in columns],
        *[F.sum(c).over(Window.partitionBy(*group)).alias(f"all_{c}") for c in columns])
    local = ranged.select("*", *[F.sum(c).over(inside).alias(f"_run_{c}") for c in columns])
    return local.join(totals, same_keys(local, totals, {k: f"_of_{k}" for k in [*group, "_range"]})).select(
        *rows.columns, *[(F.col(f"_run_{c}") + F.col(f"_before_{c}")).alias(f"run_{c}") for c in columns],
        *[f"all_{c}" for c in columns])
