"""From raw documents to training shards: rules, near duplicates, test leaks, source mix, shards.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it kept, and the folder of stored tables, and returns a
DataFrame; all but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.llm import decontamination, mixing, quality_rules, sharding, simhash
from pitchlake.session import read_table, write_and_reread


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the current rule policy rejects."""
    return quality_rules.filter_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(docs)


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return decontamination.remove_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share of words, repeating documents where a source is too small for it."""
    return mixing.mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its shard and slot, in the order in which they are written."""
    return sharding.shards(docs).select("row.*", "shard", "slot")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_documents),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
