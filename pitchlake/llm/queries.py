"""Jobs over a folder of stored tables; each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import (
    collocations,
    decontamination,
    html_text,
    mixing,
    quality_classifier,
    quality_rules,
    secrets,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from pitchlake.session import read_table


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the current policy for every document."""
    base = F.col("failed").bitwiseAND(F.lit(quality_rules.mask("v1"))) != 0
    return quality_rules.ledger(read_table(spark, tables_dir, "documents")).select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"),
        quality_rules.passes().alias("kept"),
        F.col("failed").alias("failed_rules"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("key").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def find_leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share a passage with a benchmark item, and how long it is."""
    found = decontamination.overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("key", "doc_id")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    found = mixing.mix(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document on the metadata curve; shards hold equal numbers of rows."""
    text = F.col("text")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", sharding.size_of(text).alias("size"), sharding.checksum_of(text).alias("text_crc32"))
    return sharding.shards(docs, size=F.col("size"), check=F.col("text_crc32")).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known forms and the places of all findings."""
    found = secrets.find(read_table(spark, tables_dir, "documents"))

    def count(form: str):
        return F.size(F.filter("known", lambda x: x["form"] == form)).cast("long").alias(f"n_{form}")

    return found.select(
        F.col("key").alias("doc_id"), *[count(f.name) for f in secrets.FORMS],
        F.sha2(secrets.listed(F.col("known")), 256).alias("base_sha256"),
        secrets.listed(F.sort_array(F.concat("known", "random"))).alias("spans"),
    )


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(docs["text"]).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", html_text.extract(pages["html"]).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside a held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    voters = quality_classifier.fit_sample(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", F.coalesce(quality_classifier.held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         quality_classifier.score(docs, voters).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside a held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    lexicon = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(docs, lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
