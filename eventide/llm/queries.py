"""The text operators over a folder of tables: ``documents, labels, benchmark, pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, embeddings, mixing, repeated_lines, repeated_text, sharding, simhash, toxicity, url_filters
from eventide.llm.common import read_table

TOXIC_FROM = 0.7


def training_labels(labels: DataFrame) -> DataFrame:
    """The two thirds of the labels that examples are learnt from; the rest is held out."""
    return labels.where(_fold(F.col("doc_id")) != 1)


def _fold(doc_id):
    return F.crc32(doc_id.cast("string").cast("binary")) % 3


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, a row for each document and item."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page. Pages share their ids with labelled documents: low quality or toxic is bad."""
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    outcomes = read_table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return url_filters.filter_urls(read_table(spark, folder, "pages"), outcomes)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from labels of the training folds alone."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.learn_toxicity(docs, training_labels(read_table(spark, folder, "labels")))
    return docs.select("doc_id", (_fold(F.col("doc_id")) == 1).alias("held_out"), scored.alias("s")).select(
        "doc_id", "held_out", "s.score", (F.col("s.score") >= TOXIC_FROM).cast("int").alias("predicted"), "s.nearest", "s.evidence"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 16 shards, and its shard if there were 17."""
    docs = read_table(spark, folder, "documents")
    return sharding.assign_shards(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding, and whether it represents its group."""
    return embeddings.embedding_groups(read_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that the sources fill their target shares, in random order."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without runs of lines copied from earlier ones."""
    return repeated_lines.drop_repeated_lines(read_table(spark, folder, "documents"))


def documents_without_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because an earlier one has them, and the digest of the rest."""
    cleaned = repeated_text.drop_repeated_text(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
