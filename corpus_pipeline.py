"""From raw documents to shards of training text, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.config import run_folder
from eventide.llm import queries
from eventide.llm.common import read_table
from eventide.llm.decontamination import drop_leaks
from eventide.llm.mixing import mix_sources
from eventide.llm.sharding import assign_shards
from eventide.llm.simhash import drop_near_duplicates
from eventide.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic documents."""
    return drop_toxic(docs, queries.training_labels(read_table(spark, sf_dir, "labels")), queries.TOXIC_FROM)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves documents so that sources fill their target shares."""
    return mix_sources(docs).select(docs.columns)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's shard and slot."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over ``documents``; each stage's result is written as Parquet for the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
