"""Reading the shop's stored tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.config import run_folder
from eventide.schema import ARCHIVE_SCHEMA, COMMIT_LOG_SCHEMA, DEAD_LETTER_TABLE_SCHEMA, ENVELOPE_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def balanced(df: DataFrame) -> DataFrame:
    """Spreads a batch input over all cores when its files yield fewer splits.

    JSON parsing is the costly step and runs where the scan runs; a small
    table stored as one row group would parse in a single task. Large inputs
    already have a split per block, so for them this adds nothing (no shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Deals the rows of ``df`` evenly to all cores, for a part of a table that lies in few of its files.

    A filter leaves the number of splits as it was, though one of them may hold all the rows that are left.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def read_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Log records of the raw topic, read with the envelope schema."""
    return balanced(spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(folder, "raw_events")))


def read_event_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archived log records: the envelope plus ``ingest_date``."""
    return balanced(spark.read.schema(ARCHIVE_SCHEMA).parquet(table_path(folder, "event_archive")))


def read_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Records an earlier validator rejected, with their source position."""
    return balanced(spark.read.schema(DEAD_LETTER_TABLE_SCHEMA).parquet(table_path(folder, "dead_letters")))


def read_committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Commit log of a streaming consumer."""
    return spark.read.schema(COMMIT_LOG_SCHEMA).parquet(table_path(folder, "committed_offsets"))


def stage(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` once as Parquet below the shared checkpoint folder and reads it back.

    For intermediate results read several times: later reads scan the
    written columns instead of recomputing the lineage, and the copy
    survives the loss of the executors that computed it.
    """
    path = f"{run_folder(df.sparkSession, job)}/staged"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
