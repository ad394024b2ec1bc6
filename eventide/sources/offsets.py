"""Resuming a stopped consumer from its commit log."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.config import RAW_TOPIC
from eventide.schema import ENVELOPE_COLUMNS


def resume_positions(commits: DataFrame, topic: str = RAW_TOPIC) -> DataFrame:
    """Per partition of ``topic``: ``start``, the next offset of its latest commit.

    Repeated identical commit rows count once; commits of other topics are ignored.
    """
    rows = commits.where(F.col("topic") == topic).dropDuplicates()
    return rows.groupBy("partition").agg(F.max_by("next_offset", "batch_id").alias("start"))


def _starts(commits: DataFrame, topic: str) -> dict[int, int]:
    """The resume positions by partition: one small row for each partition of the topic."""
    return {r["partition"]: r["start"] for r in resume_positions(commits, topic).collect()}


def resume(log: DataFrame, commits: DataFrame, topic: str = RAW_TOPIC) -> DataFrame:
    """Records of ``topic`` at or above their partition's resume position.

    A partition without a commit starts at its first record. The positions are collected, one for each partition of the
    topic, and become plain conditions on partition and offset, so a stored log skips the row groups that lie below them.
    """
    starts = _starts(commits, topic)
    waiting = ~F.col("partition").isin(*starts)
    for partition, start in sorted(starts.items()):
        waiting = waiting | ((F.col("partition") == partition) & (F.col("offset") >= start))
    return log.where((F.col("topic") == topic) & waiting).select(*ENVELOPE_COLUMNS)


def starting_offsets_json(commits: DataFrame, partitions: int, topic: str = RAW_TOPIC) -> str:
    """The ``startingOffsets`` option of a Kafka source that resumes from the commit log.

    The source needs each of the topic's ``partitions``; those without a commit start at the
    earliest offset (-2). Collects one row per partition of the topic.
    """
    starts = _starts(commits, topic)
    return json.dumps({topic: {str(p): starts.get(p, -2) for p in sorted({*range(partitions), *starts})}})


def consumer_lag(log: DataFrame, commits: DataFrame, topic: str = RAW_TOPIC) -> DataFrame:
    """Per partition of ``topic``: where a stopped consumer resumes, and the records waiting for it there.

    The log is read once. The commits are one row per partition, as in ``resume``, and are broadcast.
    """
    last = commits.where(F.col("topic") == topic).groupBy("partition").agg(
        F.max_by(F.struct("next_offset", "committed_at"), "batch_id").alias("commit")
    )
    rows = log.where(F.col("topic") == topic).join(F.broadcast(last), "partition", "left")
    waiting = F.col("commit").isNull() | (F.col("offset") >= F.col("commit.next_offset"))
    held = rows.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("end_offset"),
        F.count_if(waiting).alias("waiting_records"),
        F.sum(F.when(waiting, F.octet_length("value"))).alias("waiting_bytes"),
        F.min(F.when(waiting, F.col("timestamp"))).alias("oldest_waiting"),
    )
    return held.join(last, "partition", "full").select(
        "partition",
        F.coalesce("commit.next_offset", "first_offset").alias("start_offset"),
        F.col("commit.committed_at").alias("last_commit"),
        "end_offset",
        F.coalesce("waiting_records", F.lit(0)).cast("bigint").alias("waiting_records"),
        F.coalesce("waiting_bytes", F.lit(0)).cast("bigint").alias("waiting_bytes"),
        "oldest_waiting",
    )
