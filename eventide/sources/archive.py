"""The raw archive, replays of it, and dead letters read back as log records."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import utc_day
from eventide.schema import ARCHIVE_SCHEMA, ENVELOPE_COLUMNS

ARCHIVE_COLUMNS = ENVELOPE_COLUMNS + ["ingest_date"]
POSITION = ["topic", "partition", "offset"]


def to_timedelta(length: str | timedelta) -> timedelta:
    """``"7 days"``, ``"36 hours"``, ``"10 minutes"`` or a timedelta."""
    if isinstance(length, timedelta):
        return length
    m = re.fullmatch(r"\s*(\d+)\s*(day|hour|minute|second)s?\s*", length)
    if not m:
        raise ValueError(f"unsupported duration: {length!r}")
    return timedelta(**{m.group(2) + "s": int(m.group(1))})


def with_ingest_date(envelope: DataFrame) -> DataFrame:
    """The envelope plus ``ingest_date``, the UTC date of the record time."""
    return envelope.select(*ENVELOPE_COLUMNS, utc_day("timestamp").alias("ingest_date"))


def write_archive(envelope: DataFrame, path: str) -> None:
    """Appends a batch of records to the archive, partitioned by ``ingest_date``.

    A batch append is not idempotent; use ``start_archive`` for the
    exactly-once copy of the live log.
    """
    with_ingest_date(envelope).write.mode("append").partitionBy("ingest_date").parquet(path)


def start_archive(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archives a log stream unchanged, partitioned by ``ingest_date``.

    The file sink commits each micro-batch in its metadata log together with
    the checkpointed source offsets, so each record lands exactly once, also
    across stops and restarts. ``trigger`` defaults to ``availableNow``.
    """
    writer = (
        with_ingest_date(stream).writeStream.format("parquet")
        .partitionBy("ingest_date")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive folder with its fixed schema; filters on ``ingest_date`` prune folders."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def replay(archive: DataFrame, live: DataFrame, as_of: datetime, retention: str | timedelta = "7 days") -> DataFrame:
    """Records appended in ``(as_of - retention, as_of]`` from the archive and the live log.

    The archive is cut first by ``ingest_date`` (folder pruning, or row-group
    skipping on a single file), then by exact time. A position present more
    than once (archive rewrites, overlap with the live log) gives one row.
    Works on streams as well as tables.
    """
    start = as_of - to_timedelta(retention)
    in_time = (F.col("timestamp") > F.lit(start)) & (F.col("timestamp") <= F.lit(as_of))
    dates = F.col("ingest_date").between(F.lit(start.date()), F.lit(as_of.date()))
    old = archive.where(dates).where(in_time).select(*ENVELOPE_COLUMNS)
    new = live.where(in_time).select(*ENVELOPE_COLUMNS)
    both = old.unionByName(new)
    if both.isStreaming:
        # Copies of a record share its append time; keying the dedup on it
        # lets the watermark evict old positions instead of keeping them all.
        span = int(to_timedelta(retention).total_seconds())
        return both.withWatermark("timestamp", f"{span} seconds").dropDuplicates(POSITION + ["timestamp"])
    return both.dropDuplicates(POSITION)


def first_dead_letters(letters: DataFrame) -> DataFrame:
    """One dead letter per source position: the first by ``failed_at`` (then ``dlq_offset``)."""
    keys = ["source_topic", "source_partition", "source_offset"]
    rest = [c for c in letters.columns if c not in keys]
    first = F.min_by(F.struct(*rest), F.struct("failed_at", "dlq_offset"))
    return letters.groupBy(*keys).agg(first.alias("d")).select(*keys, *[F.col(f"d.{c}").alias(c) for c in rest])


def dead_letters_as_log(letters: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Dead letters as log records at their source position and original append time."""
    if not deduplicated:
        letters = first_dead_letters(letters)
    return letters.select(
        "key", "value",
        F.col("source_topic").alias("topic"),
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        F.col("ingest_time").alias("timestamp"),
    )


def stage_in_log_order(envelope: DataFrame, folder: str, slice_seconds: int = 86_400) -> list[str]:
    """Writes a stored log as one Parquet folder per ingest-time slice, oldest first.

    Read back with ``read_log_files(spark, folder, max_files_per_trigger=1,
    recursive=True)``, each slice becomes one micro-batch in log order, so a
    replay of stored records exercises watermarks and late drops the way the
    live topic would. The slices are written one after another (their file
    times give the order), one file per slice, so pick ``slice_seconds`` small
    enough for a slice to fit one task; the slice list comes from one small
    aggregate. Returns the written folders.
    """
    slot = F.floor(F.unix_micros("timestamp") / F.lit(slice_seconds * 1_000_000))
    keyed = envelope.select(*ENVELOPE_COLUMNS, slot.alias("_slice"))
    slices = [r["_slice"] for r in keyed.select("_slice").distinct().orderBy("_slice").collect()]
    written = []
    for i, s in enumerate(slices):
        path = f"{folder.rstrip('/')}/{i:06d}"
        (keyed.where(F.col("_slice") == s).drop("_slice").coalesce(1)
         .sortWithinPartitions("timestamp", "partition", "offset").write.parquet(path))
        written.append(path)
    return written
