"""Operators that follow the log's append order: repeats, first copies and lateness.

Log order is ``(ingest_time, partition, offset)``. A global running value in
that order would need one task; here the log is cut into ranges of about equally
many rows: each range's maximum is an aggregate, the prefix over ranges is a window
over one row for each, and only the running value inside a range is a
sorted window, partitioned by range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.config import WATERMARK_DELAY
from eventide.functions.time import utc_day
from eventide.operators.ingest import LOG_ORDER
from eventide.operators.metrics import HOUR, seconds_between, windowed
from eventide.sources.tables import stage


def in_ranges(rows: DataFrame, ranges: int | None = None) -> DataFrame:
    """Adds ``log_range``: the number of the stretch of the log that a row lies in.

    Stretches follow each other in log order and hold about equally many rows, however uneven the traffic is. There are
    as many as shuffle partitions unless ``ranges`` says otherwise. Staged, because a second run may cut elsewhere.
    """
    cut = rows.repartitionByRange(ranges, *LOG_ORDER) if ranges else rows.repartitionByRange(*LOG_ORDER)
    return stage(cut.withColumn("log_range", F.spark_partition_id()), "log_ranges")


def with_watermark_before(ranged: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Adds ``watermark``: the largest ``event_time`` strictly earlier in log order, minus ``delay``, to rows of ``in_ranges``.

    Null for the first record. This is the watermark an event-time stream
    would hold if it advanced after every record.
    """
    per_range = ranged.groupBy("log_range").agg(F.max("event_time").alias("range_max"))
    before = Window.orderBy("log_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_range.select("log_range", F.max("range_max").over(before).alias("prior_max"))
    inside = Window.partitionBy("log_range").orderBy(*LOG_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    running = ranged.withColumn("inner_max", F.max("event_time").over(inside))
    out = running.join(prefix, "log_range", "left")
    latest = F.greatest("prior_max", "inner_max")
    return out.withColumn("watermark", latest - F.expr(f"INTERVAL {delay}")).drop(
        "log_range", "prior_max", "inner_max"
    )


def late_events(valid: DataFrame, delay: str = WATERMARK_DELAY, window: str = "1 minute", ranges: int | None = None) -> DataFrame:
    """Valid records whose ``window`` ends at or before the watermark left by earlier records.

    The columns it needs are staged first, so that looking for the bounds of the ranges doesn't parse the log again.
    """
    narrow = stage(valid.select("partition", "offset", "event_id", "event_time", "ingest_time"), "late_events")
    marked = with_watermark_before(in_ranges(narrow, ranges), delay)
    window_end = F.window("event_time", window).end
    late = marked.where(window_end <= F.col("watermark"))
    return late.select(
        "partition", "offset", "event_id", "event_time", "ingest_time", "watermark",
        seconds_between("watermark", "event_time").alias("lateness_s"),
    )


def late_record_drops(late: DataFrame, window: str = HOUR) -> DataFrame:
    """Late records per ingest-time window, with their largest and mean lateness."""
    return windowed(late, "ingest_time", window, [], {
        "late_records": F.count(F.lit(1)),
        "max_lateness_s": F.max("lateness_s"),
        "mean_lateness_s": F.avg("lateness_s"),
    })


def dedup_report(valid: DataFrame) -> DataFrame:
    """Per ``event_id``: how many valid copies arrived and the position of the one kept."""
    first = F.min_by(F.struct(*LOG_ORDER), F.struct(*LOG_ORDER))
    out = valid.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies"), first.alias("k"))
    return out.select(
        "event_id", "copies",
        F.col("k.partition").alias("kept_partition"),
        F.col("k.offset").alias("kept_offset"),
        F.col("k.ingest_time").alias("kept_ingest_time"),
    )


def duplicate_report(valid: DataFrame) -> DataFrame:
    """Per UTC day of ingest: valid records, first copies, repeats and byte-identical repeats.

    Records are counted per ``event_id``, digest of the value and day; the first copy of each id
    then meets the counts of its own bytes, so an id that many different events share
    is never one group of a join.
    """
    copies = stage(valid.groupBy("event_id", F.sha2("value", 256).alias("digest"), utc_day("ingest_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*LOG_ORDER)).alias("at")
    ), "duplicate_report")
    first = copies.groupBy("event_id").agg(F.min(F.struct("at", "digest", "day")).alias("first"))
    first = first.select("event_id", "first.digest", F.col("first.day").alias("first_day"))
    same_bytes = F.col("first_day").isNotNull()
    firsts = F.count_if(F.col("first_day") == F.col("day"))
    out = copies.join(first, ["event_id", "digest"], "left").groupBy("day").agg(
        F.sum("n").alias("valid_records"),
        firsts.alias("first_copies"),
        (F.coalesce(F.sum(F.when(same_bytes, F.col("n"))), F.lit(0)) - firsts).alias("identical_repeats"),
    )
    return out.select(
        "day", "valid_records", "first_copies",
        (F.col("valid_records") - F.col("first_copies")).alias("repeats"), "identical_repeats",
    )
