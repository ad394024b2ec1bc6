"""Streaming jobs over the log.

Transforms here take a streaming envelope (``read_log`` or ``read_log_files``)
and return streaming DataFrames; ``start_*`` functions attach a sink, a
checkpoint and a trigger and return the running ``StreamingQuery``. The same
operators as the batch jobs are used, so a stream with nothing late and no
repeats ends with the batch result.

Rules for composing them:

- Validation runs before the watermark, so a record dated in the future is
  rejected before it can advance the watermark and close open windows.
- Deduplication by ``event_id`` holds within the watermark delay.
- Rankings never look at a partial update batch: they rank closed windows
  (append mode) or the stored result table.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark import StorageLevel

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.config import TRIGGER_INTERVAL, WATERMARK_DELAY
from eventide.operators import ingest, metrics, ranking, sessions
from eventide.plans.batch import raw_timed
from eventide.schema import CLEAN_COLUMNS
from eventide.sources import results


@contextmanager
def kept(batch: DataFrame):
    """Keeps a micro-batch's rows (memory, then disk) while a sink reads them more than once.

    Without it every action on the batch DataFrame recomputes the whole
    micro-batch. Rows lost with an executor are recomputed from the batch's plan.
    """
    stored = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield stored
    finally:
        stored.unpersist()


def with_trigger(writer, trigger: str | dict):
    if isinstance(trigger, dict):
        return writer.trigger(**trigger)
    return writer.trigger(processingTime=trigger)


# --- the count per minute and type --------------------------------------------------------------------------

def raw_event_counts(log: DataFrame, window: str = metrics.MINUTE, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Records per event-time window and type, as sent: no validation, no dedup.

    A record counts when its value is a JSON object with a readable ``ts``.
    """
    rows = raw_timed(log).where(F.col("is_object") & F.col("event_time").isNotNull())
    return metrics.event_counts(rows.withWatermark("event_time", delay), window)


def start_event_type_counts(
    log: DataFrame,
    checkpoint: str | None = None,
    mode: str = "update",
    trigger: str | dict = TRIGGER_INTERVAL,
    sink: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Runs the count: events per minute and type, printed in full to the console.

    Without a ``checkpoint`` a restart starts over (the console is not a
    durable sink); pass one, or a ``sink`` function, for anything durable.
    """
    writer = raw_event_counts(log).writeStream.outputMode(mode)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("console").option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


# --- the clean path ----------------------------------------------------------------------------

def clean_stream(log: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Valid events, deduplicated by ``event_id`` within the watermark.

    Validation (including the future-time rule) comes before the watermark.
    """
    valid, _ = ingest.split_valid(ingest.prepare(log))
    watermarked = valid.withWatermark("event_time", delay)
    return watermarked.dropDuplicatesWithinWatermark(["event_id"]).select(*CLEAN_COLUMNS)


def rejected_stream(log: DataFrame) -> DataFrame:
    """Rejected records with original bytes, position and reasons; stateless."""
    return ingest.dead_letters(ingest.prepare(log))


def start_clean_events(
    log: DataFrame,
    valid_path: str,
    dead_letter_path: str,
    checkpoints: str,
    trigger: str | dict = TRIGGER_INTERVAL,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Writes valid events and dead letters to two append-only Parquet sinks.

    Each side is its own query with its own checkpoint folder below
    ``checkpoints``; the file sink commits each batch once, so a restart
    neither repeats nor loses records.
    """
    valid = (
        clean_stream(log).writeStream.format("parquet").outputMode("append")
        .option("path", valid_path).option("checkpointLocation", f"{checkpoints}/valid")
    )
    rejected = (
        rejected_stream(log).writeStream.format("parquet").outputMode("append")
        .option("path", dead_letter_path).option("checkpointLocation", f"{checkpoints}/dead_letters")
    )
    return with_trigger(valid, trigger).start(), with_trigger(rejected, trigger).start()


# --- metrics maintained in result tables -------------------------------------------------------

# Keyed result tables: name -> (metric over the clean stream, key columns).
CLEAN_METRICS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "event_type_counts": (lambda ev: metrics.event_counts(ev, metrics.MINUTE), ["window_start", "event_type"]),
    "product_activity": (metrics.product_activity, ["window_start", "event_type", "product_id"]),
    "search_term_counts": (metrics.search_counts, ["window_start", "term"]),
    "category_prices": (metrics.category_prices, ["window_start", "event_type", "category_id"]),
    "search_outcomes": (metrics.search_outcomes, ["window_start", "term", "min_price"]),
    "item_activity": (metrics.item_activity, ["window_start", "event_type", "item"]),
}


def upsert_batches(url: str, table: str, keys: list[str], properties: dict[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch's rows into ``table``.

    ``foreachBatch`` runs at least once per batch; the upsert overwrites per
    key, so a replayed batch leaves the table unchanged.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        with kept(batch) as rows:
            if not rows.isEmpty():
                results.upsert(rows, url, table, keys, properties, query_of(rows), batch_id)
    return sink


def query_of(batch: DataFrame) -> str | None:
    """The id of the streaming query that delivers ``batch``. It lives in the checkpoint, so a restart keeps it."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def start_upsert(
    stream: DataFrame,
    url: str,
    table: str,
    keys: list[str],
    checkpoint: str,
    trigger: str | dict = TRIGGER_INTERVAL,
    mode: str = "update",
    properties: dict[str, str] | None = None,
) -> StreamingQuery:
    """Maintains ``table`` from an aggregating stream: changed rows upserted per batch.

    ``properties`` hold a database's user and password.
    """
    writer = (
        stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batches(url, table, keys, properties))
    )
    return with_trigger(writer, trigger).start()


def start_live_metrics(
    log: DataFrame,
    url: str,
    dead_letter_path: str,
    checkpoints: str,
    trigger: str | dict = TRIGGER_INTERVAL,
    properties: dict[str, str] | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keeps the hourly activity of products, searches and pages current in table ``live_metrics`` of ``url``.

    The second query writes rejected records to ``dead_letter_path``. Both go on from ``checkpoints`` after a restart.
    """
    metric, keys = CLEAN_METRICS["item_activity"]
    rejected = (
        rejected_stream(log).writeStream.format("parquet").outputMode("append")
        .option("path", dead_letter_path).option("checkpointLocation", f"{checkpoints}/dead_letters")
    )
    upserts = start_upsert(metric(clean_stream(log)), url, "live_metrics", keys, f"{checkpoints}/metrics", trigger, properties=properties)
    return upserts, with_trigger(rejected, trigger).start()


def quality_report_stream(log: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Records per ingest hour and first broken rule, watermarked on ingest time."""
    prepared = ingest.prepare(log).withWatermark("ingest_time", delay)
    return metrics.quality_report(prepared)


def ingest_health_stream(log: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Records, bytes and lag per ingest hour and partition, watermarked on ingest time."""
    return metrics.ingest_health(raw_timed(log).withWatermark("ingest_time", delay))


def sessionize_stream(clean: DataFrame, gap: str = sessions.INACTIVITY_GAP) -> DataFrame:
    """Inactivity sessions; run in append mode, each session emitted once it closes."""
    return sessions.sessionize(clean, gap)


def ranked_closed_windows(
    url: str, table: str, event_type: str, k: int = 10
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` for append-mode product activity: ranks each closed window, upserts the ranks."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        with kept(batch) as rows:
            if not rows.isEmpty():
                ranks = ranking.top_products(rows, event_type, k)
                results.upsert(ranks, url, table, ["window_start", "rank"], None, query_of(rows), batch_id)
    return sink


def trending_from_table(
    url: str, counts_table: str, trending_table: str, k: int = 10
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` for append-mode term counts.

    Stores the closed windows' final counts, then ranks each closed window
    against the stored counts of the window before it.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        with kept(batch) as rows:
            if rows.isEmpty():
                return
            results.upsert(rows, url, counts_table, ["window_start", "term"])
            closed = rows.select("window_start", "window_end").distinct()
            span = closed.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).first()
            # Only the closed windows and the hour before them are read; the range
            # predicate is evaluated by the database, not after a full table read.
            stored = results.read_table(rows.sparkSession, url, counts_table).where(
                (F.col("window_start") >= F.lit(span["lo"]) - F.expr("INTERVAL 1 HOUR"))
                & (F.col("window_start") <= F.lit(span["hi"]))
            )
            growth = ranking.term_growth(stored).join(closed, ["window_start", "window_end"], "left_semi")
            results.upsert(ranking.trending_terms(growth, k), url, trending_table, ["window_start", "rank"])
    return sink
