"""Streaming jobs run to the end of a Parquet copy of the log.

Each job reads ``raw_events.parquet`` in ``tables`` as a stream with the
envelope schema, runs the streaming query with an ``availableNow`` trigger
into its sink (a keyed result table or a Parquet folder, with a checkpoint,
below a fresh folder under the session's checkpoint root) and returns the
final contents of that sink. Against a live topic, use the ``start_*``
functions of ``eventide.streaming.jobs`` with ``read_log`` and a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.config import run_folder
from eventide.operators import metrics
from eventide.sources import archive, results
from eventide.sources.log import read_log_files
from eventide.streaming import dwell, jobs

AVAILABLE_NOW = {"availableNow": True}


def log_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The raw log as a stream, from the Parquet copy in ``tables``: one file or a folder of files.

    The pattern matches just that name. A stream takes no plain file path, but it takes a pattern.
    """
    return read_log_files(spark, f"{tables.rstrip('/')}/raw_events.parque[t]")


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def _to_table(
    spark: SparkSession, job: str, stream: DataFrame, keys: list[str], mode: str = "update"
) -> DataFrame:
    run = run_folder(spark, job)
    url = f"{run}/results"
    _finish(jobs.start_upsert(stream, url, "result", keys, f"{run}/checkpoint", AVAILABLE_NOW, mode))
    return _read_or_empty(spark, url, "result", stream.schema)


def event_type_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The count per minute and type in update mode; the result table holds the last count per key."""
    run = run_folder(spark, "event_type_counts_stream")
    url = f"{run}/results"
    sink = jobs.upsert_batches(url, "result", ["window_start", "event_type"])
    _finish(jobs.start_event_type_counts(log_stream(spark, tables), f"{run}/checkpoint", "update", AVAILABLE_NOW, sink))
    return _read_or_empty(spark, url, "result", RESULT_SCHEMAS["event_type_counts"])


def event_type_counts_complete(spark: SparkSession, tables: str) -> DataFrame:
    """The count in complete mode: every window re-emitted each trigger."""
    stream = jobs.raw_event_counts(log_stream(spark, tables))
    return _to_table(spark, "event_type_counts_complete", stream, ["window_start", "event_type"], "complete")


def event_type_counts_append(spark: SparkSession, tables: str) -> DataFrame:
    """The count in append mode: each window emitted once, when it closes."""
    stream = jobs.raw_event_counts(log_stream(spark, tables))
    return _to_table(spark, "event_type_counts_append", stream, ["window_start", "event_type"], "append")


def clean_events_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The streaming clean path; returns the valid-events sink."""
    run = run_folder(spark, "clean_events_stream")
    valid_q, dead_q = jobs.start_clean_events(
        log_stream(spark, tables), f"{run}/valid", f"{run}/dead_letters", f"{run}/checkpoints", AVAILABLE_NOW
    )
    _finish(valid_q)
    _finish(dead_q)
    return spark.read.parquet(f"{run}/valid")


def _clean_metric(spark: SparkSession, tables: str, name: str, job: str) -> DataFrame:
    metric, keys = jobs.CLEAN_METRICS[name]
    return _to_table(spark, job, metric(jobs.clean_stream(log_stream(spark, tables))), keys)


def clean_event_type_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    return _clean_metric(spark, tables, "event_type_counts", "clean_event_type_counts_stream")


def product_activity_stream(spark: SparkSession, tables: str) -> DataFrame:
    return _clean_metric(spark, tables, "product_activity", "product_activity_stream")


def search_term_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    return _clean_metric(spark, tables, "search_term_counts", "search_term_counts_stream")


def category_prices_stream(spark: SparkSession, tables: str) -> DataFrame:
    return _clean_metric(spark, tables, "category_prices", "category_prices_stream")


def search_outcomes_stream(spark: SparkSession, tables: str) -> DataFrame:
    return _clean_metric(spark, tables, "search_outcomes", "search_outcomes_stream")


def live_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly activity per product, search term and page type, with rejected records set aside."""
    run = run_folder(spark, "live_metrics")
    log = log_stream(spark, tables)
    for query in jobs.start_live_metrics(log, f"{run}/results", f"{run}/dead_letters", f"{run}/checkpoints", AVAILABLE_NOW):
        _finish(query)
    return _read_or_empty(spark, f"{run}/results", "live_metrics", metrics.item_activity(jobs.clean_stream(log)).schema)


def live_page_dwell(spark: SparkSession, tables: str) -> DataFrame:
    """Dwell of every page view, settled as its session goes on; beside it, the mean per hour and page type is kept."""
    run = run_folder(spark, "live_page_dwell")
    clean = jobs.clean_stream(log_stream(spark, tables))
    _finish(dwell.start_live_dwell(clean, f"{run}/results", f"{run}/checkpoint", AVAILABLE_NOW))
    return _read_or_empty(spark, f"{run}/results", "page_dwell", dwell.live_dwell(clean).schema)


def sessionize_stream(spark: SparkSession, tables: str) -> DataFrame:
    stream = jobs.sessionize_stream(jobs.clean_stream(log_stream(spark, tables)))
    return _to_table(spark, "sessionize_stream", stream, ["user_id", "session_id", "session_start"], "append")


def quality_report_stream(spark: SparkSession, tables: str) -> DataFrame:
    stream = jobs.quality_report_stream(log_stream(spark, tables))
    return _to_table(spark, "quality_report_stream", stream, ["window_start", "first_reason"])


def ingest_health_stream(spark: SparkSession, tables: str) -> DataFrame:
    stream = jobs.ingest_health_stream(log_stream(spark, tables))
    return _to_table(spark, "ingest_health_stream", stream, ["window_start", "partition"])


def top_cart_products_stream(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "top_cart_products_stream")
    url = f"{run}/results"
    activity = metrics.product_activity(jobs.clean_stream(log_stream(spark, tables)))
    writer = (
        activity.writeStream.outputMode("append").option("checkpointLocation", f"{run}/checkpoint")
        .foreachBatch(jobs.ranked_closed_windows(url, "result", "cart_add", 10)).trigger(availableNow=True)
    )
    _finish(writer.start())
    return _read_or_empty(spark, url, "result", RESULT_SCHEMAS["top_cart_products"])


def trending_terms_stream(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "trending_terms_stream")
    url = f"{run}/results"
    counts = metrics.search_counts(jobs.clean_stream(log_stream(spark, tables)))
    writer = (
        counts.writeStream.outputMode("append").option("checkpointLocation", f"{run}/checkpoint")
        .foreachBatch(jobs.trending_from_table(url, "term_counts", "result", 10)).trigger(availableNow=True)
    )
    _finish(writer.start())
    return _read_or_empty(spark, url, "result", RESULT_SCHEMAS["trending_terms"])


def _read_or_empty(spark: SparkSession, url: str, table: str, schema) -> DataFrame:
    # A result table is created by its first non-empty batch; a run that emits
    # nothing leaves none, which reads as an empty result.
    if results.table_exists(spark, url, table):
        return results.read_table(spark, url, table)
    return spark.createDataFrame([], schema)


RESULT_SCHEMAS = {
    "event_type_counts": "window_start TIMESTAMP, window_end TIMESTAMP, event_type STRING, count BIGINT",
    "top_cart_products": "window_start TIMESTAMP, window_end TIMESTAMP, rank INT, product_id STRING, "
                         "n BIGINT, total_price DECIMAL(18,2)",
    "trending_terms": "window_start TIMESTAMP, window_end TIMESTAMP, rank INT, term STRING, n BIGINT, "
                      "prev_n BIGINT, delta BIGINT",
}


def raw_archive_write(spark: SparkSession, tables: str) -> DataFrame:
    """Archives the log exactly once per record, partitioned by ingest date; returns the archive."""
    run = run_folder(spark, "raw_archive_write")
    _finish(archive.start_archive(log_stream(spark, tables), f"{run}/archive", f"{run}/checkpoint"))
    return archive.read_archive(spark, f"{run}/archive")
