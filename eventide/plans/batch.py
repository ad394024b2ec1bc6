"""Batch jobs over a folder of the shop's tables.

Each job takes ``(spark, tables)``, where ``tables`` is a folder holding
``raw_events.parquet`` and the other tables, and returns a DataFrame; nothing
is collected. Jobs that write (upserts, archives) write below the session's
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.config import CLEAN_TOPIC, repeated_names_allowed
from eventide.functions.time import parse_event_time, utc_day
from eventide.operators import alerts, fields, ingest, journeys, log_order, metrics, ranking, recommend, sessions, users
from eventide.schema import CORRUPT_COLUMN, ENVELOPE_COLUMNS, EXTRA_COLUMN
from eventide.sources import archive, offsets
from eventide.sources.tables import (
    read_committed_offsets,
    read_dead_letters,
    read_event_archive,
    read_raw_events,
    stage,
)

# The replay window of the backfill: seven days of retention ending at this instant.
REPLAY_AS_OF = datetime(2024, 3, 8, tzinfo=timezone.utc)
REPLAY_RETENTION = "7 days"

_NARROW = "e STRUCT<ts: STRING, event_type: STRING>, corrupt_record STRING"


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_raw_events(spark, tables)


def prepared(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw record decoded, parsed, repaired, timed and validated."""
    return ingest.prepare(_raw(spark, tables))


def clean_events(spark: SparkSession, tables: str, columns: list[str] | None = None) -> DataFrame:
    """Valid, deduplicated events: the base table of every metric.

    Reports pass the ``columns`` they read, so the deduplication shuffle
    carries only those (plus ``event_id``).
    """
    return ingest.clean(_raw(spark, tables), columns=columns)


# Columns each report reads from the clean events.
_TIME_TYPE = ["event_time", "event_type"]
_SESSION = ["user_id", "session_id", "event_time", "event_type"]


def raw_timed(envelope: DataFrame) -> DataFrame:
    """Records with ``event_type`` and ``event_time`` read from a two-field schema.

    Used by the unvalidated counts, which only need those two fields and
    whether the value is a JSON object; the narrow schema lets the parser skip
    everything else.
    """
    parsed = ingest.decode(envelope).select("*", ingest.whole_object("value_text", _NARROW).alias("parsed")).select("*", "parsed.e")
    is_object = F.col("e").isNotNull()
    return parsed.select(
        "topic", "partition", "offset", "ingest_time", "value",
        F.when(is_object, F.col("e.event_type")).alias("event_type"),
        F.explode(F.array(F.when(is_object, parse_event_time(F.col("e.ts"))))).alias("event_time"),
        is_object.alias("is_object"),
    )


# --- the unvalidated count -------------------------------------------------------------------------

def event_type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Raw events per 1-minute event-time window and type, without validation or dedup."""
    rows = raw_timed(_raw(spark, tables)).where(F.col("is_object") & F.col("event_time").isNotNull())
    return metrics.event_counts(rows, metrics.MINUTE)


# --- ingest steps as tables ---------------------------------------------------------------------

def decode_envelope(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.decode(_raw(spark, tables)).select(
        "topic", "partition", "offset", "ingest_time", "key_text", "value_text"
    )


def parse_events(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.parse(ingest.decode(_raw(spark, tables))).select(*ingest.parsed_columns())


def event_time_parse(spark: SparkSession, tables: str) -> DataFrame:
    parsed = ingest.parse(ingest.decode(_raw(spark, tables)))
    return parsed.select("topic", "partition", "offset", "ts", parse_event_time("ts").alias("event_time"))


def normalize_events(spark: SparkSession, tables: str) -> DataFrame:
    out = ingest.normalize(ingest.parse(ingest.decode(_raw(spark, tables))))
    return out.select("topic", "partition", "offset", "event_type", "page_type", "query", "category_id")


def validate_events(spark: SparkSession, tables: str) -> DataFrame:
    return prepared(spark, tables).select("topic", "partition", "offset", "reasons")


def dead_letter_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.dead_letters(prepared(spark, tables))


def cart_add_events(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.of_type(clean_events(spark, tables, ingest.COMMON_FIELDS + ["event_type"] + ingest.VARIANT_FIELDS["cart_add"]), "cart_add")


def search_min_price(spark: SparkSession, tables: str) -> DataFrame:
    rows = metrics.with_term(clean_events(spark, tables, _TIME_TYPE + ["query", "filters"]))
    return rows.select("event_id", "event_time", "term", ingest.filter_value("min_price").alias("min_price"))


def encode_events(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.encode(clean_events(spark, tables))


def republish_clean_events(spark: SparkSession, tables: str) -> DataFrame:
    """The records published to the clean topic (see ``eventide.sources.log.write_log``)."""
    return encode_events(spark, tables).select(F.lit(CLEAN_TOPIC).alias("topic"), "key", "value")


def deduplicate_events(spark: SparkSession, tables: str) -> DataFrame:
    valid, _ = ingest.split_valid(prepared(spark, tables))
    return log_order.dedup_report(valid)


def duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    valid, _ = ingest.split_valid(prepared(spark, tables))
    return log_order.duplicate_report(valid)


def late_events(spark: SparkSession, tables: str) -> DataFrame:
    valid, _ = ingest.split_valid(prepared(spark, tables))
    return log_order.late_events(valid)


def late_record_drops(spark: SparkSession, tables: str) -> DataFrame:
    return log_order.late_record_drops(late_events(spark, tables))


# --- metrics over clean events ------------------------------------------------------------------

def product_activity(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.product_activity(clean_events(spark, tables, _TIME_TYPE + ["product_id", "price"]))


def search_term_counts(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.search_counts(clean_events(spark, tables, _TIME_TYPE + ["query"]))


def category_prices(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.category_prices(clean_events(spark, tables, _TIME_TYPE + ["category_id", "price"]))


def search_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.search_outcomes(clean_events(spark, tables, _TIME_TYPE + ["query", "filters", "results_count"]))


def page_dwell(spark: SparkSession, tables: str) -> DataFrame:
    return sessions.page_dwell(clean_events(spark, tables, _SESSION + ["page_type", "engagement_ms"]))


def dwell_stats(spark: SparkSession, tables: str) -> DataFrame:
    return sessions.dwell_stats(page_dwell(spark, tables))


def dwell_stats_approx(spark: SparkSession, tables: str) -> DataFrame:
    return sessions.dwell_stats_approx(page_dwell(spark, tables))


def session_summary(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.session_summary(clean_events(spark, tables, _SESSION + ["price"]))


def sessionize(spark: SparkSession, tables: str) -> DataFrame:
    return sessions.sessionize_table(clean_events(spark, tables, _SESSION + ["price"]))


def funnel(spark: SparkSession, tables: str) -> DataFrame:
    return sessions.funnel(clean_events(spark, tables, _SESSION + ["traffic_source"]))


def funnel_by_traffic_source(spark: SparkSession, tables: str) -> DataFrame:
    return sessions.funnel_by_source(clean_events(spark, tables, _SESSION + ["traffic_source"]))


def funnel_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """The view, search, cart funnel per UTC day of each session's start."""
    return sessions.funnel_by_day(clean_events(spark, tables, _SESSION + ["traffic_source"]))


def cart_value_by_traffic_source(spark: SparkSession, tables: str) -> DataFrame:
    summary = metrics.session_summary(clean_events(spark, tables, _SESSION + ["price", "traffic_source"]), with_source=True)
    out = summary.groupBy(utc_day("session_start").alias("day"), "traffic_source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("cart_adds") > 0).alias("sessions_with_cart"),
        F.sum("cart_value").cast("decimal(18,2)").alias("cart_value"),
    )
    return out


def audience(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.audience(clean_events(spark, tables, ["user_id", *metrics.AUDIENCE_DIMENSIONS]))


def audience_approx(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.audience_approx(clean_events(spark, tables, ["user_id", *metrics.AUDIENCE_DIMENSIONS]))


def daily_active_users(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.daily_active_users(clean_events(spark, tables, ["event_time", "device_os", "user_id"]))


def lateness_by_client(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.lateness_by_client(clean_events(spark, tables, ["app_version", "device_os", "ingest_time", "event_time"]))


def product_head_share(spark: SparkSession, tables: str) -> DataFrame:
    rows = clean_events(spark, tables, ["event_type", "product_id"]).where(F.col("event_type").isin(*metrics.PRODUCT_TYPES))
    return ranking.head_share(rows, "product_id", 50)


def term_head_share(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.head_share(metrics.with_term(clean_events(spark, tables, ["event_type", "query"])), "term", 50)


def top_cart_products(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.top_products(product_activity(spark, tables), "cart_add", 10)


def top_favorite_products(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.top_products(product_activity(spark, tables), "favorite_add", 10)


def term_growth(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.term_growth(search_term_counts(spark, tables))


def trending_terms(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.trending_terms(term_growth(spark, tables), 10)


def zero_result_terms(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.zero_result_terms(metrics.with_term(clean_events(spark, tables, _TIME_TYPE + ["query", "results_count"])), 10)


def search_to_cart(spark: SparkSession, tables: str) -> DataFrame:
    return journeys.search_to_cart(clean_events(spark, tables, _SESSION + ["query", "price"]))


def related_products(spark: SparkSession, tables: str) -> DataFrame:
    return journeys.related_products(clean_events(spark, tables, ["user_id", "session_id", "event_type", "product_id"]))


def user_flow(spark: SparkSession, tables: str) -> DataFrame:
    return journeys.user_flow(clean_events(spark, tables, _SESSION + ["page_type"]))


# --- users, over the archive and the live log as one ----------------------------------------------

def whole_log(spark: SparkSession, tables: str) -> DataFrame:
    """Archived and live records."""
    return read_event_archive(spark, tables).select(*ENVELOPE_COLUMNS).unionByName(_raw(spark, tables))


def user_profile(spark: SparkSession, tables: str) -> DataFrame:
    return users.user_profile(ingest.clean(whole_log(spark, tables), columns=users.PROFILE_COLUMNS))


def user_segments(spark: SparkSession, tables: str) -> DataFrame:
    return users.user_segments(user_profile(spark, tables))


def retention_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    return users.retention_cohorts(ingest.clean(whole_log(spark, tables), columns=["user_id", "event_time"]))


def price_drop_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Users to tell that a product they favorited has become cheaper."""
    return journeys.price_drops(ingest.clean(whole_log(spark, tables), columns=["user_id", "event_type", "product_id", "price", "event_time"]))


# Recommendations learn from what came before; later events show how good they are.
LEARN_UNTIL = datetime(2024, 3, 15, tzinfo=timezone.utc)
WISH_COLUMNS = ["user_id", "session_id", "event_type", "product_id", "event_time"]


def user_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Ten products for each user; ``recommend.hits`` counts those that they wanted later."""
    events = ingest.clean(whole_log(spark, tables), columns=WISH_COLUMNS)
    return recommend.recommendations(events.where(F.col("event_time") < F.lit(LEARN_UNTIL)))


# --- data quality over raw records --------------------------------------------------------------

def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.quality_report(prepared(spark, tables))


def field_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return fields.field_inventory(ingest.decode(_raw(spark, tables)))


def log_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return alerts.log_alerts(ingest.prepare(whole_log(spark, tables)))


def ingest_health(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.ingest_health(raw_timed(_raw(spark, tables)))


def reject_rate_by_app_version(spark: SparkSession, tables: str) -> DataFrame:
    rows = prepared(spark, tables).select("app_version", F.try_element_at("reasons", F.lit(1)).alias("reason"))
    rejected = F.col("reason").isNotNull()
    out = rows.groupBy("app_version", "reason").agg(F.count(F.lit(1)).alias("n")).groupBy("app_version").agg(
        F.sum("n").alias("messages"),
        F.coalesce(F.sum(F.when(rejected, F.col("n"))), F.lit(0)).alias("rejected"),
        F.min(F.when(rejected, F.struct(-F.col("n"), "reason")))["reason"].alias("top_reason"),
    )
    return out.select(
        "app_version", "messages", "rejected",
        (F.col("rejected") / F.col("messages")).alias("reject_share"), "top_reason",
    )


def busiest_keys(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.busiest_keys(ingest.decode(_raw(spark, tables)), 10)


# --- dead letters ---------------------------------------------------------------------------------

def _dead_letters_as_log(spark: SparkSession, tables: str) -> DataFrame:
    return archive.dead_letters_as_log(read_dead_letters(spark, tables))


def dead_letter_reason_summary(spark: SparkSession, tables: str) -> DataFrame:
    letters = archive.first_dead_letters(read_dead_letters(spark, tables))
    judged = ingest.prepare(archive.dead_letters_as_log(letters, deduplicated=True))
    now_valid = judged.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.col("topic").alias("source_topic"), (F.size("reasons") == 0).alias("now_valid"),
    )
    rows = letters.select(
        "source_topic", "source_partition", "source_offset", F.explode(F.array_distinct("reasons")).alias("old_reason")
    ).join(now_valid, ["source_topic", "source_partition", "source_offset"])
    out = rows.groupBy("old_reason").agg(
        F.count(F.lit(1)).alias("dead_letters"), F.count_if("now_valid").alias("now_valid")
    )
    return out.select("old_reason", "dead_letters", "now_valid",
                      (F.col("now_valid") / F.col("dead_letters")).alias("now_valid_share"))


def dead_letter_redrive(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.clean(_dead_letters_as_log(spark, tables))


# --- log positions, archive and replay ------------------------------------------------------------

def resume_from_committed_offsets(spark: SparkSession, tables: str) -> DataFrame:
    return offsets.resume(_raw(spark, tables), read_committed_offsets(spark, tables))


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    return offsets.consumer_lag(_raw(spark, tables), read_committed_offsets(spark, tables))


def archive_replay(spark: SparkSession, tables: str) -> DataFrame:
    return archive.replay(
        read_event_archive(spark, tables), _raw(spark, tables), REPLAY_AS_OF, REPLAY_RETENTION
    ).select(*ENVELOPE_COLUMNS)


def backfill_counts(replayed: DataFrame) -> DataFrame:
    """Hourly valid, deduplicated event counts per type from replayed log records."""
    return metrics.event_counts(ingest.clean(replayed, columns=["event_time", "event_type"]), metrics.HOUR)


def split_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean events, with their undocumented members as ``extra``, and the dead letters of a log that is parsed once."""
    columns = [*ingest.CLEAN_COLUMNS, EXTRA_COLUMN]
    with repeated_names_allowed(raw.sparkSession):
        staged = stage(ingest.sides(ingest.with_extra(ingest.prepare(raw)), columns), "clean_log")
    valid = staged.where(F.col("event").isNotNull()).select("event.*")
    letters = staged.where(F.col("letter").isNotNull()).select("letter.*")
    return ingest.deduplicate(valid, columns=columns).select(*columns), letters


def run_clean_job(spark: SparkSession, tables: str, valid_path: str, dead_letter_path: str) -> tuple[int, int]:
    """The batch clean path as one job: writes the valid events table and the dead letters.

    Every raw record lands on exactly one side. The parsed records are staged once on shared
    storage and both sides are written from there. Returns the row counts of the two outputs.
    """
    events, letters = split_log(_raw(spark, tables))
    events.write.mode("overwrite").parquet(valid_path)
    letters.write.mode("overwrite").parquet(dead_letter_path)
    return spark.read.parquet(valid_path).count(), spark.read.parquet(dead_letter_path).count()
