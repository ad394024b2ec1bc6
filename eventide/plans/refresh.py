"""Result-table jobs: keyed upserts, the replay backfill and the scheduled dashboard refresh."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.config import repeated_names_allowed, run_folder
from eventide.functions.time import utc_day
from eventide.operators import ingest, metrics, ranking, sessions, summaries
from eventide.plans import batch
from eventide.schema import ENVELOPE_COLUMNS, EXTRA_COLUMN
from eventide.sources import archive, events, keyed, results
from eventide.sources.tables import read_dead_letters, read_event_archive, read_raw_events, spread, stage


def product_activity_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upserts hourly product activity into its keyed table and returns the table."""
    run = run_folder(spark, "product_activity_upsert")
    url = f"{run}/results"
    results.upsert(batch.product_activity(spark, tables), url, "product_activity",
                   ["window_start", "event_type", "product_id"])
    return results.read_table(spark, url, "product_activity")


def backfill_event_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Replays seven days of archive and live records, counts clean events per hour and type,
    upserts the counts and returns the table. Running it twice changes nothing."""
    run = run_folder(spark, "backfill_event_counts")
    url = f"{run}/results"
    replayed = archive.replay(
        read_event_archive(spark, tables), read_raw_events(spark, tables),
        batch.REPLAY_AS_OF, batch.REPLAY_RETENTION,
    )
    results.upsert(batch.backfill_counts(replayed), url, "event_counts_hourly", ["window_start", "event_type"])
    return results.read_table(spark, url, "event_counts_hourly")


# Dashboard result tables: name -> (metric over clean events, key columns).
DASHBOARD_TABLES: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "event_type_counts": (lambda ev: metrics.event_counts(ev, metrics.MINUTE), ["window_start", "event_type"]),
    "product_activity": (metrics.product_activity, ["window_start", "event_type", "product_id"]),
    "top_cart_products": (
        lambda ev: ranking.top_products(metrics.product_activity(ev), "cart_add"), ["window_start", "rank"]),
    "top_favorite_products": (
        lambda ev: ranking.top_products(metrics.product_activity(ev), "favorite_add"), ["window_start", "rank"]),
    "search_term_counts": (metrics.search_counts, ["window_start", "term"]),
    "trending_terms": (
        lambda ev: ranking.trending_terms(ranking.term_growth(metrics.search_counts(ev))), ["window_start", "rank"]),
    "category_prices": (metrics.category_prices, ["window_start", "event_type", "category_id"]),
    "search_outcomes": (metrics.search_outcomes, ["window_start", "term", "min_price"]),
    "dwell_stats": (lambda ev: sessions.dwell_stats(sessions.page_dwell(ev)), ["window_start", "page_type"]),
    "session_summary": (metrics.session_summary, ["user_id", "session_id"]),
    "funnel": (sessions.funnel, ["stage"]),
    "audience": (metrics.audience, ["dimension", "value"]),
}


def store_log(raw: DataFrame, work: str) -> DataFrame:
    """Parses ``raw`` once and stores its clean events and dead letters below ``work``; returns the events table.

    A later run into the same folder replaces the events and adds its own dead letters.
    """
    clean, letters = batch.split_log(raw)
    letters.write.mode("append").parquet(f"{work}/dead_letters")
    events.store_events(clean, f"{work}/clean_events")
    return events.read_events(raw.sparkSession, f"{work}/clean_events")


def clean_events_table(spark: SparkSession, tables: str) -> DataFrame:
    """The clean events as every dashboard metric reads them: stored once, partitioned by event date."""
    return store_log(read_raw_events(spark, tables), run_folder(spark, "clean_events_table"))


def read_new_field(spark: SparkSession, tables: str) -> DataFrame:
    """The client's ``sdk``, which the event dictionary lacks, read from the stored events: no log record is parsed again."""
    root = run_folder(spark, "read_new_field")
    store_log(read_raw_events(spark, tables), root)
    return events.read_events(spark, f"{root}/clean_events", extra=True).select(
        "event_id",
        ingest.extra_member("sdk", "$.name", "string").alias("sdk_name"),
        ingest.extra_member("sdk", "$.build", "bigint").alias("sdk_build"),
    )


def settle_dead_letters(letters: DataFrame, events_root: str, quarantine: str) -> DataFrame:
    """Decides on every dead letter by the current rules and adds the readmitted ones to the events table.

    Letters of one source position are one record. It stays ``quarantined`` while it breaks a rule (written to
    ``quarantine`` with its bytes and current reasons), is ``readmitted`` if it is the first valid one with its event id
    and the table lacks that id, else a ``repeat``. Run again, it adds nothing.
    """
    spark, position = letters.sparkSession, ["topic", "partition", "offset"]
    stored = [*ingest.CLEAN_COLUMNS, EXTRA_COLUMN]
    with repeated_names_allowed(spark):
        records = ingest.with_extra(ingest.prepare(archive.dead_letters_as_log(letters)))
        judged = stage(records.select("topic", "key", "value", "reasons", *stored), "dead_letters")
    valid, rejected = ingest.split_valid(judged)
    firsts = valid.groupBy("event_id").agg(F.min(F.struct("ingest_time", "partition", "offset", "topic")).alias("at"))
    new = firsts.join(events.read_events(spark, events_root).select("event_id"), "event_id", "left_anti")
    new = stage(new.select(*[F.col(f"at.{c}").alias(c) for c in position], F.lit(True).alias("is_new")), "dead_letters")
    events.append_events(valid.join(new, position, "left_semi").select(*stored), events_root)
    rejected.select(*ingest.LETTER_COLUMNS).write.mode("overwrite").parquet(quarantine)
    counts = letters.groupBy(*[F.col(f"source_{c}").alias(c) for c in position]).agg(F.count(F.lit(1)).alias("letters"))
    outcome = F.when(F.size("reasons") > 0, "quarantined").when(F.col("is_new"), "readmitted").otherwise("repeat")
    return judged.join(new, position, "left").join(counts, position).select(
        *[F.col(c).alias(f"source_{c}") for c in position], "letters", outcome.alias("outcome"), "event_id", "reasons"
    )


def dead_letter_settlement(spark: SparkSession, tables: str) -> DataFrame:
    """Settles the dead-letter queue against the events of the archive and the live log."""
    run = run_folder(spark, "dead_letter_settlement")
    events.store_events(ingest.clean(batch.whole_log(spark, tables)), f"{run}/clean_events")
    return settle_dead_letters(read_dead_letters(spark, tables), f"{run}/clean_events", f"{run}/quarantine")


def count_once(log: DataFrame, folder: str, writer: str, batch_id: int) -> None:
    """Adds a batch of log records to the hourly activity stored below ``folder``, each event once for all time.

    An event counts unless its id was in an earlier batch, however long ago; being late is no reason to drop it. Table
    ``activity`` gets the sums of the new events alone; table ``seen`` keeps the ids. A batch that is delivered again,
    also after it failed half-way, changes nothing: the ids are stored only after the sums.
    """
    seen = f"{folder}/seen"
    events = ingest.clean(log, columns=ACTIVITY_COLUMNS)
    if keyed.exists(log.sparkSession, seen):
        events = events.join(keyed.read_keys(log.sparkSession, seen), "event_id", "left_anti")
    new = stage(events, "count_once")
    keyed.add(metrics.item_activity(new), f"{folder}/activity", ["window_start", "window_end", "event_type", "item"], writer, batch_id)
    keyed.upsert(new.select("event_id"), seen, ["event_id"], writer, batch_id)


# What the hourly activity needs of an event.
ACTIVITY_COLUMNS = ["event_id", "event_time", "event_type", "product_id", "page_type", "query", "price", "results_count", "engagement_ms"]


def settled_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly activity of products, search terms and pages, kept exact while the archive, each day of the log and the dead letters come in."""
    folder, live = run_folder(spark, "settled_metrics"), read_raw_events(spark, tables)
    day = utc_day("timestamp")
    days = [r.day for r in live.select(day.alias("day")).distinct().orderBy("day").collect()]
    batches = [read_event_archive(spark, tables).select(*ENVELOPE_COLUMNS)]
    starts = [datetime.combine(d, time(), timezone.utc) for d in days]
    # A log in order of time has a day in one file or two: without dealing it out anew, as few tasks would parse it.
    batches += [spread(live.where((F.col("timestamp") >= F.lit(s)) & (F.col("timestamp") < F.lit(s + timedelta(days=1))))) for s in starts]
    for n, log in enumerate([*batches, archive.dead_letters_as_log(read_dead_letters(spark, tables))]):
        count_once(log, folder, "settled_metrics", n)
    return keyed.read(spark, f"{folder}/activity")


def rolling_week(spark: SparkSession, tables: str) -> DataFrame:
    """Seven-day figures for every day, from summaries kept for each hour in table ``hourly_summaries``.

    A later run that summarises some hours anew replaces those. ``summaries.period_figures`` gives any other period.
    """
    events = stage(ingest.clean(batch.whole_log(spark, tables), columns=summaries.HOURLY_COLUMNS), "rolling_week")
    url = f"{run_folder(spark, 'rolling_week')}/results"
    results.upsert(summaries.hourly_summaries(events), url, "hourly_summaries", ["window_start"])
    return summaries.rolling_figures(results.read_table(spark, url, "hourly_summaries"))


def audience_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Users whom two devices or traffic sources share, from sketches kept for each day in table ``daily_audiences``."""
    events = batch.clean_events(spark, tables, summaries.DAILY_COLUMNS)
    url = f"{run_folder(spark, 'audience_overlap')}/results"
    results.upsert(summaries.daily_audiences(events), url, "daily_audiences", ["day", "dimension", "value"])
    return summaries.audience_overlap(results.read_table(spark, url, "daily_audiences"))


def refresh_dashboards(
    spark: SparkSession,
    raw: DataFrame,
    url: str,
    work: str,
    tables: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Cleans ``raw`` once, then upserts every dashboard table from the clean events.

    The clean events are stored once below ``work``, beside the dead letters, so
    each metric scans only the columns it needs instead of re-parsing the log.
    Returns one row per table with its row count after the refresh. ``properties`` hold a database's user and password.
    """
    clean = store_log(raw, work)
    counts = []
    for name, (metric, keys) in (tables or DASHBOARD_TABLES).items():
        results.upsert(metric(clean), url, name, keys, properties)
        counts.append(results.read_table(spark, url, name, properties).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def dashboard_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """One scheduled refresh of every dashboard table from the raw log in ``tables``."""
    run = run_folder(spark, "dashboard_refresh")
    url = f"{run}/results"
    return refresh_dashboards(spark, read_raw_events(spark, tables), url, f"{run}/work")
