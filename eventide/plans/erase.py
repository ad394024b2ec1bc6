"""Erasing accounts from the stored log archive, the dead letters and the clean events."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.config import run_folder
from eventide.functions.text import bytes_to_text
from eventide.operators import ingest
from eventide.schema import ARCHIVE_SCHEMA, CORRUPT_COLUMN, DEAD_LETTER_TABLE_SCHEMA, ENVELOPE_COLUMNS
from eventide.sources import events
from eventide.sources.tables import read_dead_letters, read_event_archive

_USER = f"e STRUCT<user_id: STRING>, {CORRUPT_COLUMN} STRING"


def with_owned(rows: DataFrame, accounts: Sequence[str]) -> DataFrame:
    """Adds ``owned``: whether a record (bytes ``key`` and ``value``) belongs to one of ``accounts``.

    It does if its key or its ``user_id`` is the account's id, or if it is not a JSON object and names the id anywhere.
    """
    texts = rows.select(*rows.columns, bytes_to_text("value").alias("_text"))
    parsed = texts.select("*", ingest.whole_object("_text", _USER).alias("_parsed"))
    named = reduce(lambda a, b: a | b, [F.contains("_text", F.lit(a)) for a in accounts], F.lit(False))
    owned = bytes_to_text("key").isin(*accounts) | F.col("_parsed.e.user_id").isin(*accounts) | (F.col("_parsed.e").isNull() & named)
    return parsed.select(*rows.columns, F.coalesce(owned, F.lit(False)).alias("owned"))


def erase_accounts(spark: SparkSession, accounts: Sequence[str], archive: str, letters: str, clean: str) -> list[str]:
    """Writes the three tables anew without the records of ``accounts``; each is the root of a table of ``sources.events``.

    Readers keep the rows they had until a table's new run is complete, so a failure leaves every table whole, and the job can
    be run again. Returns the folders of earlier runs. They still hold the accounts: delete them once nothing reads them.
    Clean events go with their log record, or by their own ``user_id``.
    """
    logged = with_owned(spark.read.schema(ARCHIVE_SCHEMA).parquet(events.newest_run(spark, archive)), accounts)
    rejected = with_owned(spark.read.schema(DEAD_LETTER_TABLE_SCHEMA).parquet(events.newest_run(spark, letters)), accounts)
    gone = logged.where("owned").select("partition", "offset").unionByName(
        rejected.where("owned").select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"))
    )
    kept = events.read_events(spark, clean, extra=True).where(~F.col("user_id").isin(*accounts)).join(gone, ["partition", "offset"], "left_anti")
    events.store_events(kept, clean)  # first: it is the archive that tells which events go
    events.store_run(logged.where("NOT owned").drop("owned").hint("rebalance", "ingest_date"), archive, "ingest_date")
    events.store_run(rejected.where("NOT owned").drop("owned"), letters)
    return [run for root in (archive, letters, clean) for run in events.complete_runs(spark, root)[:-1]]


def remaining(spark: SparkSession, archive: str, letters: str) -> DataFrame:
    """The records of both stored logs, ``store`` telling which; letters at their source position."""
    logged = spark.read.schema(ARCHIVE_SCHEMA).parquet(events.newest_run(spark, archive))
    rejected = spark.read.schema(DEAD_LETTER_TABLE_SCHEMA).parquet(events.newest_run(spark, letters))
    columns = ["store", "topic", "partition", "offset", "timestamp", "key", "value"]
    return logged.select(F.lit("event_archive").alias("store"), *ENVELOPE_COLUMNS).select(*columns).unionByName(rejected.select(
        F.lit("dead_letters").alias("store"), *[F.col(f"source_{c}").alias(c) for c in ("topic", "partition", "offset")],
        F.col("ingest_time").alias("timestamp"), "key", "value",
    ))


def erase_users(spark: SparkSession, tables: str, accounts: Sequence[str] = ("user_00000007",)) -> DataFrame:
    """Stores the archive, the dead letters and the clean events, erases ``accounts`` from them and returns the records that are left."""
    root = run_folder(spark, "erase_users")
    archive, letters, clean = (f"{root}/{name}" for name in ("archive", "dead_letters", "clean_events"))
    logged = read_event_archive(spark, tables)
    events.store_run(logged, archive, "ingest_date")
    events.store_run(read_dead_letters(spark, tables), letters)
    events.store_events(ingest.clean(logged.select(*ENVELOPE_COLUMNS)), clean)
    erase_accounts(spark, accounts, archive, letters, clean)
    return remaining(spark, archive, letters)
