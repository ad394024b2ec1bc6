"""Dead letters, replay backfill and the encoder against plain-Python versions, at sf0.01."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

import brute
from eventide.plans import batch, refresh

FOLDER = "sf0.01"


def _letters(data_dir):
    rows = pq.read_table(f"{data_dir}/{FOLDER}/dead_letters.parquet").to_pylist()
    first = {}
    for r in rows:
        k = (r["source_topic"], r["source_partition"], r["source_offset"])
        if k not in first or (r["failed_at"], r["dlq_offset"]) < (first[k]["failed_at"], first[k]["dlq_offset"]):
            first[k] = r
    return first


def _as_log(letters):
    return [{"key": r["key"], "value": r["value"], "topic": r["source_topic"], "partition": r["source_partition"],
             "offset": r["source_offset"], "timestamp": r["ingest_time"]} for r in letters.values()]


def test_dead_letter_reason_summary(spark, data_dir):
    letters = _letters(data_dir)
    judged = {(r["topic"], r["partition"], r["offset"]): not r["reasons"] for r in brute.judge(_as_log(letters))}
    carried, valid = Counter(), Counter()
    for k, r in letters.items():
        for reason in set(r["reasons"]):
            carried[reason] += 1
            valid[reason] += judged[k]
    got = {r.old_reason: (r.dead_letters, r.now_valid) for r in
           batch.dead_letter_reason_summary(spark, f"{data_dir}/{FOLDER}").collect()}
    assert got == {k: (carried[k], valid[k]) for k in carried}


def test_dead_letter_redrive(spark, data_dir):
    expected = brute.clean(brute.judge(_as_log(_letters(data_dir))))
    got = {r.event_id: (r.partition, r.offset) for r in batch.dead_letter_redrive(spark, f"{data_dir}/{FOLDER}").collect()}
    assert got == {k: (v["partition"], v["offset"]) for k, v in expected.items()}


def test_backfill_event_counts(spark, data_dir):
    as_of = datetime(2024, 3, 8, tzinfo=timezone.utc)
    start = as_of - timedelta(days=7)
    seen = {}
    for table in ("event_archive", "raw_events"):
        for r in pq.read_table(f"{data_dir}/{FOLDER}/{table}.parquet").to_pylist():
            if start < brute.utc(r["timestamp"]) <= as_of:
                seen[(r["topic"], r["partition"], r["offset"])] = r
    clean = brute.clean(brute.judge(list(seen.values())))
    expected = Counter((brute.floor_to(e["event_time"], 3600), e["event_type"]) for e in clean.values())
    got = {(brute.utc(r.window_start), r.event_type): r["count"]
           for r in refresh.backfill_event_counts(spark, f"{data_dir}/{FOLDER}").collect()}
    assert got == dict(expected)


def test_backfill_twice_changes_nothing(spark, data_dir):
    from eventide.config import run_folder
    from eventide.sources import archive, results
    from eventide.sources.tables import read_event_archive, read_raw_events

    folder = f"{data_dir}/sf0.001"
    url = results.database_url_at(f"{run_folder(spark, 'test_backfill')}/db")
    replayed = archive.replay(read_event_archive(spark, folder), read_raw_events(spark, folder),
                              batch.REPLAY_AS_OF, batch.REPLAY_RETENTION)
    counts = batch.backfill_counts(replayed)
    results.upsert(counts, url, "hourly", ["window_start", "event_type"])
    first = sorted(results.read_table(spark, url, "hourly").collect())
    results.upsert(counts, url, "hourly", ["window_start", "event_type"])
    assert sorted(results.read_table(spark, url, "hourly").collect()) == first


def test_encoded_values_parse_back(spark, data_dir):
    from pyspark.sql import functions as F

    from eventide.operators import ingest

    folder = f"{data_dir}/{FOLDER}"
    clean = batch.clean_events(spark, folder)
    encoded = ingest.encode(clean).join(clean.select("event_id", "event_time"), "event_id")
    log = encoded.select("key", "value", F.lit("shop.events.clean").alias("topic"), F.lit(0).alias("partition"),
                         F.monotonically_increasing_id().alias("offset"), F.col("event_time").alias("timestamp"))
    prepared = ingest.prepare(log)
    assert prepared.where(F.size("reasons") > 0).count() == 0
    cols = [c for c in clean.columns if c not in ("ingest_time", "partition", "offset", "filters")]
    back = ingest.deduplicate(ingest.split_valid(prepared)[0]).select(*cols)
    assert back.exceptAll(clean.select(*cols)).count() == 0
    assert clean.select(*cols).exceptAll(back).count() == 0
