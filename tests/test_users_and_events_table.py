"""Settling dead letters, the stored events table, live metrics and user segments."""

import json
from collections import Counter, defaultdict
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from eventide.config import run_folder
from eventide.operators import users
from eventide.plans import batch, refresh, streams
from eventide.sources import events, offsets
from eventide.sources.log import read_log
from eventide.sources.tables import read_committed_offsets, read_dead_letters
from test_replay_and_dead_letters import _as_log, _letters

FOLDER = "sf0.01"


def _judged(data_dir, table):
    return brute.judge(pq.read_table(f"{data_dir}/{FOLDER}/{table}.parquet").to_pylist())


def test_settlement_matches_plain_rules(spark, data_dir):
    known = {r["event_id"] for t in ("event_archive", "raw_events") for r in _judged(data_dir, t) if not r["reasons"]}
    judged = brute.judge(_as_log(_letters(data_dir)))
    firsts = {(r["partition"], r["offset"]) for k, r in brute.clean(judged).items() if k not in known}
    expected = {
        (r["partition"], r["offset"]): "quarantined" if r["reasons"] else "readmitted" if (r["partition"], r["offset"]) in firsts else "repeat"
        for r in judged
    }
    rows = refresh.dead_letter_settlement(spark, f"{data_dir}/{FOLDER}").collect()
    assert {(r.source_partition, r.source_offset): r.outcome for r in rows} == expected
    assert sum(r.letters for r in rows) == read_dead_letters(spark, f"{data_dir}/{FOLDER}").count()


def test_settling_twice_adds_nothing(spark, data_dir):
    folder, run = f"{data_dir}/sf0.001", run_folder(spark, "test_settlement")
    events.store_events(batch.clean_events(spark, folder), f"{run}/events")
    letters = read_dead_letters(spark, folder)
    before = events.read_events(spark, f"{run}/events").count()
    first = Counter(r.outcome for r in refresh.settle_dead_letters(letters, f"{run}/events", f"{run}/quarantine").collect())
    after = events.read_events(spark, f"{run}/events")
    assert first["readmitted"] > 0 and after.count() == before + first["readmitted"] == after.select("event_id").distinct().count()
    second = Counter(r.outcome for r in refresh.settle_dead_letters(letters, f"{run}/events", f"{run}/quarantine").collect())
    assert second["readmitted"] == 0 and second["quarantined"] == first["quarantined"] == spark.read.parquet(f"{run}/quarantine").count()
    assert events.read_events(spark, f"{run}/events").count() == before + first["readmitted"]


def test_a_run_replaces_the_events_table_and_a_failed_one_leaves_it(spark, data_dir):
    root = run_folder(spark, "test_events_table")
    clean = batch.clean_events(spark, f"{data_dir}/sf0.001")
    events.store_events(clean, root)
    events.store_events(clean.where("event_time < '2024-03-07'"), root)
    kept = events.read_events(spark, root)
    assert 0 < kept.count() < clean.count() and kept.where("event_date >= '2024-03-07'").isEmpty()
    with pytest.raises(Exception, match="stopped on purpose"):
        events.store_events(clean.withColumn("page_id", F.raise_error(F.lit("stopped on purpose")).cast("string")), root)
    assert events.read_events(spark, root).count() == kept.count()


def test_live_metrics_stay_within_the_clean_and_the_valid_events(spark, data_dir):
    judged = _judged(data_dir, "raw_events")
    valid = Counter()
    for r in judged:
        if not r["reasons"]:
            valid[brute.floor_to(r["event_time"], 3600), r["event_type"]] += 1
    got = defaultdict(int)
    for r in streams.live_metrics(spark, f"{data_dir}/{FOLDER}").collect():
        assert r.measured <= r.n
        got[brute.utc(r.window_start), r.event_type] += r.n
    assert all(n <= valid[k] for k, n in got.items())
    assert sum(got.values()) >= len(brute.clean(judged)) * 0.9


def test_segments_find_separate_groups(spark):
    # Made-up users in five groups that lie far apart.
    rows = [(f"u{g}-{n}", *[(n % 3 + 1) * (1000 if g == f else 1) for f in range(6)]) for g in range(5) for n in range(20)]
    got = users.user_segments(spark.createDataFrame(rows, ["user_id", *users.FEATURES])).collect()
    groups = defaultdict(set)
    for r in got:
        groups[r.user_id.split("-")[0]].add(r.segment)
    assert len(got) == 100 and sorted(s for g in groups.values() for s in g) == [1, 2, 3, 4, 5]


def test_equal_users_are_one_segment(spark):
    rows = [(f"u{n}", 1, 1, 1, 1, 1, 1) for n in range(7)]
    got = users.user_segments(spark.createDataFrame(rows, ["user_id", *users.FEATURES])).collect()
    assert len({r.segment for r in got}) == 1 and {r.distance for r in got} == {0.0}


def test_resume_offsets_list_every_partition(spark, data_dir):
    text = offsets.starting_offsets_json(read_committed_offsets(spark, f"{data_dir}/sf0.001"), partitions=8)
    starts = json.loads(text)["shop.events.raw"]
    assert list(starts) == [str(p) for p in range(8)] and starts["6"] == -2 and starts["0"] > 0


def test_log_reader_options():
    session = MagicMock()
    reader = session.readStream.format.return_value
    reader.option.return_value = reader
    read_log(session, "broker:9092", "shop.events.raw", "earliest", min_partitions=12)
    session.readStream.format.assert_called_once_with("kafka")
    assert dict(call.args for call in reader.option.call_args_list) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "shop.events.raw", "startingOffsets": "earliest",
        "failOnDataLoss": "false", "minPartitions": "12",
    }
