"""The Spark ingest path against the record-by-record rules in ``brute``."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from eventide.operators import ingest
from eventide.plans import batch

FOLDERS = ["sf0.01", "odd"]


def _judged(data_dir, folder):
    rows = pq.read_table(f"{data_dir}/{folder}/raw_events.parquet").to_pylist()
    return brute.judge(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reasons_match(spark, data_dir, folder):
    judged = _judged(data_dir, folder)
    expected = {(r["topic"], r["partition"], r["offset"]): r["reasons"] for r in judged}
    got = {
        (r.topic, r.partition, r.offset): list(r.reasons)
        for r in batch.validate_events(spark, f"{data_dir}/{folder}").collect()
    }
    assert len(got) == len(expected)
    diff = [(k, expected[k], got.get(k)) for k in expected if expected[k] != got.get(k)]
    assert diff == []


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_events_match(spark, data_dir, folder):
    judged = _judged(data_dir, folder)
    expected = brute.clean(judged)
    got = {r.event_id: r for r in batch.clean_events(spark, f"{data_dir}/{folder}").collect()}
    assert set(got) == set(expected)
    for eid, e in expected.items():
        g = got[eid]
        assert (g.partition, g.offset) == (e["partition"], e["offset"])
        assert brute.utc(g.event_time) == e["event_time"] or g.event_time.replace(tzinfo=None) == e["event_time"].replace(tzinfo=None)
        for f in ("user_id", "session_id", "event_type", "page_type", "query", "category_id", "product_id"):
            assert getattr(g, f) == e[f], (eid, f)
        for f in ("price", "engagement_ms"):
            a, b = getattr(g, f), e[f]
            assert (a is None and b is None) or (a == b) or (math.isnan(a) and math.isnan(b))


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_record_lands_on_one_side(spark, data_dir, folder):
    prepared = batch.prepared(spark, f"{data_dir}/{folder}")
    valid, rejected = ingest.split_valid(prepared)
    raw = spark.read.parquet(f"{data_dir}/{folder}/raw_events.parquet")
    assert valid.count() + rejected.count() == raw.count()
    # The filter must see type errors too: nothing with a reason passes it.
    assert valid.where(F.size("reasons") > 0).count() == 0
    assert valid.where(F.col("type_error")).count() == 0


def test_first_reason_counts(spark, data_dir):
    judged = _judged(data_dir, "sf0.01")
    expected = Counter((r["reasons"] or ["ok"])[0] for r in judged)
    got = {r.first_reason: r.n for r in batch.quality_report(spark, f"{data_dir}/sf0.01")
           .groupBy("first_reason").agg(F.sum("messages").alias("n")).collect()}
    assert got == dict(expected)
