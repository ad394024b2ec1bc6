"""Metrics over clean events against plain-Python versions in ``brute``."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from eventide.plans import batch

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def judged(data_dir):
    return brute.judge(pq.read_table(f"{data_dir}/{FOLDER}/raw_events.parquet").to_pylist())


@pytest.fixture(scope="module")
def clean(judged):
    return list(brute.clean(judged).values())


def _utc(ts):
    return brute.utc(ts)


def test_event_type_counts(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/{FOLDER}/raw_events.parquet").to_pylist()
    expected = Counter()
    for r in rows:
        rec = brute.parse_value(r["value"])
        if rec["malformed"]:
            continue
        t = brute.parse_ts(rec["ts"])
        if t is not None:
            expected[(brute.floor_to(t, 60), rec["event_type"])] += 1
    got = {(_utc(r.window_start), r.event_type): r["count"]
           for r in batch.event_type_counts(spark, f"{data_dir}/{FOLDER}").collect()}
    assert got == dict(expected)


def test_product_activity(spark, data_dir, clean):
    expected = brute.product_activity(clean)
    got = {(_utc(r.window_start), r.event_type, r.product_id): (r.n, r.total_price)
           for r in batch.product_activity(spark, f"{data_dir}/{FOLDER}").collect()}
    assert got == expected


def test_search_term_counts(spark, data_dir, clean):
    expected = Counter((brute.floor_to(e["event_time"], 3600), brute.term(e["query"]))
                       for e in clean if e["event_type"] == "search_query")
    got = {(_utc(r.window_start), r.term): r.n for r in batch.search_term_counts(spark, f"{data_dir}/{FOLDER}").collect()}
    assert got == dict(expected)


def test_funnel(spark, data_dir, clean):
    expected = brute.funnel(clean)
    got = [r.sessions for r in sorted(batch.funnel(spark, f"{data_dir}/{FOLDER}").collect(), key=lambda r: r.stage)]
    assert got == expected


def test_page_dwell(spark, data_dir, clean):
    expected = brute.page_dwell(clean)
    got = {r.event_id: r.dwell_ms for r in batch.page_dwell(spark, f"{data_dir}/{FOLDER}").collect()}
    assert got == expected


def test_late_events(spark, data_dir, judged):
    expected = brute.late_events(judged)
    got = {(r.partition, r.offset): _utc(r.watermark) for r in batch.late_events(spark, f"{data_dir}/{FOLDER}").collect()}
    assert got == expected


def test_session_summary(spark, data_dir, clean):
    expected = Counter()
    for e in clean:
        expected[(e["user_id"], e["session_id"])] += 1
    got = {(r.user_id, r.session_id): r.events for r in batch.session_summary(spark, f"{data_dir}/{FOLDER}").collect()}
    assert got == dict(expected)


def test_head_share(spark, data_dir, clean):
    counts = Counter(e["product_id"] for e in clean if e["event_type"] in ("cart_add", "favorite_add"))
    head = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    row = batch.product_head_share(spark, f"{data_dir}/{FOLDER}").collect()[0]
    assert (row.head_events, row.total_events) == (sum(n for _, n in head), sum(counts.values()))


def test_deduplicate_events_laws(spark, data_dir, judged):
    report = batch.deduplicate_events(spark, f"{data_dir}/{FOLDER}").collect()
    valid = [r for r in judged if not r["reasons"]]
    assert sum(r.copies for r in report) == len(valid)
    assert len(report) == len(brute.clean(judged))


def test_funnel_by_traffic_source(spark, data_dir, clean):
    expected = brute.funnel_by_source(clean)
    got = {(r.traffic_source, r.stage): r.sessions
           for r in batch.funnel_by_traffic_source(spark, f"{data_dir}/{FOLDER}").collect()}
    assert got == expected
