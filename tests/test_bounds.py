"""Approximate and streaming jobs against the bounds they promise, at sf0.01."""

from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

import brute
from eventide.plans import batch, streams

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def judged(data_dir):
    return brute.judge(pq.read_table(f"{data_dir}/{FOLDER}/raw_events.parquet").to_pylist())


def _log_order(rows):
    return sorted(rows, key=lambda r: (r["ingest_time"], r["partition"], r["offset"]))


def _lower_rows(judged):
    """Clean rows whose event time is later than the watermark left by earlier valid records."""
    clean = brute.clean(judged)
    first_pos = {(r["partition"], r["offset"]) for r in clean.values()}
    out, running = [], None
    for r in _log_order([r for r in judged if not r["reasons"]]):
        if (r["partition"], r["offset"]) in first_pos:
            if running is None or r["event_time"] > running - timedelta(minutes=10):
                out.append(r)
        running = r["event_time"] if running is None else max(running, r["event_time"])
    return out


def _check(got: dict, lower: Counter, upper: Counter):
    for k, n in got.items():
        assert lower.get(k, 0) <= n <= upper.get(k, 0), k
    assert set(got) <= set(upper)


def test_product_activity_stream(spark, data_dir, judged):
    def key(r):
        return (brute.floor_to(r["event_time"], 3600), r["event_type"], r["product_id"])
    kinds = ("cart_add", "favorite_add")
    upper = Counter(key(r) for r in judged if not r["reasons"] and r["event_type"] in kinds)
    lower = Counter(key(r) for r in _lower_rows(judged) if r["event_type"] in kinds)
    got = {(brute.utc(r.window_start), r.event_type, r.product_id): r.n
           for r in streams.product_activity_stream(spark, f"{data_dir}/{FOLDER}").collect()}
    _check(got, lower, upper)


def test_search_term_counts_stream(spark, data_dir, judged):
    def key(r):
        return (brute.floor_to(r["event_time"], 3600), brute.term(r["query"]))
    upper = Counter(key(r) for r in judged if not r["reasons"] and r["event_type"] == "search_query")
    lower = Counter(key(r) for r in _lower_rows(judged) if r["event_type"] == "search_query")
    got = {(brute.utc(r.window_start), r.term): r.n
           for r in streams.search_term_counts_stream(spark, f"{data_dir}/{FOLDER}").collect()}
    _check(got, lower, upper)


def test_clean_event_type_counts_stream(spark, data_dir, judged):
    def key(r):
        return (brute.floor_to(r["event_time"], 60), r["event_type"])
    upper = Counter(key(r) for r in judged if not r["reasons"])
    lower = Counter(key(r) for r in _lower_rows(judged))
    got = {(brute.utc(r.window_start), r.event_type): r["count"]
           for r in streams.clean_event_type_counts_stream(spark, f"{data_dir}/{FOLDER}").collect()}
    _check(got, lower, upper)


def test_raw_event_type_counts_stream(spark, data_dir, judged):
    qualifying = [r for r in judged if not r["malformed"] and r["event_time"] is not None]
    upper = Counter((brute.floor_to(r["event_time"], 60), r["event_type"]) for r in qualifying)
    lower, running = Counter(), None
    for r in _log_order(qualifying):
        start = brute.floor_to(r["event_time"], 60)
        if running is None or start + timedelta(minutes=1) > running - timedelta(minutes=10):
            lower[(start, r["event_type"])] += 1
        running = r["event_time"] if running is None else max(running, r["event_time"])
    got = {(brute.utc(r.window_start), r.event_type): r["count"]
           for r in streams.event_type_counts_stream(spark, f"{data_dir}/{FOLDER}").collect()}
    _check(got, lower, upper)


def test_dwell_stats_approx_ranks(spark, data_dir):
    folder = f"{data_dir}/{FOLDER}"
    values = defaultdict(list)
    for r in batch.page_dwell(spark, folder).collect():
        if r.dwell_ms is not None:
            values[(brute.utc(r.event_time).replace(minute=0, second=0, microsecond=0), r.page_type)].append(r.dwell_ms)
    for r in batch.dwell_stats_approx(spark, folder).collect():
        vals = sorted(values.get((brute.utc(r.window_start), r.page_type), []))
        if not vals:
            assert r.median_dwell_ms is None and r.p95_dwell_ms is None
            continue
        m = len(vals)
        for p, q in ((0.5, r.median_dwell_ms), (0.95, r.p95_dwell_ms)):
            assert q in vals
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert any(abs(i - p * m) <= 0.01 * m + 1 for i in ranks)


def test_audience_approx_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/{FOLDER}"
    exact = {(r.dimension, r.value): (r.events, r.users) for r in batch.audience(spark, folder).collect()}
    approx = {(r.dimension, r.value): (r.events, r.users) for r in batch.audience_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, (events, users) in exact.items():
        assert approx[k][0] == events
        assert abs(approx[k][1] - users) <= 0.05 * users and approx[k][1] >= 1


def test_multi_batch_replay_stays_within_bounds(spark, data_dir, judged):
    """The log replayed one ingest day per micro-batch: late rows are really dropped, within bounds."""
    from eventide.config import run_folder
    from eventide.operators import metrics
    from eventide.sources import archive, results
    from eventide.sources.log import read_log_files
    from eventide.sources.tables import read_raw_events
    from eventide.streaming import jobs

    run = run_folder(spark, "test_replay_stream")
    folders = archive.stage_in_log_order(read_raw_events(spark, f"{data_dir}/{FOLDER}"), f"{run}/log")
    assert len(folders) >= 10
    log = read_log_files(spark, f"{run}/log", max_files_per_trigger=1, recursive=True)
    url = results.database_url_at(f"{run}/db")
    stream = metrics.event_counts(jobs.clean_stream(log), metrics.MINUTE)
    q = jobs.start_upsert(stream, url, "counts", ["window_start", "event_type"], f"{run}/ckpt", {"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None
    dropped = sum(p["stateOperators"][-1]["numRowsDroppedByWatermark"] for p in q.recentProgress
                  if p.get("stateOperators"))
    got = {(brute.utc(r.window_start), r.event_type): r["count"] for r in results.read_table(spark, url, "counts").collect()}

    def key(r):
        return (brute.floor_to(r["event_time"], 60), r["event_type"])
    upper = Counter(key(r) for r in judged if not r["reasons"])
    lower = Counter(key(r) for r in _lower_rows(judged))
    _check(got, lower, upper)
    assert dropped > 0 or sum(got.values()) < sum(upper.values())


def test_audience_approx_on_a_stream(spark, data_dir):
    from eventide.config import run_folder
    from eventide.operators import metrics
    from eventide.plans import streams as stream_jobs
    from eventide.sources import results
    from eventide.streaming import jobs

    folder = f"{data_dir}/sf0.001"
    run = run_folder(spark, "test_audience_stream")
    url = results.database_url_at(f"{run}/db")
    stream = metrics.audience_approx(jobs.clean_stream(stream_jobs.log_stream(spark, folder)))
    q = jobs.start_upsert(stream, url, "audience", ["dimension", "value"], f"{run}/ckpt", {"availableNow": True},
                          "complete")
    q.awaitTermination()
    got = {(r.dimension, r.value): (r.events, r.users) for r in results.read_table(spark, url, "audience").collect()}
    exact = {(r.dimension, r.value): (r.events, r.users) for r in batch.audience(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, (events, users) in exact.items():
        assert got[k][0] == events
        assert abs(got[k][1] - users) <= 0.05 * users and got[k][1] >= 1
