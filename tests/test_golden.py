"""Hand-checked messages through the ingest path and the result tables.

All records here are made up for the test; several are deliberately broken.
"""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventide.operators import ingest, metrics, ranking
from eventide.schema import ENVELOPE_SCHEMA
from eventide.sources import archive, offsets, results

INGEST = datetime(2024, 1, 1, 12, 5, tzinfo=timezone.utc)

LINES = [
    '{"event_id":"e01","ts":"2024-01-01T12:00:00+00:00","user_id":"u1","session_id":"s1","event_type":"page_view","page_type":["home"]}',
    '{"event_id":"e02","ts":"2024-01-01T12:00:20.500000+00:00","user_id":"u1","session_id":"s1","event_type":"page_view","page_type":"product","engagement_ms":4000}',
    '{"event_id":"e03","ts":"2024-01-01T12:00:59.999999+00:00","user_id":"u1","session_id":"s1","event_type":"search_query","search_term":" Laptop ","filters":{"min_price":500},"results_count":12}',
    '{"event_id":"e04","ts":"2024-01-01T12:01:00Z","user_id":"u1","session_id":"s1","event_type":"cart_add","product_id":"prod_0001","quantity":"cat_07","price":19.99}',
    '{"event_id":"e05","ts":"2024-01-01T15:01:10+03:00","user_id":"u1","session_id":"s1","event_type":"favorite_add","product_id":"prod_0002","category_id":"cat_03","price":250}',
    '{"event_id":"e04","ts":"2024-01-01T12:01:00Z","user_id":"u1","session_id":"s1","event_type":"cart_add","product_id":"prod_0001","quantity":"cat_07","price":19.99}',
    '{"event_id":"e07","ts":"2024-01-01T12:01:20Z","user_id":"u2","session_id":"s2","event_type":"cart_add","product_id":"prod_0001","price":20.01}',
    '{"event_id":"e08","ts":"2024-01-01T12:01:30Z","user_id":"u2","session_id":"s2","event_type":"search_query","query":"laptop","filters":{"min_price":null},"results_count":0}',
    '{"event_id":"e09","ts":"2024-01-01T12:01:40Z","user_id":"u2","session_id":"s2","event_type":"page_view","page_type":"home"}',
    '{"event_id":"e10","ts":"2024-01-01T12:02:00Z","user_id":"u3","session_id":"s3","event_type":"cart_add","product_id":null,"price":5}',
    '{"event_id":"e11","ts":"2024-01-01T12:02:10Z","user_id":"u3","session_id":"s3","event_type":"cart_add","product_id":"prod_0003","price":"not-a-number"}',
    '{"event_id":"e12","ts":"2024-01-02T12:00:00Z","user_id":"u3","session_id":"s3","event_type":"page_view","page_type":"home"}',
    '{"event_id":"e13","ts":"12:00:00","user_id":"u3","session_id":"s3","event_type":"page_view","page_type":"home"}',
    '{"event_id":"e14","ts":"2024-01-01T12:02:20Z","user_id":"u3","session_id":"s3","event_type":"checkout"}',
    '{"event_id":"e15","ts":"2024-01-01T12:02:30Z","user_id":"u3","session_id":"s3","event_type":"search_query"}',
    '{"event_id":"e16","ts":"2024-01-01T12:02:40Z","user_id":"u3","session_id":"s3","event_type":"page_view","page_type":"blog"}',
    '{"event_id":"e17","ts":"2024-01-01T12:02:50Z","session_id":"s3","event_type":"page_view","page_type":"home"}',
    '{"event_id":"e18","ts":"2024-01-01T12:02:55Z","user_id":"u3","session_id":"s3","event_type":"favorite_add","product_id":"prod_0003","price":"NaN"}',
    '{"event_id":"e19","ts":',
]

EXPECTED_REASONS = [[]] * 9 + [
    ["missing_product"], ["type_mismatch"], ["future_ts"], ["bad_ts"], ["unknown_event_type"],
    ["missing_query"], ["bad_page_type"], ["missing_required"], ["bad_number"], ["malformed_json"],
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(b"u", line.encode(), "shop.events.raw", 0, i + 1, INGEST) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_reasons(log):
    got = {r.offset: list(r.reasons) for r in ingest.prepare(log).collect()}
    assert [got[i + 1] for i in range(len(LINES))] == EXPECTED_REASONS


def test_clean_keeps_eight(log):
    clean = ingest.clean(log)
    assert clean.count() == 8
    e04 = clean.where("event_id = 'e04'").first()
    assert (e04.offset, e04.category_id) == (4, "cat_07")
    e03 = clean.where("event_id = 'e03'").first()
    assert e03.query == " Laptop " and e03.filters == {"min_price": "500"}
    assert clean.where("event_id = 'e01'").first().page_type == "home"


def test_term_growth_with_minute_windows(log):
    clean = ingest.clean(log)
    growth = ranking.term_growth(metrics.search_counts(clean, "1 minute"))
    got = sorted((r.window_start.strftime("%H:%M"), r.term, r.n, r.prev_n, r.delta) for r in growth.collect())
    assert got == [("12:00", "laptop", 1, 0, 1), ("12:01", "laptop", 1, 1, 0)]


def test_encode_round_trip(spark, log):
    clean = ingest.clean(log)
    encoded = ingest.encode(clean)
    back = encoded.join(clean.select("event_id", "event_time"), "event_id").select(
        F.col("key"), F.col("value"), F.lit("shop.events.clean").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.col("event_time").alias("timestamp"))
    again = ingest.clean(back)
    cols = [c for c in clean.columns if c not in ("ingest_time", "partition", "offset")]
    def rows(df):
        return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
    assert rows(again) == rows(clean)
    value = json.loads(encoded.where("event_id = 'e04'").first().value.decode())
    assert "quantity" not in value and value["category_id"] == "cat_07"


def test_upsert_is_idempotent(spark, log):
    from eventide.config import run_folder

    clean = ingest.clean(log)
    url = results.database_url_at(f"{run_folder(spark, 'test_upsert')}/db")
    keys = ["window_start", "event_type", "product_id"]
    pa = metrics.product_activity(clean, "1 minute")
    results.upsert(pa.where("event_type = 'cart_add'"), url, "pa", keys)
    results.upsert(pa, url, "pa", keys)
    results.upsert(pa, url, "pa", keys)
    stored = results.read_table(spark, url, "pa")
    assert stored.count() == pa.count()
    assert stored.exceptAll(pa).count() == 0


def test_resume_and_replay(spark, log):
    commits = spark.createDataFrame(
        [(1, "shop.events.raw", 0, 5, INGEST), (2, "shop.events.raw", 0, 10, INGEST),
         (2, "shop.events.raw", 0, 10, INGEST), (3, "shop.events.dlq", 0, 99, INGEST)],
        "batch_id BIGINT, topic STRING, partition INT, next_offset BIGINT, committed_at TIMESTAMP")
    resumed = offsets.resume(log, commits)
    assert sorted(r.offset for r in resumed.collect()) == list(range(10, len(LINES) + 1))
    archived = archive.with_ingest_date(log)
    replayed = archive.replay(archived.unionByName(archived), log, INGEST, "1 days")
    assert replayed.count() == len(LINES)


def test_clean_job_writes_both_sides(spark, data_dir):
    from eventide.config import run_folder
    from eventide.plans import batch

    out = run_folder(spark, "test_clean_job")
    folder = f"{data_dir}/sf0.001"
    n_valid, n_dead = batch.run_clean_job(spark, folder, f"{out}/valid", f"{out}/dead")
    raw = spark.read.parquet(f"{folder}/raw_events.parquet").count()
    valid_records = ingest.split_valid(batch.prepared(spark, folder))[0].count()
    assert n_dead + valid_records == raw
    assert n_valid == batch.clean_events(spark, folder).count()


def test_dashboard_refresh_tables_equal_batch_jobs(spark, data_dir):
    from eventide.config import run_folder
    from eventide.plans import batch, refresh
    from eventide.sources.tables import read_raw_events

    folder = f"{data_dir}/sf0.001"
    work = run_folder(spark, "test_refresh")
    url = results.database_url_at(f"{work}/db")
    tables = {k: refresh.DASHBOARD_TABLES[k] for k in ("product_activity", "search_term_counts", "funnel")}
    summary = {r.table: r.rows for r in refresh.refresh_dashboards(
        spark, read_raw_events(spark, folder), url, work, tables).collect()}
    for name in tables:
        stored = results.read_table(spark, url, name)
        direct = getattr(batch, name)(spark, folder)
        assert summary[name] == direct.count()
        assert stored.select(*direct.columns).exceptAll(direct).count() == 0


def test_search_term_is_locale_independent(spark):
    from eventide.functions.text import search_term

    # Made-up search texts with Turkish dotted and dotless capitals.
    df = spark.createDataFrame([("  KIŞ Montu ",), ("İzmir",)], "q STRING")
    got = [r.t for r in df.select(search_term("q").alias("t")).collect()]
    assert got == ["kiş montu", "i̇zmir"]
    assert df.select(search_term("q").alias("t")).schema["t"].dataType.simpleString() == "string"
