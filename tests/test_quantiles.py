"""Exact quantiles by running totals against Spark's in-memory ``percentile``."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.quantiles import exact_quantiles
from eventide.plans import batch


def test_matches_percentile_on_random_groups(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.randint(-10**12, 10**12)) for _ in range(3000)]
    rows += [("one", 5), ("same", 3), ("same", 3)]
    df = spark.createDataFrame(rows, "k STRING, v BIGINT")
    got = {r.k: (r.p50, r.p95) for r in exact_quantiles(df, ["k"], "v", {"p50": 0.5, "p95": 0.95}, width=10**9).collect()}
    want = {r.k: (r.p50, r.p95) for r in df.groupBy("k").agg(
        F.percentile("v", 0.5).alias("p50"), F.percentile("v", 0.95).alias("p95")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12, abs=1e-6)


def test_lateness_median_matches_percentile(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {(r.app_version, r.device_os): r.median_lag_s for r in batch.lateness_by_client(spark, folder).collect()}
    clean = batch.clean_events(spark, folder)
    lag = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    want = {(r.app_version, r.device_os): r.m for r in clean.groupBy("app_version", "device_os").agg(
        F.percentile(lag, 0.5).alias("m")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12, abs=1e-9)


def test_hand_computed_quantiles_of_crowded_and_narrow_ranges(spark):
    df = spark.createDataFrame([("a", v) for v in [-5, 0, 0, 0, 7, 8, 30, 31]] + [("b", 4), ("c", None)], "k STRING, v BIGINT")
    for width in (1, 8, 1 << 20):
        got = {r.k: (r.p50, r.p95) for r in exact_quantiles(df, ["k"], "v", {"p50": 0.5, "p95": 0.95}, width=width).collect()}
        assert got == {"a": (pytest.approx(3.5), pytest.approx(30.65)), "b": (4.0, 4.0)}
