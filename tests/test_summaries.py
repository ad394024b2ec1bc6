"""Figures of any period from stored summaries, against the exact figures of its events."""
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from eventide.operators import  summaries
from eventide.plans import batch, refresh


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def check_top(got, exact, allowed):
    """The item at each place may be off by ``allowed`` from the count due there."""
    assert len(got) == len(set(got)) == min(10, len(exact))
    for item, (_, due) in zip(got, exact.most_common(10)):
        assert abs(exact[item] - due) <= allowed


def check_quantile(got, values, q):
    if not values:
        assert got is None
        return
    low, high = sum(v < got for v in values), sum(v <= got for v in values)
    slack = max(1, 0.02 * len(values))
    assert got in values and low - slack <= q * len(values) <= high + slack


def test_more_items_an_hour_than_are_kept(spark):
    """Made-up searches: each hour has 1,000 rare terms of its own and the same few frequent ones."""
    rare = spark.range(3000).selectExpr("timestamp_seconds(id % 3 * 3600) AS t", "concat('rare', id) AS query")
    often = spark.range(900).selectExpr("timestamp_seconds(id % 3 * 3600) AS t", "concat('often', id % 4) AS query")
    events = rare.unionByName(often)
    counts = events.groupBy(F.col("t").alias("window_start"), F.col("query").alias("term")).agg(F.count(F.lit(1)).alias("n"))
    kept = summaries._frequent(counts, "term", "terms")
    assert {len(r.terms) for r in kept.collect()} == {summaries.ITEMS_KEPT}
    top = summaries._most_frequent(kept.withColumn("all", F.lit(1)), "all", "terms", "top", 10).first().top
    assert top[:4] == ["often0", "often1", "often2", "often3"] and len(top) == 10


def test_audience_overlap(spark, folder):
    users = {}
    for d in ("device_os", "traffic_source"):
        for r in batch.clean_events(spark, folder, ["user_id", d]).where(F.col(d).isNotNull()).select("user_id", d).distinct().collect():
            users.setdefault((d, r[d]), set()).add(r.user_id)
    got = {((r.dimension_a, r.value_a), (r.dimension_b, r.value_b)): r for r in refresh.audience_overlap(spark, folder).collect()}
    assert got.keys() == set(combinations(sorted(users), 2))
    for (a, b), r in got.items():
        assert abs(r.users_a - len(users[a])) <= 0.05 * len(users[a])
        assert abs(r.users_b - len(users[b])) <= 0.05 * len(users[b])
        assert abs(r.shared_users - len(users[a] & users[b])) <= 0.05 * len(users[a] | users[b])


def test_a_period_without_views(spark):
    """Made-up events: one cart add."""
    row = ("e", "u", "s", "cart_add", None, None, None, "p", 1.0)
    events = spark.createDataFrame(
        [row], "event_id STRING, user_id STRING, session_id STRING, event_type STRING, page_type STRING, engagement_ms DOUBLE, "
        "query STRING, product_id STRING, price DOUBLE").withColumn("event_time", F.timestamp_seconds(F.lit(0)))
    (r,) = summaries.rolling_figures(summaries.hourly_summaries(events)).collect()
    assert r == (date(1970, 1, 1), 1, 1, None, None, [], ["p"])
    assert summaries.rolling_figures(summaries.hourly_summaries(events.where("false"))).collect() == []
