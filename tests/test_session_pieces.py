"""Cutting sessions into short pieces doesn't change what is found in them. Events are made up at random."""

import random
from datetime import datetime, timedelta, timezone

import pytest

import brute
from eventide.operators import journeys

TYPES = ["page_view", "search_query", "cart_add", "favorite_add"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    start = datetime(2024, 3, 4, tzinfo=timezone.utc)
    return [
        {"event_id": f"e{n:04d}", "user_id": "u", "session_id": f"s{rng.randrange(90)}", "event_type": rng.choice(TYPES),
         "event_time": start + timedelta(seconds=30 * rng.randrange(20)), "traffic_source": rng.choice(["ads", "seo"]),
         "query": rng.choice(["mug", "Mug ", "lamp"]), "price": rng.choice([None, 1.005, 20.0])}
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def events(spark, rows):
    return spark.createDataFrame(rows, "event_id string, user_id string, session_id string, event_type string, event_time timestamp, "
                                       "traffic_source string, query string, price double")


def test_search_to_cart(events):
    short, whole = (journeys.search_to_cart(events, bucket_s=s).collect() for s in (60, 10**9))
    assert sorted(short, key=str) == sorted(whole, key=str)
    assert {r.term for r in short} == {"mug", "lamp", None}


def test_user_flow(events):
    rows = events.selectExpr("*", "'home' AS page_type")
    short, whole = (sorted(journeys.user_flow(rows, bucket_s=s).collect()) for s in (60, 10**9))
    assert short == whole
    assert sum(r.moves for r in short) == 400 + rows.select("session_id").distinct().count()
