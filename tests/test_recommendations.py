"""Recommendations: what each user must get, and how often they are right beside a plain list of popular products."""

import pytest
from pyspark.sql import functions as F

from eventide.operators import ingest, recommend
from eventide.plans import batch


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_and_hits(spark, data_dir, folder):
    events = ingest.clean(batch.whole_log(spark, f"{data_dir}/{folder}"), columns=batch.WISH_COLUMNS).cache()
    before, later = (events.where(test) for test in (F.col("event_time") < F.lit(batch.LEARN_UNTIL), F.col("event_time") >= F.lit(batch.LEARN_UNTIL)))
    wants = {}
    for r in recommend.wanted(before).collect():
        wants.setdefault(r.user_id, set()).add(r.product_id)
    products = set().union(*wants.values())
    listed = batch.user_recommendations(spark, f"{data_dir}/{folder}").cache()
    got = {}
    for r in sorted(listed.collect(), key=lambda r: r["rank"]):
        got.setdefault(r.user_id, []).append(r)
    assert got.keys() == {u for u, w in wants.items() if products - w}
    for user, rows in got.items():
        found = [r.product_id for r in rows]
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == min(10, len(products - wants[user]))
        assert len(set(found)) == len(found) and set(found) <= products - wants[user]
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    right, plain = recommend.hits(listed, later), recommend.hits(recommend.popular_products(before), later)
    print(f"hits: {right}, of the plain list: {plain}")
    assert right >= 0.5 * plain
    events.unpersist()


def test_products_that_go_together_come_first(spark):
    """Made-up sessions: tea goes with cups; shoes are the most popular product."""
    baskets = [("tea", "cup")] * 20 + [("shoes",)] * 30 + [("tea",)]
    rows = [(f"u{n}", "s", "cart_add", p) for n, basket in enumerate(baskets) for p in basket]
    events = spark.createDataFrame(rows, "user_id STRING, session_id STRING, event_type STRING, product_id STRING")
    first = recommend.recommendations(events).where(f"user_id = 'u{len(baskets) - 1}'").orderBy("rank").collect()
    assert [r.product_id for r in first] == ["cup", "shoes"]
    assert recommend.recommendations(events.where("false")).count() == 0
