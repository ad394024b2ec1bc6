"""Products that each user is likely to want next, learned from all carts and favorites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.journeys import related_products
from eventide.operators.metrics import PRODUCT_TYPES
from eventide.operators.ranking import top_k
from eventide.operators.sessions import SESSION_KEYS
from eventide.sources.tables import stage

# Related products that each wanted product brings in.
NEIGHBOURS = 50


def wanted(events: DataFrame) -> DataFrame:
    """The products that each user carted or favorited, each once."""
    return events.where(F.col("event_type").isin(*PRODUCT_TYPES) & F.col("product_id").isNotNull()).select("user_id", "product_id").distinct()


def _by_popularity(events: DataFrame) -> DataFrame:
    """Products with their number of carts and favorites, and their ``place`` by it: one small row for each product."""
    rows = events.where(F.col("event_type").isin(*PRODUCT_TYPES) & F.col("product_id").isNotNull())
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("place", F.row_number().over(Window.orderBy(F.desc("n"), "product_id")))


def _popular_for_each(wants: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    """Per user, the most popular products that they don't want yet, ``k`` or more where there are so many.

    A user who wants w products finds them among the first w + k, so each gets just these: the rows grow with the wishes,
    not with users times products.
    """
    places = wants.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("w"))
    places = places.select("user_id", F.explode(F.sequence(F.lit(1), F.col("w") + k)).alias("place"))
    return places.join(popular, "place").join(wants, ["user_id", "product_id"], "left_anti")


def popular_products(events: DataFrame, k: int = 10) -> DataFrame:
    """The plain list to compare with: for each user, the ``k`` most popular products that they don't want yet."""
    listed = _popular_for_each(wanted(events), _by_popularity(events), k)
    return top_k(listed, ["user_id"], [F.asc("place")], k).select("user_id", "rank", "product_id")


def recommendations(events: DataFrame, k: int = 10) -> DataFrame:
    """For each user with a cart add or favorite, the ``k`` products they are likeliest to want next; fewer only where fewer are left.

    ``score`` is the chance that a session wants the product, plus the mean chance of that in sessions that have a product
    which the user wants already.
    """
    events = stage(events.where(F.col("event_type").isin(*PRODUCT_TYPES)).select(*SESSION_KEYS, "event_type", "product_id"), "recommendations")
    wants = stage(wanted(events), "recommendations")
    popular = stage(_by_popularity(events), "recommendations")
    sessions = events.select(*SESSION_KEYS).distinct().count()
    related = related_products(events, NEIGHBOURS).select("product_id", "related_product_id", "share")
    near = wants.join(related, "product_id").groupBy("user_id", F.col("related_product_id").alias("product_id")).agg(F.sum("share").alias("shares"))
    near = near.join(wants, ["user_id", "product_id"], "left_anti")
    candidates = near.unionByName(_popular_for_each(wants, popular, k).select("user_id", "product_id", F.lit(0.0).alias("shares")))
    totals = candidates.groupBy("user_id", "product_id").agg(F.sum("shares").alias("shares"))
    sizes = wants.groupBy("user_id").agg(F.count(F.lit(1)).alias("w"))
    score = F.col("n") / F.lit(max(sessions, 1)) + F.col("shares") / F.col("w")
    scored = totals.join(popular, "product_id").join(sizes, "user_id").select("user_id", "product_id", score.alias("score"))
    return top_k(scored, ["user_id"], [F.desc("score"), F.asc("product_id")], k).select("user_id", "rank", "product_id", "score")


def hits(listed: DataFrame, later: DataFrame) -> int:
    """How many of the listed products their users wanted in the ``later`` events."""
    return listed.join(wanted(later), ["user_id", "product_id"], "left_semi").count()
