"""What happens together in a session: searches that lead to cart adds, products wanted together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.text import search_term
from eventide.operators.metrics import PRODUCT_TYPES, cents
from eventide.operators.ranking import top_k
from eventide.operators.sessions import SESSION_KEYS
from eventide.sources.tables import stage


def search_to_cart(events: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Per search term: searches, those followed by a cart add, and the cart adds and value they brought.

    A cart add is credited to the last search before it in its session; those without one make up
    the row with a null term. The last search is looked up inside ``bucket_s``-long pieces of a
    session, then in its earlier pieces, so one very busy session is spread over many tasks.
    """
    is_search = F.col("event_type") == "search_query"
    rows = stage(events.where(F.col("event_type").isin("search_query", "cart_add")).select(
        *SESSION_KEYS, "event_id", "event_time", is_search.alias("is_search"), cents("price").alias("price"),
        F.when(is_search, F.struct("event_id", search_term("query").alias("term"))).alias("search"),
        F.floor(F.unix_micros("event_time") / F.lit(bucket_s * 1_000_000)).alias("bucket"),
    ), "search_to_cart")
    piece = [*SESSION_KEYS, "bucket"]
    at = F.when(F.col("is_search"), F.struct("event_time", "event_id"))
    last = rows.groupBy(*piece).agg(F.max_by("search", at).alias("last"))
    before = Window.partitionBy(*SESSION_KEYS).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = last.select(*piece, F.last("last", ignorenulls=True).over(before).alias("earlier"))
    so_far = Window.partitionBy(*piece).orderBy("event_time", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    credited = rows.withColumn("own", F.last("search", ignorenulls=True).over(so_far)).join(earlier, piece)
    per_search = credited.groupBy(F.coalesce("own", "earlier").alias("search")).agg(
        F.count_if("is_search").alias("searches"),
        F.count_if(~F.col("is_search")).alias("carts"),
        F.sum(F.when(~F.col("is_search"), F.col("price"))).alias("value"),
    )
    out = per_search.groupBy("search.term").agg(
        F.sum("searches").alias("searches"),
        F.count_if(F.col("search").isNotNull() & (F.col("carts") > 0)).alias("searches_with_cart"),
        F.sum("carts").alias("cart_adds"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(18,2)").alias("cart_value"),
    )
    return out.withColumn("conversion", F.try_divide("searches_with_cart", "searches"))


def related_products(events: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` others most often carted or favorited in the same sessions (ties: smaller id).

    Each pair is counted once, smaller id first, and turned both ways only after counting. ``share`` is the part of the
    product's sessions that have the other one too.
    """
    seen = stage(events.where(F.col("event_type").isin(*PRODUCT_TYPES)).select(*SESSION_KEYS, "product_id").distinct(), "related_products")
    pairs = seen.join(seen.withColumnRenamed("product_id", "other"), SESSION_KEYS).where(F.col("product_id") < F.col("other"))
    counts = pairs.groupBy("product_id", "other").agg(F.count(F.lit(1)).alias("sessions_together"))
    both_ways = F.inline(F.array(
        F.struct("product_id", F.col("other").alias("related_product_id")),
        F.struct(F.col("other").alias("product_id"), F.col("product_id").alias("related_product_id")),
    ))
    ranked = top_k(counts.select("sessions_together", both_ways), ["product_id"], [F.desc("sessions_together"), F.asc("related_product_id")], k)
    sessions = seen.groupBy("product_id").agg(F.count(F.lit(1)).alias("sessions"))
    return ranked.join(sessions, "product_id").select(
        "product_id", "rank", "related_product_id", "sessions_together", (F.col("sessions_together") / F.col("sessions")).alias("share")
    )


def user_flow(events: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """How often each step of a session is followed by each other one: ``moves``, and their ``share`` of all moves from it.

    A step is the page type of a view, else the event type. Sessions come from ``start`` and leave to ``exit``. The next step
    is looked up inside ``bucket_s``-long pieces of a session, then in its next piece, so one very busy session is spread
    over many tasks.
    """
    piece = [*SESSION_KEYS, "bucket"]
    rows = stage(events.select(
        *SESSION_KEYS, "event_id", "event_time",
        F.when(F.col("event_type") == "page_view", F.col("page_type")).otherwise(F.col("event_type")).alias("step"),
        F.floor(F.unix_micros("event_time") / F.lit(bucket_s * 1_000_000)).alias("bucket"),
    ), "user_flow")
    firsts = rows.groupBy(*piece).agg(F.min_by("step", F.struct("event_time", "event_id")).alias("first"))
    pieces = Window.partitionBy(*SESSION_KEYS).orderBy("bucket")
    edges = firsts.select(*piece, "first", F.lag("first").over(pieces).isNull().alias("opens"), F.lead("first").over(pieces).alias("following"))
    inside = F.lead("step").over(Window.partitionBy(*piece).orderBy("event_time", "event_id"))
    onward = rows.withColumn("next", inside).join(edges.select(*piece, "following"), piece)
    steps = onward.select("step", F.coalesce("next", "following", F.lit("exit")).alias("next_step"))
    moves = steps.unionByName(edges.where("opens").select(F.lit("start").alias("step"), F.col("first").alias("next_step")))
    counts = moves.groupBy("step", "next_step").agg(F.count(F.lit(1)).alias("moves"))
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("step")))


def price_drops(events: DataFrame) -> DataFrame:
    """Users to notify: a product they favorited, and have not carted since, now costs less than it did then.

    The price now is that of the product's last cart add or favorite by anyone; events without a price tell none.
    """
    rows = stage(events.where(F.col("event_type").isin(*PRODUCT_TYPES)).select(
        "user_id", "product_id", (F.col("event_type") == "favorite_add").alias("favorite"), cents("price").alias("price"),
        F.struct("event_time", "event_id").alias("at"),
    ), "price_drops")
    priced = F.col("price").isNotNull()
    now = rows.where(priced).groupBy("product_id").agg(F.max_by("price", "at").alias("current_price"))
    liked = rows.groupBy("user_id", "product_id").agg(
        F.max(F.when(F.col("favorite") & priced, F.struct("at", "price"))).alias("liked"),
        F.max(F.when(~F.col("favorite"), F.col("at"))).alias("carted"),
    ).where(F.col("liked").isNotNull() & (F.col("carted").isNull() | (F.col("carted") < F.col("liked.at"))))
    return liked.join(now, "product_id").where(F.col("current_price") < F.col("liked.price")).select(
        "user_id", "product_id", F.col("liked.at.event_time").alias("favorited_at"),
        F.col("liked.price").alias("favorite_price"), "current_price",
    )
