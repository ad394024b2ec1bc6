"""Stored summaries that merge: the figures of any period from a few small rows, without reading its events again.

An hour becomes one row: its number of events, a sketch of its users, a sketch of its dwell times, and its most
frequent search terms and cart products with their exact counts. Its size does not depend on how many events the
hour had. A day becomes one sketch of users for each device and traffic source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import utc_day
from eventide.operators import metrics
from eventide.operators.ranking import top_k
from eventide.operators.sessions import page_dwell

# Columns of the clean events that the summaries need.
HOURLY_COLUMNS = ["event_time", "user_id", "session_id", "event_type", "page_type", "engagement_ms", "query", "product_id", "price"]
DAILY_COLUMNS = ["event_time", "user_id", "device_os", "traffic_source"]

# Standard errors: 0.8% of the distinct users; ranks of quantiles are off by about 0.4% of the values.
USERS_LG_K = 14
DWELL_K = 800
# An item beyond the first 200 of its hour has less than 1/200 of the hour's total.
ITEMS_KEPT = 200


def _frequent(counts: DataFrame, item: str, name: str) -> DataFrame:
    """Per hour, ``name``: its ``ITEMS_KEPT`` most frequent items with their counts ``n``.

    Sums over any period are too low by at most 1/200 of the period's total, for every item. Lists of at least ten
    items stay such after merging, so a top ten never comes out short.
    """
    kept = top_k(counts, ["window_start"], [F.desc("n"), F.asc(item)], ITEMS_KEPT)
    return kept.groupBy("window_start").agg(F.collect_list(F.struct(F.col(item).alias("item"), "n")).alias(name))


def hourly_summaries(events: DataFrame) -> DataFrame:
    """One row for each hour with an event. ``events`` are read several times: pass a stored table."""
    hour = F.window("event_time", metrics.HOUR).start.alias("window_start")
    totals = events.groupBy(hour).agg(F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("user_id", F.lit(USERS_LG_K)).alias("users"))
    timed = page_dwell(events).where(F.col("dwell_ms").isNotNull())
    dwell = timed.groupBy(hour).agg(F.kll_sketch_agg_bigint("dwell_ms", F.lit(DWELL_K)).alias("dwell"))
    carts = metrics.product_activity(events).where(F.col("event_type") == "cart_add")
    return (
        totals.join(dwell, "window_start", "left")
        .join(_frequent(metrics.search_counts(events), "term", "terms"), "window_start", "left")
        .join(_frequent(carts, "product_id", "products"), "window_start", "left")
    )


def _most_frequent(summaries: DataFrame, period: str, items: str, name: str, k: int) -> DataFrame:
    counts = summaries.select(period, F.inline(items)).groupBy(period, "item").agg(F.sum("n").alias("n"))
    ranked = top_k(counts, [period], [F.desc("n"), F.asc("item")], k)
    in_order = F.array_sort(F.collect_list(F.struct("rank", "item")))
    return ranked.groupBy(period).agg(in_order["item"].alias(name))


def period_figures(summaries: DataFrame, period: str, k: int = 10) -> DataFrame:
    """Figures of each ``period``, a column that says in which period an hour counts.

    An hour that counts in several periods has a row for each.
    """
    merged = summaries.groupBy(period).agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        F.kll_merge_agg_bigint("dwell").alias("dwell"),
    )
    has_dwell = F.kll_sketch_get_n_bigint("dwell") > 0
    quantile = lambda q: F.when(has_dwell, F.kll_sketch_get_quantile_bigint("dwell", F.lit(q))).cast("double")
    out = merged.join(_most_frequent(summaries, period, "terms", "top_terms", k), period, "left").join(
        _most_frequent(summaries, period, "products", "top_products", k), period, "left"
    )
    listed = lambda c: F.coalesce(F.col(c), F.array().cast("array<string>")).alias(c)
    return out.select(
        period, "events", "users", quantile(0.5).alias("median_dwell_ms"), quantile(0.95).alias("p95_dwell_ms"),
        listed("top_terms"), listed("top_products"),
    )


def rolling_figures(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For every UTC day with an event, the figures of the ``days`` days that end with it."""
    own = utc_day("window_start")
    spread = summaries.select("*", F.explode(F.sequence(own, F.date_add(own, days - 1))).alias("day"))
    return period_figures(spread.join(summaries.select(own.alias("day")).distinct(), "day", "left_semi"), "day")


def daily_audiences(events: DataFrame, dimensions: tuple[str, ...] = ("device_os", "traffic_source")) -> DataFrame:
    """Per UTC day and value of each dimension, a sketch of its users that can be intersected with others."""
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    rows = events.select(utc_day("event_time").alias("day"), "user_id", F.inline(values)).where(F.col("value").isNotNull())
    return rows.groupBy("day", "dimension", "value").agg(F.theta_sketch_agg("user_id", F.lit(USERS_LG_K)).alias("users"))


def audience_overlap(audiences: DataFrame) -> DataFrame:
    """For every two values, the users of each and those of both, over all days of ``audiences``.

    The result has a row for each pair, so the join has no equal keys; it meets one merged row for each value.
    """
    merged = audiences.groupBy("dimension", "value").agg(F.theta_union_agg("users", F.lit(USERS_LG_K)).alias("users"))
    side = lambda s: merged.select(*[F.col(c).alias(f"{c}_{s}") for c in merged.columns])
    place = lambda s: F.struct(F.col(f"dimension_{s}").alias("dimension"), F.col(f"value_{s}").alias("value"))
    pairs = side("a").join(side("b"), place("a") < place("b"))
    count: dict[str, Column] = {
        "users_a": F.theta_sketch_estimate("users_a"),
        "users_b": F.theta_sketch_estimate("users_b"),
        "shared_users": F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b")),
    }
    return pairs.select("dimension_a", "value_a", "dimension_b", "value_b", *[c.alias(name) for name, c in count.items()])
