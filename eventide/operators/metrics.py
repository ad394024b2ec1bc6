"""Windowed and grouped metrics over events.

Every function takes a DataFrame and returns one, and uses only grouped
aggregates with map-side partial aggregation, so a hot key (a monitoring
account, a head product, the event type that dominates the traffic) is
reduced inside each map task before any shuffle. Functions marked "both" also
run on a watermarked stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import search_term
from eventide.functions.time import utc_day
from eventide.operators.ingest import filter_value
from eventide.operators.quantiles import exact_quantiles, join_groups
from eventide.sources.tables import stage

HOUR = "1 hour"
MINUTE = "1 minute"
PRODUCT_TYPES = ("cart_add", "favorite_add")


def cents(price: Column | str) -> Column:
    """A price rounded half-up to cents, as DECIMAL(18,2)."""
    p = F.col(price) if isinstance(price, str) else price
    return p.cast("decimal(18,2)")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, exact to the microsecond, as DOUBLE."""
    lt = F.col(later) if isinstance(later, str) else later
    er = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(lt) - F.unix_micros(er)) / F.lit(1_000_000.0)


def windowed(df: DataFrame, time_col: str, length: str, keys: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Groups by the tumbling window of ``time_col`` and ``keys``; both.

    The window is epoch-aligned ``[window_start, window_end)``. Rows with a
    null time fall in no window.
    """
    grouped = df.groupBy(F.window(time_col, length).alias("window"), *keys).agg(
        *[c.alias(n) for n, c in aggs.items()]
    )
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        *aggs.keys(),
    )


def event_counts(events: DataFrame, window: str = MINUTE, time_col: str = "event_time") -> DataFrame:
    """``count`` per tumbling window and ``event_type``; a null type is its own group; both."""
    return windowed(events, time_col, window, ["event_type"], {"count": F.count(F.lit(1))})


def product_activity(events: DataFrame, window: str = HOUR) -> DataFrame:
    """Cart adds and favorites per window and product: ``n`` and ``total_price``; both.

    Each price is rounded to cents before summing, so totals are exact decimals.
    """
    rows = events.where(F.col("event_type").isin(*PRODUCT_TYPES))
    return windowed(rows, "event_time", window, ["event_type", "product_id"], {
        "n": F.count(F.lit(1)),
        "total_price": F.sum(cents("price")).cast("decimal(18,2)"),
    })


def with_term(events: DataFrame) -> DataFrame:
    """Search rows with their normalised ``term``."""
    return events.where(F.col("event_type") == "search_query").withColumn("term", search_term("query"))


def search_counts(events: DataFrame, window: str = HOUR) -> DataFrame:
    """Searches per window and normalised term; both."""
    return windowed(with_term(events), "event_time", window, ["term"], {"n": F.count(F.lit(1))})


def category_prices(events: DataFrame, window: str = HOUR) -> DataFrame:
    """Per window, event type and category: count and min, mean, max price; both."""
    rows = events.where(F.col("event_type").isin(*PRODUCT_TYPES))
    return windowed(rows, "event_time", window, ["event_type", "category_id"], {
        "n": F.count(F.lit(1)),
        "min_price": F.min("price"),
        "mean_price": F.avg("price"),
        "max_price": F.max("price"),
    })


def search_outcomes(events: DataFrame, window: str = HOUR) -> DataFrame:
    """Per window, term and ``min_price`` filter: searches, zero-result searches, mean result count; both."""
    rows = with_term(events).withColumn("min_price", filter_value("min_price"))
    return windowed(rows, "event_time", window, ["term", "min_price"], {
        "searches": F.count(F.lit(1)),
        "zero_result_searches": F.count_if(F.col("results_count") == 0),
        "mean_results_count": F.avg("results_count"),
    })


def item_activity(events: DataFrame, window: str = HOUR) -> DataFrame:
    """Per window, event type and item: events and the total of what they measure; both.

    Carts and favorites are counted per product and measure the price, searches per term and
    measure the results, views per page type and measure the engagement. ``measured`` counts known values.
    """
    kind = F.col("event_type")
    item = F.when(kind.isin(*PRODUCT_TYPES), F.col("product_id")).when(kind == "search_query", search_term("query"))
    measure = F.when(kind.isin(*PRODUCT_TYPES), F.col("price")).when(kind == "search_query", F.col("results_count").cast("double"))
    rows = events.select(
        "event_time", "event_type", item.otherwise(F.col("page_type")).alias("item"), measure.otherwise(F.col("engagement_ms")).alias("measure")
    )
    return windowed(rows, "event_time", window, ["event_type", "item"], {
        "n": F.count(F.lit(1)),
        "measured": F.count("measure"),
        "total": F.coalesce(F.sum("measure"), F.lit(0.0)),
    })


def quality_report(prepared: DataFrame, window: str = HOUR) -> DataFrame:
    """Records per ingest-time window and first broken rule (``ok`` if none); both.

    Counts sum to the input: every record has exactly one first reason.
    """
    rows = prepared.withColumn("first_reason", F.coalesce(F.try_element_at("reasons", F.lit(1)), F.lit("ok")))
    return windowed(rows, "ingest_time", window, ["first_reason"], {"messages": F.count(F.lit(1))})


def ingest_health(timed: DataFrame, window: str = HOUR) -> DataFrame:
    """Per ingest-time window and log partition: records, bytes and event-to-ingest lag; both.

    ``timed`` holds ``ingest_time``, ``partition``, ``value`` and
    ``event_time``. Lag is measured only where ``event_time`` is known and is
    negative when a device clock runs ahead.
    """
    lag = seconds_between("ingest_time", "event_time")
    return windowed(timed, "ingest_time", window, ["partition"], {
        "messages": F.count(F.lit(1)),
        "bytes": F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint"),
        "mean_lag_s": F.avg(lag),
        "max_lag_s": F.max(lag),
    })


def session_measures(type_col: str = "event_type") -> dict[str, Column]:
    """Per-session counts of each event type and the cart value."""
    et = F.col(type_col)
    return {
        "events": F.count(F.lit(1)),
        "page_views": F.count_if(et == "page_view"),
        "searches": F.count_if(et == "search_query"),
        "cart_adds": F.count_if(et == "cart_add"),
        "favorites": F.count_if(et == "favorite_add"),
        "cart_value": F.coalesce(
            F.sum(F.when(et == "cart_add", cents("price"))), F.lit(0).cast("decimal(18,2)")
        ).cast("decimal(18,2)"),
    }


def session_summary(events: DataFrame, with_source: bool = False) -> DataFrame:
    """One row per ``(user_id, session_id)``: start, end, duration, type counts and cart value.

    With ``with_source`` it also carries ``traffic_source``, that of the
    session's earliest event (by time, then id), from the same aggregation.
    """
    measures = session_measures()
    extra = [F.min_by("traffic_source", F.struct("event_time", "event_id")).alias("traffic_source")] \
        if with_source else []
    out = events.groupBy("user_id", "session_id").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        *[c.alias(n) for n, c in measures.items()],
        *extra,
    )
    return out.select(
        "user_id", "session_id", "session_start", "session_end",
        seconds_between("session_end", "session_start").alias("duration_s"),
        *measures.keys(),
        *(["traffic_source"] if with_source else []),
    )


# The audience dimensions, in report order.
AUDIENCE_DIMENSIONS = ("device_os", "traffic_source", "app_version", "referrer")


def _audience_rows(events: DataFrame, dims: tuple[str, ...]) -> DataFrame:
    # One row per event and dimension, plus one for the total: a fan-out of
    # len(dims) + 1 that keeps a single aggregation and a single shuffle.
    pairs = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims]
    pairs.append(F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")))
    return events.select("user_id", F.explode(F.array(*pairs)).alias("p")).select("p.*", "user_id")


def audience(events: DataFrame, dims: tuple[str, ...] = AUDIENCE_DIMENSIONS) -> DataFrame:
    """Events and exact distinct users per value of each dimension, plus a total row."""
    return _audience_rows(events, dims).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def audience_approx(events: DataFrame, dims: tuple[str, ...] = AUDIENCE_DIMENSIONS, rsd: float = 0.01) -> DataFrame:
    """As ``audience`` with HyperLogLog++ user counts (relative error ``rsd``); both."""
    return _audience_rows(events, dims).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("users")
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Events and distinct users per UTC day and device, plus a day total under device ``all``."""
    day = utc_day("event_time")
    rows = events.select(
        day.alias("day"), "user_id",
        F.explode(F.array(
            F.struct(F.col("device_os").alias("device_os"), F.lit(False).alias("is_total")),
            F.struct(F.lit("all").alias("device_os"), F.lit(True).alias("is_total")),
        )).alias("d"),
    ).select("day", "user_id", "d.*")
    return rows.groupBy("day", "device_os", "is_total").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    ).select("day", "device_os", "events", "users")


def lateness_by_client(events: DataFrame, late_after_s: float = 600.0) -> DataFrame:
    """Per app version and device: events, late events (lag above ``late_after_s``), median and max lag.

    The exact median comes from ``exact_quantiles``, which never gathers a
    group's lags in one task; lag is measured in whole microseconds.
    """
    keys = ["app_version", "device_os"]
    lag_us = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    rows = stage(events.select(*keys, lag_us.alias("lag_us")), "lateness_by_client")
    out = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag_us") > late_after_s * 1_000_000).alias("late_events"),
        (F.max("lag_us") / F.lit(1_000_000.0)).alias("max_lag_s"),
    )
    medians = exact_quantiles(rows, keys, "lag_us", {"median_lag_s": 0.5}, scale=1_000_000.0)
    return join_groups(out, medians, keys).select(
        *keys, "events", "late_events",
        (F.col("late_events") / F.col("events")).alias("late_share"),
        "median_lag_s", "max_lag_s",
    )
