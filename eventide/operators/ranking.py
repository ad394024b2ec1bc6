"""Rankings: top-k per window or day, head shares and growth over the previous window.

Top-k uses ``row_number`` over a window partitioned by the time bucket with a
``rank <= k`` filter; Spark plans that as a group limit that already trims
each map task's rows to ``k`` per bucket before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import utc_day
from eventide.sources.tables import stage


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k (no ties) within each ``partition`` group by ``order``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_products(activity: DataFrame, event_type: str, k: int = 10) -> DataFrame:
    """The ``k`` products per window with the most rows of ``event_type`` (then smaller id)."""
    rows = activity.where(F.col("event_type") == event_type)
    ranked = top_k(rows, ["window_start"], [F.desc("n"), F.asc("product_id")], k)
    return ranked.select("window_start", "window_end", "rank", "product_id", "n", "total_price")


def term_growth(counts: DataFrame) -> DataFrame:
    """Adds ``prev_n`` (the term's count in the adjacent earlier window, else 0) and ``delta``.

    A self-join on ``(term, window_start = previous window_end)`` rather than a
    ``lag``: it needs no sort per term, and a missing earlier window gives 0
    without an adjacency check.
    """
    prev = counts.select(
        F.col("term").alias("p_term"), F.col("window_end").alias("p_end"), F.col("n").alias("prev_n_raw")
    )
    out = counts.join(
        prev, (counts["term"] == prev["p_term"]) & (counts["window_start"] == prev["p_end"]), "left"
    )
    prev_n = F.coalesce(F.col("prev_n_raw"), F.lit(0)).cast("bigint")
    return out.select(
        "window_start", "window_end", "term", "n", prev_n.alias("prev_n"), (F.col("n") - prev_n).alias("delta")
    )


def trending_terms(growth: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms per window with the largest growth, then count, then term."""
    ranked = top_k(growth, ["window_start"], [F.desc("delta"), F.desc("n"), F.asc("term")], k)
    return ranked.select("window_start", "window_end", "rank", "term", "n", "prev_n", "delta")


def head_share(df: DataFrame, key: str, head: int = 50) -> DataFrame:
    """Share of rows taken by the ``head`` most frequent ``key`` values (ties: smaller key).

    Counts are aggregated per key, the head is a bounded top-``head`` (no full
    sort), and both sums are taken in one aggregation over a union, without a join.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(key)).limit(head)
    parts = top.select(F.col("n").alias("h"), F.lit(0).cast("bigint").alias("t")).unionByName(
        counts.select(F.lit(0).cast("bigint").alias("h"), F.col("n").alias("t"))
    )
    out = parts.agg(
        F.coalesce(F.sum("h"), F.lit(0)).cast("bigint").alias("head_events"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("total_events"),
    )
    return out.select("head_events", "total_events", F.try_divide("head_events", "total_events").alias("share"))


def zero_result_terms(searches: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` terms with the most zero-result searches (ties: smaller term)."""
    per_day = searches.groupBy(utc_day("event_time").alias("day"), "term").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("results_count") == 0).alias("zero_result_searches"),
    ).where(F.col("zero_result_searches") > 0)
    ranked = top_k(per_day, ["day"], [F.desc("zero_result_searches"), F.asc("term")], k)
    return ranked.select("day", "rank", "term", "zero_result_searches", "searches")


def busiest_keys(decoded: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day of ingest, the ``k`` log keys with the most records, their share and partitions.

    Day totals come from a separate per-day aggregate joined back, so the
    ranking window only ever sees per-key counts.
    """
    day = utc_day("ingest_time").alias("day")
    counts = decoded.groupBy(day, "key_text", "partition").agg(F.count(F.lit(1)).alias("n"))
    per_key = stage(counts.groupBy("day", "key_text").agg(
        F.sum("n").alias("records"), F.count("partition").alias("partitions")
    ), "busiest_keys")
    totals = per_key.groupBy("day").agg(F.sum("records").alias("day_records"))
    ranked = top_k(per_key, ["day"], [F.desc("records"), F.asc_nulls_last("key_text")], k)
    out = ranked.join(totals, "day")
    return out.select(
        "day", "rank", "key_text", "records",
        (F.col("records") / F.col("day_records")).alias("share"), "partitions",
    )
