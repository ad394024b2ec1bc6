"""What is known about each user: profiles, behaviour segments and returning cohorts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import utc_day
from eventide.operators.metrics import PRODUCT_TYPES, session_measures
from eventide.sources.tables import stage

PROFILE_COLUMNS = ["user_id", "session_id", "event_time", "event_type", "device_os", "category_id", "price"]
_SUMMED = ["page_views", "searches", "cart_adds", "favorites"]

# What tells users apart; each is taken as log(1 + x) and scaled.
FEATURES = ["sessions", *_SUMMED, "cart_value"]
SEGMENTS = 5
# Starts of the segment search; the closest fit of all is kept.
STARTS = 5


def user_profile(events: DataFrame) -> DataFrame:
    """One row per ``user_id``: time span, active days, sessions, event counts, cart value, favorite category, last device.

    Events are first summed per session and day, so a very busy user is many small groups
    before it is one row. ``top_category`` has the most cart adds and favorites (ties: smaller text).
    """
    rows = stage(events.select("event_id", *PROFILE_COLUMNS), "user_profile")
    measures = session_measures()
    daily = rows.groupBy("user_id", "session_id", utc_day("event_time").alias("day")).agg(
        F.min("event_time").alias("first_seen"),
        F.max(F.struct("event_time", "event_id", "device_os")).alias("last"),
        *[measures[m].alias(m) for m in [*_SUMMED, "cart_value"]],
    )
    profile = daily.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last").alias("last"),
        F.count_distinct("day").alias("active_days"),
        F.count_distinct("session_id").alias("sessions"),
        *[F.sum(m).alias(m) for m in _SUMMED],
        F.sum("cart_value").cast("decimal(18,2)").alias("cart_value"),
    )
    wanted = rows.where(F.col("event_type").isin(*PRODUCT_TYPES) & F.col("category_id").isNotNull())
    counts = wanted.groupBy("user_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("user_id").agg(F.min(F.struct(-F.col("n"), "category_id")).alias("top"))
    return profile.join(top, "user_id", "left").select(
        "user_id", "first_seen", F.col("last.event_time").alias("last_seen"), "active_days", "sessions", *_SUMMED,
        "cart_value", F.col("top.category_id").alias("top_category"), F.col("last.device_os").alias("last_device_os"),
    )


def user_segments(profiles: DataFrame, segments: int = SEGMENTS, starts: int = STARTS) -> DataFrame:
    """``user_id, segment, distance``: users grouped by behaviour with k-means, and how far each is from its group's mean.

    Only summary rows (feature means, segment centers) reach the driver. Fewer different users than
    ``segments`` give fewer segments.
    """
    logs = stage(profiles.select("user_id", *[F.log1p(F.col(f).cast("double")).alias(f) for f in FEATURES]), "user_segments")
    summary = logs.agg(*[agg(f).alias(f"{name}_{f}") for f in FEATURES
                         for name, agg in (("mean", F.avg), ("dev", F.stddev_pop), ("min", F.min), ("max", F.max))]).first()
    if summary[f"mean_{FEATURES[0]}"] is None:
        return logs.select("user_id", F.lit(1).alias("segment"), F.lit(0.0).alias("distance"))
    scaled = logs.select("user_id", *[
        ((F.col(f) - summary[f"mean_{f}"]) / summary[f"dev_{f}"] if summary[f"min_{f}"] < summary[f"max_{f}"] else F.lit(0.0)).alias(f)
        for f in FEATURES
    ])
    points = stage(VectorAssembler(inputCols=FEATURES, outputCol="point").transform(scaled), "user_segments")
    fits = (KMeans(k=segments, featuresCol="point", predictionCol="segment", seed=s, maxIter=100, tol=1e-5).fit(points) for s in range(starts))
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    members = stage(best.transform(points).select("user_id", (F.col("segment") + 1).alias("segment"), *FEATURES), "user_segments")
    means = members.groupBy("segment").agg(*[F.avg(f).alias(f"mean_{f}") for f in FEATURES])  # one row per segment
    squares = sum((F.pow(F.col(f) - F.col(f"mean_{f}"), 2) for f in FEATURES), F.lit(0.0))
    return members.join(F.broadcast(means), "segment").select("user_id", "segment", F.sqrt(squares).alias("distance"))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Per day of first activity and days since: the users active again, and their share of the cohort."""
    days = events.select("user_id", utc_day("event_time").alias("day")).distinct()
    dated = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    active = dated.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("day_number") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return active.select("cohort_day", "day_number", "users", (F.col("users") / size).alias("share"))
