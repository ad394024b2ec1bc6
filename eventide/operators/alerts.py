"""Alerts on the log: partitions that fall silent, flood or send unusually many bad records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.sources.tables import stage

# An hour is compared with the same hour of so many days before it.
DAYS = 7


def log_alerts(prepared: DataFrame) -> DataFrame:
    """Every hour of every log partition, also those without records, judged by the same hour of the seven days before.

    ``alert`` is ``low`` below half of the smallest of those days, ``high`` above twice the largest, ``bad_records`` when more
    than twice as many records are rejected as on any of them. Hours without seven such days have none. Records of one log position
    count once.
    """
    records = prepared.groupBy("topic", "partition", "offset").agg(
        F.min("ingest_time").alias("at"), F.max(F.size("reasons") > 0).alias("is_bad")
    )
    counts = stage(records.groupBy("partition", F.window("at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("is_bad").alias("rejected")
    ), "log_alerts")
    hours = F.sequence(F.min("window_start"), F.max("window_start"), F.expr("INTERVAL 1 HOUR"))
    every = counts.agg(hours.alias("hours"), F.collect_set("partition").alias("partitions"))  # lists as long as the log has hours and partitions
    every = every.select("hours", F.explode("partitions").alias("partition")).select("partition", F.explode("hours").alias("window_start"))
    filled = every.join(counts, ["partition", "window_start"], "left").fillna(0, ["messages", "rejected"])
    hour_of_day = F.pmod(F.floor(F.unix_seconds("window_start") / 3600), F.lit(24))
    before = Window.partitionBy("partition", hour_of_day).orderBy("window_start").rowsBetween(-DAYS, -1)
    earlier = lambda figure: F.when(F.count(F.lit(1)).over(before) == DAYS, figure.over(before))
    judged = filled.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "partition", "messages", "rejected",
        earlier(F.min("messages")).alias("low_messages"), earlier(F.max("messages")).alias("high_messages"),
        earlier(F.max("rejected")).alias("high_rejected"),
    )
    return judged.withColumn(
        "alert",
        F.when(F.col("messages") * 2 < F.col("low_messages"), "low")
        .when(F.col("messages") > 2 * F.col("high_messages"), "high")
        .when(F.col("rejected") > 2 * F.col("high_rejected"), "bad_records"),
    )
