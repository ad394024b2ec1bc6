"""Exact quantiles of groups of any size, without holding a group in one task.

Values are counted first, so equal values are one row. A rank is then found from
running totals taken in two steps: over coarse ranges of values, and inside each range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct whole values in one range at most: a million microseconds is a second.
RANGE_WIDTH = 1 << 20


def join_groups(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys``, where null equals null; the keys appear once."""
    names = {k: f"_right_{k}" for k in keys}
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(name)) for k, name in names.items()])
    return left.join(right.withColumnsRenamed(names), same, "left").drop(*names.values())


def exact_quantiles(
    df: DataFrame, keys: list[str], value: str, fractions: dict[str, float], scale: float = 1.0, width: int = RANGE_WIDTH
) -> DataFrame:
    """Per group of ``keys``, the exact quantile of integral column ``value`` for each fraction.

    Quantiles interpolate linearly between the values at 0-based positions
    ``floor(p * (m - 1))`` and ``ceil(p * (m - 1))`` of the ``m`` sorted non-null
    values, like Spark's ``percentile``. Results are divided by ``scale`` and returned as
    DOUBLE columns named by ``fractions``' keys. Groups without values are absent.
    """
    v = F.col(value).cast("long")
    counts = df.select(*keys, v.alias("_v")).where("_v is not null").groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_range", F.floor(F.col("_v") / width))
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumns({"_start": F.coalesce(F.sum("_size").over(earlier), F.lit(0)), "_m": F.sum("_size").over(group)})
    ranked = join_groups(counts, ranges, [*keys, "_range"])
    upto = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("_end", F.col("_start") + F.sum("_n").over(upto))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_n")), F.col("_v"))) / F.lit(scale)

    found = []
    for name, p in fractions.items():
        place = F.lit(p) * (F.col("_m") - 1)
        found += [value_at(F.floor(place)).alias(f"_low_{name}"), value_at(F.ceil(place)).alias(f"_high_{name}")]
    rows = ranked.groupBy(*keys).agg(F.first("_m").alias("_m"), *found)
    part = lambda p: F.lit(p) * (F.col("_m") - 1) - F.floor(F.lit(p) * (F.col("_m") - 1))
    return rows.select(
        *keys, *[(F.col(f"_low_{n}") + part(p) * (F.col(f"_high_{n}") - F.col(f"_low_{n}"))).alias(n) for n, p in fractions.items()]
    )
