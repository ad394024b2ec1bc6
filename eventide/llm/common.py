"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.config import checkpoint_root, run_folder

# Characters of scripts that put no spaces between words, for use in a regular expression's brackets:
# Thai to Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def unit_draw(*columns: Column | str) -> Column:
    """A repeatable uniform draw in (0, 1) from the hash of ``columns``."""
    top_bits = F.shiftrightunsigned(F.xxhash64(*columns), 11)
    return (top_bits.cast("double") + 0.5) * F.lit(2.0**-53)


def salted_join(left: DataFrame, right: DataFrame, key: str | list[str], spread: str, salts: int = 32) -> DataFrame:
    """Left join on ``key``, safe when one key holds much of ``left``.

    The rows of a key are dealt over ``salts`` tasks by the hash of column
    ``spread``. ``right`` has one row for each key and is repeated that often,
    so keep it narrow. A null key finds no partner.
    """
    many = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    dealt = left.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    keys = [key] if isinstance(key, str) else key
    return dealt.join(many, [*keys, "_salt"], "left").drop("_salt")


def number_rows(rows: DataFrame, group: str, order: list[str], name: str, buckets: int = 2048) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... without gaps inside each ``group``.

    A group is cut into hash buckets that are numbered in parallel; only the
    bucket sizes (``buckets`` rows for each group, so the groups must be few) are
    added up first and sent to every task.
    """
    cut = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    sizes = cut.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return (
        cut.withColumn("_place", place)
        .join(F.broadcast(starts), [group, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_place") - 1)
        .drop("_bucket", "_start", "_place")
    )


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written once as Parquet below the shared checkpoint folder, and read from there."""
    path = run_folder(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def group_name(column: str) -> Column:
    """A text for each value of ``column`` that is never null and sorts null first; texts keep their order."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def positions(rows: DataFrame, group: str, order: list[str], name: str, total: str) -> DataFrame:
    """Adds ``name``: the place 0, 1, 2, ... of each row in its ``group`` by ``order``, and ``total``: the group's rows.

    ``group`` has no nulls; in ``order`` they come first. Rows are sorted by ranges of both, so
    many tasks share a large group. Only the row counts of each group and range are added up.
    """
    checkpoint_root(rows.sparkSession)
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # The ids are the number of the range, then the place in it.
    ranged = ranged.withColumns({"_at": F.monotonically_increasing_id(), "_range": F.spark_partition_id()}).checkpoint()
    counts = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        group, "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(Window.partitionBy(group)).alias(total),
    )
    return ranged.join(starts, [group, "_range"]).withColumn(name, F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")
