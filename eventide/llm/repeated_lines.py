"""Deletes runs of lines that stand earlier in the corpus already.

Every line is a number (its hash), so a text is a sequence and each line starts a suffix
of it. Suffixes are sorted by prefix doubling: ranks by the first line, then by pairs of
ranks, which doubles the lines compared each time. Suffixes of equal rank share that many
lines; such an interval of the suffix array is a repeated run, and all starts but the
first in the corpus are later copies. Runs of fewer lines that have many words are
compared by a hash of their lines. Runs that overlap make up the longest ones.

Lines that occur once can't be part of a repeated run and leave before the sort, as do
repeated whole texts, of which one is sorted for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.config import checkpoint_root
from eventide.llm.common import UNSPACED, salted_join

# Lines that a run must have to count as a copy, or else words.
LEAST_LINES = 3
LEAST_WORDS = 50
# A character counts as a word in scripts that are written without spaces.
_WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]+"
_BUCKETS = 4096


def _lines(text: str = "text") -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _ranked(suffixes: DataFrame, second: str) -> DataFrame:
    """Sorts suffixes of equal ``rank`` by ``second``; a rank counts the suffixes before it.

    Works on the counts of distinct pairs, so a frequent line is one row here.
    """
    counts = suffixes.groupBy("rank", second).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("rank").orderBy(second).rowsBetween(Window.unboundedPreceding, -1)
    moved = counts.select("rank", second, (F.col("rank") + F.coalesce(F.sum("n").over(before), F.lit(0))).alias("new"))
    return salted_join(suffixes, moved, ["rank", second], "place").drop("rank", second).withColumnRenamed("new", "rank")


def _by_first_line(lines: DataFrame) -> DataFrame:
    """Ranks by the first line of each suffix, leaving out lines that occur once."""
    counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("bucket", F.shiftright("line", 52))
    sizes = counts.groupBy("bucket").agg(F.sum("n").alias("size"))  # at most 4096 rows
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("size").over(before(Window.orderBy("bucket"))), F.lit(0)).alias("start"))
    inside = F.coalesce(F.sum("n").over(before(Window.partitionBy("bucket").orderBy("line"))), F.lit(0))
    ranks = counts.withColumn("inside", inside).join(F.broadcast(starts), "bucket").select("line", (F.col("start") + F.col("inside")).alias("rank"))
    return salted_join(lines, ranks, "line", "place").where("rank is not null").drop("line")


def suffix_ranks(lines: DataFrame, depth: int) -> DataFrame:
    """``text, place, rank`` of the suffixes that repeat at least one other's first ``depth`` lines or might.

    ``lines`` has ``text`` (a sequence's key), ``place`` (0, 1, ...) and ``line`` (a hash). Equal
    ranks mean equal first ``depth`` lines. Suffixes that are shorter or hold a line that occurs once there are left out.
    """
    ranked, known = _by_first_line(lines), 1
    while known < depth:
        step = min(known, depth - known)
        ahead = Window.partitionBy("text").orderBy("place").rangeBetween(step, step)
        ranked = _ranked(ranked.withColumn("next", F.max("rank").over(ahead)).where("next is not null"), "next")
        known += step
    return ranked


def _wordy_runs(texts: DataFrame, least_lines: int) -> DataFrame:
    """``text, owner, place, size, run`` of all runs below ``least_lines`` lines with ``LEAST_WORDS`` words; ``run`` is a hash."""

    def runs(size: int) -> Column:
        words = lambda i: sum((F.get("words", i + n).cast("int") for n in range(size)), F.lit(0))
        run = lambda i: F.struct(i.cast("long").alias("place"), F.lit(size).alias("size"), F.xxhash64(*(F.get("lines", i + n) for n in range(size))).alias("run"))
        places = F.filter(F.transform("lines", lambda _, i: i), lambda i: words(i) >= LEAST_WORDS)  # null past the end
        return F.transform(places, run)

    return texts.select("text", "owner", F.inline(F.concat(*map(runs, range(1, least_lines)))))


def repeated_runs(docs: DataFrame, least_lines: int = LEAST_LINES) -> DataFrame:
    """``text, runs``: for each distinct text (by hash) with copied lines, its runs as (first, last) line places."""
    checkpoint_root(docs.sparkSession)
    words = F.transform(_lines(), lambda x: F.least(F.regexp_count(x, F.lit(_WORD)), F.lit(LEAST_WORDS)).cast("byte"))
    hashed = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text"), F.transform(_lines(), lambda x: F.xxhash64(x)).alias("lines"), words.alias("words"))
    owner = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id")).alias("owner")
    texts = hashed.groupBy("text").agg(owner, F.first("lines").alias("lines"), F.first("words").alias("words")).checkpoint()
    lines = texts.select("text", F.posexplode("lines").alias("place", "line")).withColumn("place", F.col("place").cast("long"))
    ranked = suffix_ranks(lines, least_lines).join(texts.select("text", "owner"), "text").withColumn("size", F.lit(least_lines)).withColumnRenamed("rank", "run")
    if least_lines > 1:
        ranked = ranked.unionByName(_wordy_runs(texts, least_lines))
    ranked = ranked.withColumn("start", F.struct("owner", "text", "place")).drop("owner").checkpoint()
    firsts = ranked.groupBy("size", "run").agg(F.min("start").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    copies = salted_join(ranked, firsts, ["size", "run"], "place").where(F.col("first") < F.col("start"))
    copies = copies.select("text", "place", (F.col("place") + F.col("size") - 1).alias("end"))
    order = Window.partitionBy("text").orderBy("place", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("place") > reached + 1, F.lit(True)).cast("int")
    runs = copies.withColumn("fresh", fresh).withColumn("island", F.sum("fresh").over(order)).groupBy("text", "island")
    spans = runs.agg(F.min("place").alias("first"), F.max("end").alias("last"))
    return spans.groupBy("text").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def drop_repeated_lines(docs: DataFrame, least_lines: int = LEAST_LINES) -> DataFrame:
    """``doc_id, text, n_lines, n_removed``: every document without lines copied from earlier in the corpus.

    A line goes if it lies in a run of ``least_lines`` lines, or of ``LEAST_WORDS`` words on fewer, that also
    starts earlier: in a document with a smaller doc_id, or further up in the same one. Lines end at ``\\n``;
    spaces count. Of equal texts, however short, all but that of the smallest doc_id are copies; rows
    that repeat a doc_id with its text get the same result. Null texts count as empty, null ids come last.
    """
    runs = repeated_runs(docs, least_lines)
    owners = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("_key")).groupBy("_key").agg(F.min("doc_id").alias("_owner"))
    marks = owners.join(runs.withColumnRenamed("text", "_key"), "_key", "left")
    keyed = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("_key"))
    joined = salted_join(keyed, marks, "_key", "doc_id").withColumn("lines", _lines())
    copied = ~F.col("doc_id").eqNullSafe(F.col("_owner")) & (F.coalesce("text", F.lit("")) != "")
    outside = F.filter("lines", lambda _, i: ~F.exists("runs", lambda r: i.between(r["first"], r["last"])))
    kept = F.when(copied, F.array().cast("array<string>")).when(F.col("runs").isNull(), F.col("lines")).otherwise(outside)
    return joined.withColumn("kept", kept).select(
        "doc_id", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_removed")
    )
