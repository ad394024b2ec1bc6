"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is its target share of the text over its present share.
Each document is repeated as often as a Poisson draw with that mean says. The draw
inverts the distribution at a number hashed from the document's id and the seed, so
every run repeats the same documents.

Targets are named weights, or follow from the sources' sizes: with ``temper`` 0.5, a source of four times the text
gets twice the share, so that large sources are held down and small ones are seen more often.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.config import checkpoint_root
from eventide.llm.common import salted_join, unit_draw

# Label of all sources that have no weight of their own.
REST = "*"
TEMPER = 0.5
# Sources whose rates, about 400 bytes each, are sent to every task.
MOST_SENT = 20_000


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0, temper: float = TEMPER) -> DataFrame:
    """``label, rate``: the mean copies of a document for each source, or for each name in ``weights``.

    Weights of sources without any text are dealt to the others in proportion.
    """
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    sizes = docs.groupBy(_label(weights).alias("label")).agg(F.sum(size).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(temper))
    else:
        weight = F.coalesce(F.create_map(*[F.lit(x) for k, w in weights.items() for x in (k, float(w))])[F.col("label")], F.lit(0.0))
    weighed = sizes.withColumn("weight", weight)
    totals = weighed.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))  # one row
    rate = F.coalesce(F.try_divide(F.col("weight") * F.col("all_size") * epochs, F.col("all_weight") * F.col("size")), F.lit(0.0))
    return weighed.join(F.broadcast(totals)).select("label", rate.alias("rate"))


def _label(weights: Mapping[str, float] | None) -> Column:
    if weights is None:
        return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    named = [k for k in weights if k != REST]
    return F.when(F.col("source").isin(named), F.col("source")).otherwise(F.lit(REST))


def poisson_steps(mean: Column) -> Column:
    """P(copies <= k) for k = 0, 1, 2, ... until what is left is below any draw."""
    longest = (mean + 12 * F.sqrt(mean) + 24).cast("int")
    kind = "struct<log_p:double,below:double,steps:array<double>>"
    start = F.struct(-mean, F.exp(-mean), F.array(F.exp(-mean))).cast(kind)

    def step(so_far: Column, k: Column) -> Column:
        log_p = so_far["log_p"] + F.coalesce(F.log(mean), F.lit(float("-inf"))) - F.log(k)
        below = F.least(so_far["below"] + F.exp(log_p), F.lit(1.0))
        return F.struct(log_p, below, F.concat(so_far["steps"], F.array(below))).cast(kind)

    return F.aggregate(F.sequence(F.lit(1), longest), start, step)["steps"]


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0, seed: int = 1, temper: float = TEMPER
) -> DataFrame:
    """Repeats documents so that each source fills its share of the text, in random order.

    ``weights`` maps source names to shares, ``*`` standing for all other sources and
    for null; without ``*`` those are left out. Without ``weights`` every source, null too, gets a share by its
    size (see ``temper`` above). The result has about ``epochs`` times the
    bytes of ``docs``, its columns, and ``copy`` (1, 2, ...; an input column of that name
    is replaced). Rows that repeat a doc_id are repeated equally often. An empty table
    stays empty.
    """
    checkpoint_root(docs.sparkSession)
    columns = [c for c in docs.columns if c.lower() != "copy"]
    steps = repetition_rates(docs, weights, epochs, temper).select("label", poisson_steps(F.col("rate")).alias("steps"))
    rows = docs.select(F.struct(*columns).alias("doc"), _label(weights).alias("label"), unit_draw("doc_id", F.lit(seed)).alias("draw"))
    copies = F.size(F.filter("steps", lambda below: below <= F.col("draw")))
    steps = steps.checkpoint()
    # A few sources are sent to every task, so that texts stay where they are; many are met by salted keys.
    joined = rows.join(F.broadcast(steps), "label") if steps.count() <= MOST_SENT else salted_join(rows, steps, "label", "draw")
    return (
        joined
        .select("doc", copies.alias("copies"))
        .where("copies > 0")
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("order", F.xxhash64(F.lit(seed), "copy", "doc.doc_id"))
        .repartition("order")
        .sortWithinPartitions("order")
        .select("doc.*", "copy")
    )
