"""A dataset manifest: Merkle trees over records, with a proof for each of them.

The records of one group (such as a source) are leaves in key order; every ``FANOUT``
neighbours hash to a parent until one node is left, the group's root. The roots of all
groups are the leaves of one more tree, whose root stands for the whole dataset.

Leaves are cut into aligned blocks that are whole subtrees, and each block builds its own
part of the tree. Then the blocks swap hashes like a butterfly network: in each round, the
``FANOUT`` blocks at the same place below neighbouring nodes meet, and all of them hash the
same parent. So every block learns the siblings on its way to the root by itself; nothing
has to be sent back down the tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.common import group_name, positions, stored

FANOUT = 16
# Levels that a block of leaves builds alone: a block has FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 2

_NO_STEPS = "array<struct<left:string,right:string>>"


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record, in hex: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(proof: Column | str) -> Column:
    """All sibling digests of a proof as one text, level by level from the leaf, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _height(leaves: str, fanout: int) -> Column:
    """Levels above the leaves until one node is left."""
    return F.size(F.filter(F.array(*[F.lit(fanout**i).cast("decimal(38,0)") for i in range(30) if fanout**i < 1 << 63]), lambda n: n < F.col(leaves)))


def _run(nodes: Column, place: Column, fanout: int) -> Column:
    return F.slice(nodes, (F.floor(place / fanout) * fanout + 1).cast("int"), F.lit(fanout))


def _step(run: Column, digit: Column) -> Column:
    """The siblings of node ``digit`` of a run, as the texts before and after it."""
    digit = digit.cast("int")
    return F.struct(
        F.array_join(F.slice(run, F.lit(1), digit), "").alias("left"),
        F.array_join(F.slice(run, digit + 2, F.size(run)), "").alias("right"),
    )


def _parents(nodes: Column, fanout: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(fanout)), lambda i: F.sha2(F.array_join(F.slice(nodes, i + 1, F.lit(fanout)), ""), 256))


def _climb(blocks: DataFrame, group: str, level: int, fanout: int) -> DataFrame:
    """Adds ``root`` and ``upper``, the proof from a block's node ``top_node`` up to its group's root.

    ``block`` numbers a group's blocks from 0, ``height`` is the height of its tree, and blocks are nodes of
    level ``level``.
    """
    top = blocks.agg(F.max("height")).first()[0] or 0
    last = F.floor((F.col("leaves") - 1) / fanout**level)
    out = blocks.withColumns({"root": F.col("top_node"), "upper": F.array().cast(_NO_STEPS), "_last": last.cast("long")})
    for done in range(max(top - level, 0)):
        below, width = fanout**done, fanout ** (done + 1)
        low = F.col("block") % below
        # The last node of a level may stand above fewer blocks than its neighbours: these then meet more partners.
        short = F.floor(F.col("block") / below) == F.floor(F.col("_last") / below)
        lows = F.when(short, F.sequence(low, F.lit(below - 1).cast("long"), F.col("_last") % below + 1)).otherwise(F.array(low))
        meeting = out.withColumn("_low", F.explode(lows)).withColumn("_digit", (F.floor(F.col("block") / below) % fanout).cast("int"))
        partners = Window.partitionBy(group, F.floor(F.col("block") / width), "_low")
        run = F.transform(F.array_sort(F.collect_list(F.struct("_digit", "root")).over(partners)), lambda x: x["root"])
        met = meeting.withColumn("_run", run).where(F.col("_low") == low)
        rises = F.col("height") > level + done
        out = met.withColumns({
            "upper": F.when(rises, F.concat("upper", F.array(_step(F.col("_run"), F.col("_digit"))))).otherwise(F.col("upper")),
            "root": F.when(rises, F.sha2(F.array_join("_run", ""), 256)).otherwise(F.col("root")),
        }).drop("_low", "_digit", "_run")
    return out.drop("_last")


def manifest(records: DataFrame, group: str, key: str, leaf: str = "leaf", fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``proof`` to every record.

    ``leaf`` is the record's digest. The leaves of each ``group`` ascend by ``key``, nulls first; records with
    equal keys are ordered by their digests. Groups are ordered by name, null first. ``proof`` has a step for each level up to ``root``:
    the siblings' digests before and after the record's own node. A group of one record has its leaf as
    root. An empty table gives an empty result. Input columns named ``subroot``, ``root`` or ``proof`` are replaced.
    """
    columns = [c for c in records.columns if c.lower() not in ("subroot", "root", "proof")]
    size = fanout**block_levels
    rows = records.select(F.struct(*columns).alias("record"), group_name(group).alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("leaf"))
    placed = positions(stored(rows, "manifest"), "tree", ["key", "leaf"], "place", "leaves")
    in_block = F.array_sort(F.collect_list(F.struct((F.col("place") % size).cast("int").alias("at"), "leaf", "record")))
    blocks = placed.groupBy("tree", "leaves", F.floor(F.col("place") / size).alias("block")).agg(in_block.alias("rows"))
    blocks = blocks.withColumns({"height": _height("leaves", fanout), "_level0": F.transform("rows", lambda r: r["leaf"])})
    for n in range(block_levels):
        nodes = F.col(f"_level{n}")
        blocks = blocks.withColumn(f"_level{n + 1}", F.when(F.col("height") > n, _parents(nodes, fanout)).otherwise(nodes))
    blocks = blocks.withColumn("top_node", F.element_at(f"_level{block_levels}", 1)).checkpoint()

    heads = blocks.select("tree", "block", "leaves", "height", "top_node")
    climbed = _climb(heads, "tree", block_levels, fanout).checkpoint()
    roots = climbed.where("block = 0").select(F.lit("all").alias("all"), "tree", F.col("root").alias("subroot"))
    trees = positions(roots, "all", ["tree"], "block", "leaves").withColumns({"height": _height("leaves", fanout), "top_node": F.col("subroot")})
    above = _climb(trees.checkpoint(), "all", 0, fanout).select("tree", "subroot", "root", F.col("upper").alias("above"))
    ways = climbed.select("tree", "block", "upper").join(above, "tree")

    def step(row: Column, level: int) -> Column:
        place = F.floor(row["at"] / fanout**level)
        return F.when(F.col("height") > level, _step(_run(F.col(f"_level{level}"), place, fanout), place % fanout))

    proved = F.transform("rows", lambda r: F.struct(r["record"].alias("record"), F.array_compact(F.array(*[step(r, n) for n in range(block_levels)])).alias("own")))
    out = blocks.join(ways, ["tree", "block"]).select("subroot", "root", "upper", "above", F.explode(proved).alias("row"))
    own = F.col("row.own").cast(_NO_STEPS)
    return out.select("row.record.*", "subroot", "root", F.concat(own, "upper", "above").alias("proof"))
