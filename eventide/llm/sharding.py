"""Sharding: a weighted hash tree of regions, racks and shards.

A document descends the tree. At each level the branch with the lowest draw wins. A shard draws
from the hash of the document's key and its own name, scaled by its weight; a branch draws
the lowest number below it, which is what one draw at the branch's whole weight would be. So a change of
weights moves documents only into or out of the subtrees whose weights changed, and
a new shard, wherever it opens, takes documents only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import number_rows, unit_draw


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


def shard_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """Equal shards numbered from 0, filling racks and regions in order."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    racks = [n // per_rack for n in range(shards)]
    return [Shard(f"region-{r // racks_per_region}", f"rack-{r}", n) for n, r in enumerate(racks)]


def _branches(shards: list[Shard], level: str) -> dict[str, list[Shard]]:
    below: dict[str, list[Shard]] = {}
    for s in shards:
        below.setdefault(getattr(s, level), []).append(s)
    return below


def _lowest(hashed: Column, shards: list[Shard], levels: tuple[str, ...] = ("region", "rack")) -> Column:
    """The lowest draw below a branch, with the shard that made it."""
    if levels:
        draws = [_lowest(hashed, below, levels[1:]) for below in _branches(shards, levels[0]).values()]
    else:
        draw = lambda s: -F.log(unit_draw(hashed, F.lit(s.number))) / F.lit(float(s.weight))
        draws = [F.struct(draw(s).alias("draw"), F.lit(s.number).alias("number")) for s in shards]
    return F.array_min(F.array(*draws))


def with_shard(docs: DataFrame, tree: list[Shard], key: str = "doc_id", name: str = "shard") -> DataFrame:
    """Adds the shard number that ``key`` and the tree decide. Null keys share one shard."""
    return docs.withColumn(name, _lowest(F.xxhash64(key), [s for s in tree if s.weight > 0])["number"])


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Puts every document into a shard and gives it a slot there.

    Returns the columns of ``docs`` and ``size`` (UTF-8 bytes of the text, plus 1),
    ``text_crc32``, ``law`` (always ``key``: the doc_id and the shard count decide),
    ``shard``, ``slot`` (0, 1, 2, ... in each shard) and ``grown_shard`` (the place if
    one more shard opened). Columns of ``docs`` with these names are replaced. A null
    text counts as empty; rows that repeat a doc_id share its shard, in slots of their own.
    """
    added = ["size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    kept = [c for c in docs.columns if c.lower() not in added]
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        *kept,
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = with_shard(with_shard(rows, shard_tree(shards)), shard_tree(shards + 1), name="grown_shard")
    slots = number_rows(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
    return slots.select(*kept, *added)
