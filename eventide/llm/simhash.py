"""SimHash near-duplicates, found through deletion variants of the fingerprints.

Two 64-bit fingerprints at most 2 bits apart differ by at most one bit in one of their
halves. Each half is indexed 32 times with one bit wiped out, so such a pair meets under
an equal key. Pairs that meet are verified on all 64 bits and joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from eventide.config import checkpoint_root
from eventide.llm.common import salted_join
from eventide.llm.components import connected_components

MAX_BITS = 2
SHINGLE_WORDS = 3
# Keys with more fingerprints than this are compared through two-bit variants instead.
PAIRWISE = 8192


def simhash(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half the hashes of the text's shingles, as a signed 64-bit number."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(parts))
    starts, ends = starts[: len(parts) - size + 1].tolist(), ends[size - 1 :].tolist()
    hashed, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(starts), 100_000):
        block = [hashed(joined[a:b], 42) for a, b in zip(starts[k : k + 100_000], ends[k : k + 100_000], strict=True)]
        bits = np.unpackbits(np.array(block, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


@F.arrow_udf(LongType())
def simhash_of(text: pa.Array) -> pa.Array:
    return pa.array([simhash(t) for t in text.cast(pa.binary()).to_pylist()], pa.int64())


def _variants(fingerprint: Column) -> Column:
    """64 keys: each half with each of its bits wiped out."""
    halves = [F.shiftrightunsigned(fingerprint, 32), fingerprint.bitwiseAND(0xFFFFFFFF)]
    keys = [half.bitwiseAND(0xFFFFFFFF ^ (1 << i)) + F.lit((32 * h + i) << 32) for h, half in enumerate(halves) for i in range(32)]
    return F.array(*keys)


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        up = parent[nodes]
        if np.array_equal(up, nodes):
            return nodes
        nodes = up


def _linked(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that share a key and differ by few bits, each linked to one of its component here."""
    parent = np.arange(len(prints))
    at, gap = np.arange(len(prints)), 1
    while len(at := at[at + gap < len(prints)]) and len(at := at[keys[at] == keys[at + gap]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + gap]) <= MAX_BITS]
        a, b = near, near + gap
        while len(a):
            a, b = _roots(parent, a), _roots(parent, b)
            a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            np.minimum.at(parent, b, a)
        gap += 1
    root = _roots(parent, np.arange(len(prints)))
    moved = root != np.arange(len(prints))
    return prints[moved], prints[root[moved]]


def _link_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each key of rows sorted by key; a null ``b`` marks members of a crowded key."""

    def rows(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        ends = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), ends], ["a", "b"])

    keys, prints, crowded = np.zeros(0, np.int64), np.zeros(0, np.uint64), -1
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.concatenate((keys, batch.column(0).to_numpy()))
        prints = np.concatenate((prints, batch.column(1).to_numpy().view(np.uint64)))
        unfinished = keys == keys[-1]
        over = keys == crowded
        if unfinished.sum() > PAIRWISE or keys[-1] == crowded:
            crowded = keys[-1]
            over |= unfinished
        yield rows(prints[over], None)
        done = ~(unfinished | over)
        yield rows(*_linked(keys[done], prints[done]))
        keys, prints = keys[unfinished & ~over], prints[unfinished & ~over]
    yield rows(*_linked(keys, prints))


def _crowded_links(prints: DataFrame) -> DataFrame:
    """Links among fingerprints of crowded keys: equal with the same two bits wiped out, so none needs verifying."""
    masks = [((1 << i) | (1 << j)) for i in range(64) for j in range(i)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    wiped = prints.select("a", F.explode(F.array(*map(F.lit, signed))).alias("mask"))
    wiped = wiped.withColumn("rest", F.col("a").bitwiseAND(F.bitwise_not("mask")))
    return wiped.select("a", F.min("a").over(Window.partitionBy("mask", "rest")).alias("b")).where("a > b").distinct()


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that connect all of the distinct ``fingerprint`` values at most 2 bits apart."""
    checkpoint_root(prints.sparkSession)
    keyed = prints.select(F.explode(_variants(F.col("fingerprint"))).alias("key"), "fingerprint")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_link_sorted, "a long, b long").distinct().checkpoint()
    crowded = links.where("b is null").select("a")
    near = links.where("b is not null")
    return near.union(_crowded_links(crowded)) if crowded.take(1) else near


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id, kept`` for every row of ``docs``.

    Documents whose fingerprints differ by at most 2 bits are linked, and so are the
    documents that those are linked to; ``component_id`` is the smallest doc_id of such a
    group. ``kept`` marks the group's first document (rows that repeat it whole are all marked).
    Texts without words have fingerprint zero. Rows without a doc_id take part; a
    group of only such rows has a null component_id.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        "doc_id", simhash_of(F.coalesce("text", F.lit(""))).alias("fingerprint"), F.xxhash64("doc_id", "text").alias("row")
    ).checkpoint()
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row"))
    prints = rows.groupBy("fingerprint").agg(first.alias("first")).checkpoint()
    groups = connected_components(fingerprint_links(prints)).withColumnRenamed("node", "fingerprint").checkpoint()
    firsts = groups.join(prints, "fingerprint").groupBy("component").agg(F.min("first").alias("group_first"))
    grouped = salted_join(groups, firsts, "component", "fingerprint").select("fingerprint", "group_first")
    known = prints.join(grouped, "fingerprint", "left").select("fingerprint", F.coalesce("group_first", "first").alias("first"))
    return salted_join(rows, known, "fingerprint", "row").select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"), (F.col("first.row") == F.col("row")).alias("kept"), "row"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with the columns of ``docs``."""
    kept = near_duplicate_groups(docs).where("kept").select(F.col("row").alias("_row")).distinct()
    marked = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    return marked.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
