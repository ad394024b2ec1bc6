"""Manifests against a plain recursive tree. All records are made up for the tests."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from eventide.llm import merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """The root, and the siblings of each leaf from the bottom up."""
    ways, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for leaf, place in enumerate(at):
            run = runs[place // fanout]
            ways[leaf] += "".join(x for i, x in enumerate(run) if i != place % fanout)
            at[leaf] = place // fanout
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], ways


def plain_manifest(rows, fanout):
    groups = {}
    for source, key, leaf in rows:
        groups.setdefault(source, []).append((key is not None, key, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for *_, leaf in sorted(groups[s])], fanout) for s in names}
    root, above = plain_tree([trees[s][0] for s in names], fanout)
    return root, {
        (s, key, leaf): (trees[s][0], way + up)
        for s, up in zip(names, above, strict=True) for (_, key, leaf), way in zip(sorted(groups[s]), trees[s][1], strict=True)
    }


@pytest.mark.parametrize(("fanout", "block_levels", "sizes"), [(2, 1, [1, 2, 3, 13, 21, 0, 5]), (3, 2, [100, 1, 9, 10, 28]), (16, 2, [700, 16, 17])])
def test_manifest_equals_a_plain_tree(spark, fanout, block_levels, sizes):
    draw = random.Random(fanout)
    rows = [(None if g == 1 else f"s{g}", key, digest(f"{g}/{key}")) for g, n in enumerate(sizes) for key in draw.sample(range(10_000), n)]
    docs = spark.createDataFrame(draw.sample(rows, len(rows)), "source string, doc_id long, leaf string").withColumn("root", F.lit(0)).withColumn("leaves", F.lit("x"))
    got = merkle.manifest(docs, "source", "doc_id", fanout=fanout, block_levels=block_levels)
    assert got.columns == ["source", "doc_id", "leaf", "leaves", "subroot", "root", "proof"]
    root, expected = plain_manifest(rows, fanout)
    found = got.select("*", merkle.siblings("proof").alias("way"), merkle.fold("leaf", "proof").alias("again")).collect()
    assert {(r.source, r.doc_id, r.leaf): (r.subroot, r.way) for r in found} == expected
    assert {r.root for r in found} == {r.again for r in found} == {root} and len(found) == len(rows)


def test_odd_records(spark):
    rows = [(None, None, None), (None, None, None), ("", 7, "a"), ("a", 7, "é"), ("a", 7, "é"), ("a", None, "x" * 1_000_000)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string")
    leaves = docs.withColumn("leaf", merkle.record_digest("doc_id", "source", "text"))
    got = merkle.manifest(leaves, "source", "doc_id").withColumn("again", merkle.fold("leaf", "proof")).collect()
    assert len(got) == len(rows) and all(r.again == r.root for r in got)
    assert {r.leaf for r in got if r.text == "é"} == {digest("1:71:a2:é")} and {r.leaf for r in got if r.text is None} == {digest("---")}
    assert merkle.manifest(leaves.limit(0), "source", "doc_id").collect() == []


def test_manifest_of_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet"))
    leaves = docs.select("doc_id", "source", merkle.record_digest(*docs.columns).alias("leaf"))
    rows = [tuple(r) for r in leaves.select("source", "doc_id", "leaf").collect()]
    root, expected = plain_manifest(rows, 16)
    found = merkle.manifest(leaves, "source", "doc_id").select("*", merkle.siblings("proof").alias("way")).collect()
    assert len(found) == len(rows) and {r.root for r in found} == {root}
    assert all(expected[r.source, r.doc_id, r.leaf][0] == r.subroot for r in found)
