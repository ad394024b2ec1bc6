"""Near-duplicate embeddings: spherical k-means cells, compared block by block.

The centres are fitted on a bounded sample. Every vector belongs to the cell of its nearest centre
and also visits the cells that are almost as near, since a near-duplicate may lie just across a border.
Inside a cell, vectors are dealt into blocks and each pair of blocks is one product of matrices, so no task
holds more than two blocks, however full the cell. Equal vectors are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from eventide.llm.common import salted_join, stored, unit_draw
from eventide.llm.components import connected_components

MIN_COSINE = 0.95
# Vectors that the centres are fitted on, about; and the most cells.
SAMPLE = 32_768
MAX_CELLS = 4_096
BLOCK_ROWS = 2_048
# Two centres closer than this become one, so that a crowd of near copies is one cell and not many that all visit each other.
CENTRES_APART = 0.8


def unit_vectors(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers would leave the range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means: at most ``cells`` centres of length 1."""
    draw = np.random.default_rng(1)
    centres = sample[draw.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        for part in np.array_split(sample, len(sample) // 4096 + 1):
            np.add.at(sums, (part @ centres.T).argmax(axis=1), part)
        lengths = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    apart: list[np.ndarray] = []
    for centre in centres:
        if not apart or (np.array(apart) @ centre).max() < CENTRES_APART:
            apart.append(centre)
    return np.array(apart)


def border_width(sample: np.ndarray, centres: np.ndarray, cosine: float) -> float:
    """How much less near than its own centre another one may be for a vector to visit that cell too.

    Each sampled vector gets a made-up partner at exactly ``cosine``, in the direction of another sampled vector. The width is
    the least at which one of the two visits the other's cell in every such pair.
    """
    width = 0.0
    others = np.roll(sample, 1, axis=0)
    for x, z in zip(np.array_split(sample, len(sample) // 4096 + 1), np.array_split(others, len(sample) // 4096 + 1), strict=True):
        aside = z - (x * z).sum(axis=1, keepdims=True) * x
        length = np.sqrt((aside * aside).sum(axis=1, keepdims=True))
        y = cosine * x + np.sqrt(1 - cosine**2) * aside / np.maximum(length, 1e-9)
        at_x, at_y, row = x @ centres.T, y @ centres.T, np.arange(len(x))
        home_x, home_y = at_x.argmax(axis=1), at_y.argmax(axis=1)
        missing = np.minimum(at_x[row, home_x] - at_x[row, home_y], at_y[row, home_y] - at_y[row, home_x])
        width = max(width, missing.max(initial=0.0))
    return float(width)


def _cells_of(centres: np.ndarray, width: float):
    """Column function: the cell of a vector, then those that it visits; -1 for vectors of another length."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def cells(vectors: pa.Array) -> pa.Array:
        out: list[list[int]] = [[-1]] * len(vectors)
        fitting = np.flatnonzero(vectors.value_lengths().to_numpy() == centres.shape[1])
        for part in np.array_split(fitting, len(fitting) // 4096 + 1):
            if len(part):
                near = unit_vectors(vectors.take(pa.array(part))) @ centres.T
                for row, scores, home in zip(part.tolist(), near, near.argmax(axis=1).tolist(), strict=True):
                    out[row] = [home, *(c for c in np.flatnonzero(scores >= scores[home] - width).tolist() if c != home)]
        return pa.array(out, pa.list_(pa.int32()))

    return cells


def _forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that the edges ``a, b`` connect it to."""
    root = np.arange(size)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, up := root[root]):
            root = up
    return root


def _compare(cosine: float):
    """Links between the vectors of a pair of blocks that ask and those that answer."""

    def compared(tile: pa.Table) -> pa.Table:
        column = lambda name: tile.column(name).to_numpy()
        node, copies, cell = column("node"), column("copies"), column("cell")[0]
        vectors, cells = unit_vectors(tile.column("embedding")), tile.column("cells").combine_chunks()
        home = cells.flatten().to_numpy()[cells.offsets.to_numpy()[:-1] - cells.offsets[0].as_py()]
        asks, answers = np.flatnonzero(column("asks")), np.flatnonzero(column("answers"))
        near = vectors[asks] @ vectors[answers].T >= cosine
        near &= node[asks][:, None] != node[answers]
        guests = home[asks] != cell
        if near[guests].any():
            # Where each of two vectors visits the other's cell, only the lower cell counts them.
            visits = [set(c) for c in cells.take(pa.array(answers)).to_pylist()]
            for other in np.unique(home[asks][guests]).tolist():
                if other < cell:
                    near[np.ix_(home[asks] == other, [other in v for v in visits])] = False
        links = np.zeros(len(node), np.int64)
        links[asks] += near @ copies[answers]
        links[answers] += copies[asks][guests] @ near[guests]
        a, b = np.nonzero(near)
        root = _forest(len(node), asks[a], answers[b])
        linked = np.flatnonzero((links > 0) | (root != np.arange(len(node))))
        return pa.table({"node": node[linked], "links": links[linked], "other": node[root[linked]]})

    return compared


def _usable(vector: str) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def embedding_groups(vectors: DataFrame, cosine: float = MIN_COSINE, cells: int | None = None) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``; other columns are ignored).

    Vectors whose cosine is ``cosine`` or more are linked: ``n_links`` counts a vector's links, ``component_id`` is
    the smallest vec_id that links lead to, and ``kept`` marks the group's representative, which has that vec_id. Vectors that are
    null, empty, zero or hold a null or non-finite number have no links; nor do vectors of different lengths. Rows without a vec_id take part, but name no group.

    Pairs right at the threshold may be missed where both vectors lie deep in different cells; see ``border_width``.
    ``cells`` is the number of cells, by default the square root of the number of vectors.
    """
    # Equal vectors are told by 128 bits of hash, so that whole vectors need not be sorted and joined.
    hashes = [F.xxhash64("embedding").alias("hash"), F.xxhash64(F.lit(1), "embedding").alias("hash2")]
    usable = vectors.where(_usable("embedding")).groupBy(*hashes).agg(
        F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first")
    )
    distinct = stored(usable.withColumn("node", F.monotonically_increasing_id()), "embeddings")
    lengths = distinct.groupBy(F.size("embedding").alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "length").first()
    if lengths is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    drawn = distinct.where((F.size("embedding") == lengths.length) & (unit_draw("node") <= SAMPLE / lengths.n)).limit(2 * SAMPLE)
    sample = drawn.select("embedding").toArrow().column(0)
    sample = unit_vectors(sample) if len(sample) else np.eye(1, lengths.length)
    centres = fit_centres(sample, min(MAX_CELLS, cells or int(lengths.n**0.5) + 1))
    placed = distinct.withColumn("cells", _cells_of(centres, border_width(sample, centres, cosine))("embedding"))
    placed = stored(placed.drop("hash", "hash2", "first").select("*", F.size("embedding").alias("length")), "cells")

    members = placed.select("length", F.posexplode("cells").alias("visit", "cell"))
    full = members.groupBy("length", "cell").agg(F.count(F.lit(1)).alias("asking"), F.count_if(F.col("visit") == 0).alias("answering"))
    blocks = full.select("length", "cell", *[F.greatest(F.ceil(F.col(c) / BLOCK_ROWS), F.lit(1)).cast("int").alias(c) for c in ("asking", "answering")])
    rows = placed.select("length", "node", "copies", "embedding", "cells", F.posexplode("cells").alias("visit", "cell"))
    dealt = salted_join(rows, blocks, ["length", "cell"], "node").withColumns({
        "ask": F.pmod(F.xxhash64("node"), "asking").cast("int"), "answer": F.pmod(F.xxhash64("node"), "answering").cast("int"), "own": F.col("visit") == 0,
    })
    asked = F.transform(F.sequence(F.lit(0), F.col("answering") - 1), lambda b: F.struct(
        F.col("ask").alias("ask"), b.alias("answer"), F.lit(True).alias("asks"), (F.col("own") & (b == F.col("answer"))).alias("answers")))
    others = F.filter(F.sequence(F.lit(0), F.col("asking") - 1), lambda b: F.col("own") & (b != F.col("ask")))
    answered = F.transform(others, lambda b: F.struct(b.alias("ask"), F.col("answer").alias("answer"), F.lit(False).alias("asks"), F.lit(True).alias("answers")))
    tiles = dealt.select("length", "cell", "node", "copies", "embedding", "cells", F.explode(F.concat(asked, answered)).alias("in")).select("*", "in.*").drop("in")
    found = stored(tiles.groupBy("length", "cell", "ask", "answer").applyInArrow(_compare(cosine), "node long, links long, other long"), "links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b"))).join(distinct.select("node", "first"), "node")
    names = groups.groupBy("component").agg(F.min("first").alias("name"))
    named = salted_join(groups, names, "component", "node").select("node", "name")
    known = distinct.join(links, "node", "left").join(named, "node", "left").select(
        "hash", "hash2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("name", "first").alias("component_id"), F.lit(True).alias("usable")
    )
    out = salted_join(vectors.select("vec_id", *hashes), known, ["hash", "hash2"], "vec_id")
    group = F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), group.alias("component_id"), F.col("vec_id").eqNullSafe(group).alias("kept"))
