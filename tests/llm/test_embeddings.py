"""Groups of near-duplicate embeddings against all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest

from eventide.llm import embeddings


def plain_groups(rows, cosine=0.95):
    """vec_id to (links, smallest vec_id reached)."""
    usable = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    out = {i: (0, i) for i, _ in rows}
    for length in {len(v) for _, v in usable}:
        ids = [i for i, v in usable if len(v) == length]
        unit = np.array([v for _, v in usable if len(v) == length], np.float64)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        near = unit @ unit.T >= cosine
        group = list(range(len(ids)))
        while True:
            least = [min(group[j] for j in np.flatnonzero(near[i])) for i in range(len(ids))]
            if least == group:
                break
            group = least
        name = {g: min(i for i, own in zip(ids, group, strict=True) if own == g) for g in set(group)}
        out |= {i: (int(near[k].sum()) - 1, name[group[k]]) for k, i in enumerate(ids)}
    return out


def made_up(seed: int, singles: int, groups: list[tuple[int, float]], length: int = 32):
    draw = np.random.default_rng(seed)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    parts = [draw.normal(size=(singles, length))]
    for size, spread in groups:
        parts.append(unit(draw.normal(size=length)) + spread * unit(draw.normal(size=(size, length))))
    vectors = np.concatenate(parts).astype(np.float32)
    ids = draw.permutation(len(vectors)).tolist()
    return [(i, v.tolist()) for i, v in zip(ids, vectors, strict=True)]


@pytest.mark.parametrize("block_rows", [64, embeddings.BLOCK_ROWS])
def test_groups_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block_rows)
    rows = made_up(3, 900, [(400, 0.15), (200, 0.23), (60, 0.3), *[(3, 0.2)] * 100])
    rows += [(5000 + i, rows[-1][1]) for i in range(150)] + [(6000, (np.array(rows[0][1]) * 1e30).tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' as node", "7 as cells")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.embedding_groups(table).collect()}
    expected = plain_groups(rows)
    links = sum(n for n, _ in expected.values())
    assert links > 50_000 and found.keys() == expected.keys()
    assert all(found[i][0] <= n for i, (n, _) in expected.items())
    assert sum(n for n, *_ in found.values()) >= 0.999 * links
    assert np.mean([found[i][1] == g for i, (_, g) in expected.items()]) > 0.995
    assert all(kept == (i == g) for i, (_, g, kept) in found.items())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0, 0.0]), (8, [3.0, 0.0]),
            (9, [1.0, 0.0, 0.0]), (10, [-1.0, 0.0]), (11, [1.0, 0.01]), (12, [2.0, 0.0, 0.0]), (13, [1.0, 0.0])]
    table = spark.createDataFrame([*rows, (None, [-1.0, 0.0]), (None, None), (None, [0.0, 1.0])], "vec_id long, embedding array<float>")
    found = sorted(tuple(r) for r in embeddings.embedding_groups(table).collect() if r.vec_id is not None)
    expected = {**dict.fromkeys((1, 2, 3, 4, 5, 6), (0, None)), 7: (3, 7), 8: (3, 7), 11: (3, 7), 13: (3, 7), 9: (1, 9), 12: (1, 9), 10: (1, 10)}
    assert found == sorted((i, n, g or i, (g or i) == i) for i, (n, g) in expected.items())
    unnamed = [tuple(r)[1:] for r in embeddings.embedding_groups(table).where("vec_id is null").collect()]
    assert sorted(unnamed, key=str) == [(0, None, True), (0, None, True), (1, 10, False)]
    assert embeddings.embedding_groups(table.limit(0)).collect() == []
