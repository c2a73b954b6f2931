"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from geoenrich.llm import vectors as module
from geoenrich.llm.vectors import Forest, near_duplicate_vectors, tile_pairs

SCHEMA = "vec_id long, embedding array<float>, label int"


def all_links(rows):
    usable = [(i, np.array(v, np.float64)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    links = set()
    for k, (i, a) in enumerate(usable):
        for j, b in usable[k + 1 :]:
            if len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9:
                links.add((i, j))
    return links


def expected(rows, links):
    root, count = {i: i for i, _ in rows}, dict.fromkeys((i for i, _ in rows), 0)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        count[a] += 1
        count[b] += 1
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: (count[i], find(i)) for i, _ in rows}


def made_up(n, seed=3):
    """Made-up vectors: a tight cloud, chains of neighbours, copies, and unusable ones."""
    rng = np.random.default_rng(seed)
    v = rng.normal(size=(n, 32))
    for i in range(1, n // 3):
        v[i] = v[i - 1] + rng.normal(size=32) * (0.3 if i % 7 else 2)
    v[n // 3 : n // 2] = v[n // 3] + rng.normal(size=(n // 2 - n // 3, 32)) * 0.1
    v[-20:-10], v[-10:] = v[5], v[-30] * 3
    rows = [(i, x.astype(np.float32).tolist()) for i, x in enumerate(v)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0]]
    return rows + [(n + i, x) for i, x in enumerate(odd)]


def result(spark, rows):
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA)
    return {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}


def test_one_leaf_is_exact(spark):
    rows = made_up(300)
    assert result(spark, rows) == expected(rows, all_links(rows))


def test_forest_finds_nearly_all_links(spark, monkeypatch):
    monkeypatch.setattr(module, "LEAF_ROWS", 60)
    rows = made_up(900)
    want, got = expected(rows, all_links(rows)), result(spark, rows)
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(x for x, _ in got.values()) >= 0.95 * sum(x for x, _ in want.values())


def test_large_leaves_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE_ROWS", 50)
    rows = made_up(300)
    assert result(spark, rows) == expected(rows, all_links(rows))
    leaves = spark.range(1000).select(F.col("id").alias("node"), F.lit(5).cast("long").alias("leaf"))
    sizes = [r["count"] for r in tile_pairs(leaves).groupBy("leaf", "one", "other").count().collect()]
    assert len(sizes) == 20 * 21 / 2 and max(sizes) <= 3 * 50


def test_splits_through_near_copies_save_comparisons():
    """A third of the made-up vectors are unequal near copies of one."""
    rng = np.random.default_rng(5)
    v = rng.normal(size=(6000, 64))
    v[:2000] = v[0] + rng.normal(size=(2000, 64)) * 0.2
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    _, leaf = Forest(v, 100_000).leaves(v)
    sizes = np.unique(leaf, return_counts=True)[1].astype(float)
    assert (sizes**2).sum() < module.TREES * len(v) ** 2 / 2


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
