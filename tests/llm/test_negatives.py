"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoenrich.llm import negatives as module
from geoenrich.llm.negatives import RowIndex, best, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string"


def plain(rows):
    usable = {}
    for i, v, label in sorted((r for r in rows if r[1] and r[2] is not None), key=lambda r: (r[0], r[2])):
        if all(x is not None and math.isfinite(x) for x in v):
            usable.setdefault(i, ([math.floor(256 * float(np.float32(x))) for x in v], label))
    out = set()
    for a, (v, label) in usable.items():
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in usable.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(n, i) for n, i, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near, 1)}
    return out


def made_up(n, seed):
    """Made-up vectors in clouds, with many copies, ties, and rows that can't take part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, 20))
    v = centres[rng.integers(0, 4, n)] + rng.normal(size=(n, 20)) * 0.7
    v[: n // 3] = v[0]
    rows = [(i, x.astype(np.float32).tolist(), int(rng.integers(0, 3))) for i, x in enumerate(v)]
    odd = [(None, 1), ([], 1), ([None] + [1.0] * 19, 1), ([float("nan")] * 20, 1), ([1.0] * 20, None), ([0.0] * 20, 1), ([-5.0] * 20, 9), ([1.0, 2.0], 1), ([2.0, 1.0], 1), ([2.0, 0.9], 2)]
    return rows + [(n + i, x, label) for i, (x, label) in enumerate(odd)]


def result(spark, rows):
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    return {tuple(r) for r in hard_negatives(table, F.col("vec_id") % 5 == 0).collect()}


@pytest.mark.parametrize("tile", [1 << 22, 600])
def test_equals_plain_search(spark, monkeypatch, tile):
    monkeypatch.setattr(module, "TILE_VALUES", tile)
    rows = made_up(130, 4)
    want = plain(rows)
    assert len(want) > 100 and result(spark, rows) == want


def test_repeated_rows_count_once(spark):
    rows = made_up(60, 9)
    assert result(spark, rows + rows) == plain(rows)


def test_rows_that_reach_the_threshold_are_never_left_out():
    rng = np.random.default_rng(2)
    v = np.floor(rng.normal(size=(500, 33)) * 100)
    index = RowIndex(v)
    for share in (0.9, 0.5, 0.2, 0, -np.inf):
        least = np.full(20, share * (v[0] @ v[0]) if share > 0 else share)
        rows, scores = index.scores(v[:20], least)
        exact = v[:20] @ v.T
        assert (scores == exact[:, rows]).all()
        assert set(np.flatnonzero((exact >= least[:, None]).any(0))) <= set(rows)
        assert share < 0.5 or len(rows) < len(v)


def test_first_of_equal_scores_count():
    scores = np.array([[1.0, 3, 3, 3, 2], [5, 1, 1, 1, 1]])
    fits = np.array([[True, True, True, True, True], [False, True, True, False, True]])
    assert best(scores, fits, 2).tolist() == [[False, True, True, False, False], [False, True, True, False, False]]


def test_empty_table(spark):
    assert result(spark, []) == set()
