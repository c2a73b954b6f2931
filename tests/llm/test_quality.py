"""Quality scores on held-out rows of a made-up corpus."""

from __future__ import annotations

import random

from geoenrich.llm.quality import quality_scores


def test_held_out_rows(spark):
    """Made-up prose, and junk of capitals, repeated words or marks."""
    rng = random.Random(8)
    rows = []
    for i in range(800):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(10, 150))]
        if i % 4 == 0:
            junk = i // 4 % 3
            words = [w.upper() + "!!" for w in words] if junk == 0 else [w for w in words[:8] for _ in range(9)] if junk == 1 else [w + " |" for w in words]
        rows.append((i, " ".join(words), int(i % 4 > 0), len(" ".join(words))))
    odd = [(9001, None, None), (9002, "", -5), (9003, " \n", 2)]
    docs = spark.createDataFrame([(i, t, n, 1.0) for i, t, _, n in rows] + [(*x, 1.0) for x in odd], "doc_id long, text string, n_chars long, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q, _ in rows if i % 5] + [(10, None), (99999, 0)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_scores(docs, labels).collect()}
    assert len(scores) == len(docs.collect()) and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.3) == (q == 1) for i, _, q, _ in rows if i % 5 == 0]
    assert sum(right) >= 0.96 * len(right)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b", 3)], "doc_id long, text string, n_chars long")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality_scores(docs, none).collect()] == [0.0]
    assert quality_scores(docs.limit(0), none).collect() == []
