"""Toxicity scores on held-out rows of a made-up corpus."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from geoenrich.llm.toxicity import toxicity_scores
from geoenrich.llm.words import SPACED, distinct_words


def made_up(n=900, seed=4):
    """Made-up texts of random syllables; label 1 has some words that begin with ``zork``."""
    rng = random.Random(seed)
    parts = ["an", "el", "or", "ti", "mo", "ra", "su", "ke", "li", "no"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 200))]
        bad = i % 5 == 0
        for _ in range(4 if bad else 0):
            words.insert(rng.randrange(len(words)), "Zork" + rng.choice(parts) + rng.choice(parts))
        rows.append((i, " ".join(words), int(bad)))
    return rows


def test_held_out_rows(spark):
    rows = made_up()
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(9001, None, 0.5), (9002, "", 0.5), (9003, "?!", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(5, None), (77777, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, labels).collect()}
    assert len(scores) == len(rows) + 3 and all(0 <= s <= 1 for s in scores.values())
    held = [(scores[i] >= 0.7, y == 1) for i, _, y in rows if i % 3 == 0]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)
    assert all(scores[i] < 0.7 for i in (9001, 9002, 9003))


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity_scores(docs, none).collect()] == [0.0, 0.0]
    assert toxicity_scores(docs.limit(0), none).collect() == []


def test_letters_late_in_a_word_count(spark):
    """Made-up words that differ only after their 30th letter, one kind for each label."""
    ends = {0: "calm", 1: "zork"}
    texts = [(i, f"some words {'x' * 30}{ends[i % 2]} and more") for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, labels).collect()}
    assert all((scores[i] >= 0.7) == (i % 2 == 1) for i in range(300, 400))


def test_long_words_are_cut_into_parts():
    texts = [None, "", "abcdefgh ab", "abcd", "日本語日本語 x", "abcde" * 200]
    which, counts, held = distinct_words(pa.array(texts), SPACED, 4)
    want = [[w[i : i + 4] for w in (t or "").encode().split() for i in range(0, len(w), 4)] for t in texts]
    assert counts.tolist() == [len(w) for w in want]
    assert [held[int(i)].as_py() for i in which] == sum(want, [])
    assert len(held) == len(np.unique(which))
