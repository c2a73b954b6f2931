"""Removal of repeated word sequences against a plain dictionary of windows."""

from __future__ import annotations

import random
import re

from geoenrich.llm.repeats import remove_repeats


def expected(rows):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            key = tuple(w[k : k + 13])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def found(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in df.collect()}


def test_made_up_texts(spark):
    """Made-up texts with shared passages of 5 to 40 words at any place, copies and odd texts."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)] + ["É", "x" * 600_000]
    passages = [rng.choices(vocabulary[:-1], k=k) for k in (5, 12, 13, 14, 19, 20, 40)]
    texts = [None, "", "  ", "a " * 60, "a " * 40, vocabulary[-1] + " y"]
    for _ in range(150):
        words = rng.choices(vocabulary[:-1], k=rng.randint(0, 30))
        for passage in rng.sample(passages, rng.randint(0, 3)):
            words += passage + rng.choices(vocabulary[:-1], k=rng.randint(0, 9))
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts += texts[10:20]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1, "z") for i, t in rows], "doc_id long, text string, pack int, kept string")
    assert found(remove_repeats(docs.repartition(3))) == expected(rows)


def test_corpus_sample(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert found(remove_repeats(docs)) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
