"""Benchmark passages against a plain search at every word."""

from __future__ import annotations

import random
import re

import pytest

from geoenrich.llm import benchmarks
from geoenrich.llm.benchmarks import find_benchmark_passages


def words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def expected(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i : i + size])]
        out[doc] = (len(w), sorted(hit), sorted(found))
    return out


def found(df):
    return {r.doc_id: (r.n_words, [i for s in r.spans for i in range(s.first, s.last + 1)], r["items"]) for r in df.collect()}


@pytest.mark.parametrize("pass_words", [500_000, 60])
def test_made_up_texts(spark, monkeypatch, pass_words):
    """Made-up items of 0 to 30 words, one given twice, planted whole and in part."""
    monkeypatch.setattr(benchmarks, "PASS_WORDS", pass_words)
    rng = random.Random(1)
    vocabulary = ["w%d" % i for i in range(40)] + ["É", "Ab"]
    items = [(i, "  ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([0, 1, 2, 3, 9, 10, 11, 12, 30, 30])]
    items += [(8, items[9][1]), (11, None), (12, "?!")]
    docs = [(0, None), (1, ""), (2, "-"), (3, "w1 " * 100_000)]
    for i in range(4, 80):
        text = rng.choices(vocabulary, k=rng.randint(0, 30))
        for _, item in rng.sample(items[4:10], 2):
            part = item.split()
            text += part[rng.randint(0, 3) :] + rng.choices(vocabulary, k=2)
        docs.append((i, ", ".join(text).upper() if i % 5 == 0 else " ".join(text)))
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, items string")
    result = find_benchmark_passages(table, spark.createDataFrame(items, "item_id long, text string"))
    assert found(result) == expected(docs, items)


def test_corpus_sample(spark, small_dir):
    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    want = expected([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.collect()])
    assert found(find_benchmark_passages(docs, items)) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, items).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert found(find_benchmark_passages(one, items)) == {1: (2, [], [])}
