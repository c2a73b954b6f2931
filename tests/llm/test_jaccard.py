"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from geoenrich.llm import jaccard
from geoenrich.llm.jaccard import jaccard_classes


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def all_pairs(rows):
    """Smallest linked id per row, by comparing every two sets."""
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and root(a) != root(b) and 100 * len(x & y) >= 75 * len(x | y):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def made_up_rows(seed=5):
    """Made-up texts: chains of near copies, a line that most share, short and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(4000)]
    line = rng.sample(vocabulary, 60)
    texts = [None, "", " \t\n", "One two", "one  TWO", "one two three", "é è ê", "a" * 300_000, "x " * 3000]
    for size in (6, 8, 12, 20, 45, 90, 200, 700):
        for _ in range(4):
            words = rng.choices(vocabulary, k=size)
            for _ in range(6):
                texts.append(" ".join(words))
                words = list(words)
                for _ in range(rng.randint(0, max(1, size // 30))):
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
    texts += [" ".join(line + rng.choices(vocabulary, k=rng.randint(5, 60))) for _ in range(120)]
    base = line + rng.choices(vocabulary, k=40)
    for _ in range(80):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += texts[20:30]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed, compared", [(5, jaccard.COMPARED_PER_SET), (6, jaccard.COMPARED_PER_SET), (5, 1), (6, 0)])
def test_made_up_texts(spark, monkeypatch, seed, compared):
    monkeypatch.setattr(jaccard, "COMPARED_PER_SET", compared)
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, node string, component long")
    assert found(jaccard_classes(docs.repartition(3))) == all_pairs(rows)


def test_corpus_sample(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert found(jaccard_classes(docs)) == all_pairs([(r.doc_id, r.text) for r in docs.collect()])


def test_sketches_differ_in_no_more_bits_than_sets():
    rng = np.random.default_rng(3)
    sets = [rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (0, 1, 40, 300, 5000)]
    sets += [np.concatenate([x[n:], sets[3][:n]]) for x in sets for n in (1, 20)]
    ends = np.cumsum([0, *map(len, sets)])
    made = [np.array(x, np.int64).view(np.uint8) for x in jaccard.sketches(np.concatenate(sets), ends).to_pylist()]
    for (a, x), (b, y) in combinations(zip(sets, made), 2):
        differ = len(np.setxor1d(a, b))
        assert np.unpackbits(x ^ y).sum() <= differ
        least = jaccard.least_difference(jaccard.wide_sketch(a), jaccard.wide_sketch(b))
        assert least <= differ and (least > 0) == (differ > 0)


def test_empty_table(spark):
    assert jaccard_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
