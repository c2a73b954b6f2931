"""Packing: the tokenizer's own ids come back whole, and sequences are few and without gaps."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np

from geoenrich.llm import packing
from geoenrich.llm.packing import best_fit, least_sequences, pack_documents, place_pieces

# Made-up texts with special strings, odd white space and long words.
TEXTS = [None, "", "  ", "Hello  World's <|endoftext|>end", "a\x1cb \x85 c\xa0d　e", "É é Ｅ İstanbul ΟΔΟΣ", "क़लम ǅ ª ﬁn e\u0301te don't ʼs", "x" * 30_000, "one two " * 5000, "same", "same"]


def check(rows, texts, path, length):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(path).encode
    whole, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        whole[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) // 4 and r.start == r.piece * length
    for doc, text in texts:
        want = encode(text or "", add_special_tokens=False).ids + [1]
        parts = [whole[doc][i] for i in range(len(whole[doc]))]
        assert sum(parts, []) == want
        assert all(len(p) == length for p in parts[:-1])
    for held in sequences.values():
        at = 0
        for offset, size in sorted(held):
            assert offset == at
            at += size
        assert at <= length
    return len(sequences)


def test_odd_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, row int")
    check(pack_documents(docs, path).collect(), texts, path, 4096)


def test_corpus_sample(spark, small_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = pack_documents(docs, path).collect()
    n = check(rows, [(r.doc_id, r.text) for r in docs.collect()], path, 4096)
    assert n <= least_sequences(np.array([r.length for r in rows]), 4096) + 1


def test_partitions_exchange_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 200)
    sizes = np.random.default_rng(1).integers(1, 1500, 3000)
    pieces = spark.createDataFrame([(i, int(s)) for i, s in enumerate(sizes)], "row long, length int")
    rows = place_pieces(pieces).collect()
    assert sorted(r.row for r in rows) == list(range(3000))
    used = defaultdict(int)
    for r in rows:
        used[r.sequence_id] += int(sizes[r.row])
    assert max(used.values()) <= 4096
    assert len(used) <= least_sequences(sizes, 4096) * 1.01 + 1


def test_bound_holds_and_packing_is_tight():
    rng = np.random.default_rng(2)
    for high in (5, 12, 40, 100):
        sizes = rng.integers(1, high + 1, 300)
        bins = len(best_fit(sizes, 100)[2])
        assert least_sequences(sizes, 100) <= bins <= least_sequences(sizes, 100) * 11 / 9 + 1
    assert least_sequences(np.array([60] * 7), 100) == 7


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
