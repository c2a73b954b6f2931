"""Stages of the corpus pipeline."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np

import corpus_pipeline


def test_cut_repeats_keeps_line_breaks(spark):
    """Made-up documents, of which the second repeats a passage of the first."""
    passage = " ".join(f"w{i}" for i in range(13))
    texts = [f"  def f():\n\treturn  1\n\n{passage}\n", f" a\n\n  b {passage}\n\nc\td", f"{passage} e\n f", " \n"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert kept == {0: texts[0], 1: " a\n\n  b\n\nc\td", 2: "e\n f", 3: texts[3]}


def test_packed_pieces_hold_the_token_ids(spark, small_dir):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(20).cache()
    held = defaultdict(list)
    for r in corpus_pipeline.pack(spark, docs, small_dir).orderBy("doc_id", "piece").collect():
        held[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert held == {r.doc_id: encode(r.text, add_special_tokens=False).ids + [1] for r in docs.collect()}
