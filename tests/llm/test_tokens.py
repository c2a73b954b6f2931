"""Token counts against the tokenizer library on whole texts."""

from __future__ import annotations

import os

import pytest

from geoenrich.llm.tokens import count_tokens

# Made-up texts with special strings, odd white space and characters of several scripts.
TEXTS = [
    None,
    "",
    " ",
    "\n\n  a  \tb\r\n c   d e",
    "x <|endoftext|> y<|endoftext|><|endoftext|>  z",
    "<|endoftext|",
    "it's we'll THEY'RE 'sun 'd don't",
    "مرحبا 你好世界 123٥ ① é \U0001f600\U0001f468‍\U0001f469",
    "\x1c\x1d a\x85b\x0b\x0c c﻿d",
    "ab" * 20_000,
    "!?" * 5_000 + "   ",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(path, rows):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(path)
    return {i: len(t.encode(x or "", add_special_tokens=False).ids) for i, x in rows}


def found(df):
    return {r.doc_id: r.n_tokens for r in df.collect()}


def test_odd_texts(spark, path):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, unit string")
    assert found(count_tokens(docs, path)) == expected(path, rows)


def test_corpus_sample(spark, path, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert found(count_tokens(docs, path)) == expected(path, [(r.doc_id, r.text) for r in docs.collect()])


def test_empty_table(spark, path):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []


def test_other_tokenizers_are_refused(spark):
    with pytest.raises(ValueError):
        count_tokens(spark.range(1), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
