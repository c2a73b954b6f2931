"""Token counts of documents, with each distinct pre-token split into pieces only once.

A byte-level BPE tokenizer cuts a text into pre-tokens and then splits each by itself, so
a document's count is a sum over its pre-tokens.  Tasks count pre-tokens per document;
the distinct ones meet by hash, are split once, and their piece counts are joined to the
documents' frequencies.  No token ids of documents are ever built.
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.blocks import bucket_count
from geoenrich.llm.word_sums import sum_word_values
from geoenrich.llm.words import hash_texts

# How byte-level BPE vocabularies of this kind cut texts.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_tokenizer(path: str) -> str:
    """The definition of a byte-level BPE tokenizer, to be sent to tasks."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    made = json.loads(text)
    cut = made["pre_tokenizer"] or {}
    if made["normalizer"] or cut.get("type") != "ByteLevel" or not cut.get("use_regex") or cut.get("add_prefix_space"):
        raise ValueError(f"{path} doesn't cut texts as byte-level BPE does")
    if any(x["single_word"] or x["lstrip"] or x["rstrip"] for x in made["added_tokens"]):
        raise ValueError(f"{path} has added tokens that look at the text around them")
    return text


@lru_cache(maxsize=2)
def tokenizer(text: str):
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(text)
    made.no_truncation()
    made.no_padding()
    return made


def _pre_tokens(added: list[str]):
    def run(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.LargeBinaryArray]:
        import regex

        cut = regex.compile(PRE_TOKENS).findall
        special = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        places: dict[str, int] = defaultdict(count().__next__)
        which = []
        for text in texts:
            text = text.as_py() or ""
            if special and any(x in text for x in added):
                found = [t for i, x in enumerate(special.split(text)) for t in ([x] if i % 2 else cut(x))]
            else:
                found = cut(text)
            which.append(np.fromiter(map(places.__getitem__, found), np.uint32, len(found)))
        words = pa.array(list(places), pa.large_string()).cast(pa.large_binary())
        return np.concatenate([np.zeros(0, np.uint32), *which]), np.array([len(x) for x in which], np.int64), words

    return run


def _pieces(definition: str):
    def run(words: pa.Array, seen: np.ndarray) -> np.ndarray:
        encode, words = tokenizer(definition).encode_batch_fast, words.cast(pa.large_string())
        pieces = np.zeros(len(words))
        for low in range(0, len(words), 4096):
            found = encode(words[low : low + 4096].to_pylist(), add_special_tokens=False)
            pieces[low : low + 4096] = [len(x) for x in found]
        return pieces

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, ``n_tokens``): one per input row, for its whole text.

    ``tokenizer_path`` names a ``tokenizers`` JSON file of byte-level BPE; other kinds raise
    ValueError.  Counts are those of ``encode(text, add_special_tokens=False)`` without
    truncation or padding: a special token written out in a text counts as one token.  Null
    texts count as empty, with 0 tokens.  Other columns are ignored.
    """
    definition = read_tokenizer(tokenizer_path)
    added = [x["content"] for x in json.loads(definition)["added_tokens"]]
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.lit(None).cast("int").alias("fact"))
    totals = sum_word_values(docs, _pre_tokens(added), hash_texts, _pieces(definition), bucket_count(docs, "text"))
    return totals.select(F.col("id").alias(id_col), F.col("total").cast("long").alias("n_tokens"))
