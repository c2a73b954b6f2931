"""Removal of word sequences that an earlier document already holds.

Fixed-block anchors: every document is cut into non-overlapping blocks of 7 words, the
index.  Any repeat of 13 words covers a whole block wherever it begins, so probing the index
with every rolling 7-word window finds all repeats.  Hits are extended to both sides by
comparing the 13-word windows round them; the words these cover together are the maximal
exact repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.blocks import bucket_count, by_bucket, joined, runs, split_hash, stored
from geoenrich.llm.packs import packed, unpack
from geoenrich.llm.words import SPACED, Words, window_hashes, window_starts, words_of

REPEAT = 13
BLOCK = (REPEAT + 1) // 2
REPLIES = "pack long, bucket int, bits binary"


def _dealt(ids: np.ndarray, whose: np.ndarray, bucket: np.ndarray, buckets: int, values: np.ndarray) -> Iterator[dict]:
    """Values by bucket, each with the ids of the documents and how many values each has."""
    order, at = by_bucket(bucket, buckets)
    values, whose = values[order], whose[order]
    for b in np.flatnonzero(np.diff(at)):
        edge = runs(whose[at[b] : at[b + 1]])
        yield {
            "bucket": int(b),
            "docs": ids[whose[at[b] : at[b + 1]][edge[:-1]]].tobytes(),
            "counts": np.diff(edge).astype(np.uint32).tobytes(),
            "windows": values[at[b] : at[b + 1]].tobytes(),
        }


DEALT = pa.schema([("pack", pa.int64()), ("bucket", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()), ("windows", pa.binary())])
DEALT_SQL = "pack long, bucket int, docs binary, counts binary, windows binary"


def _block_windows(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each rolling window begins, its bucket, and 31 bits of hash with one for index blocks."""
    hashes = window_hashes(words.hashes, BLOCK)
    at = np.flatnonzero(window_starts(words.first, BLOCK))
    bucket, rest = split_hash(hashes[at], buckets)
    place = at - words.first[words.text_of()[at]]
    return at, bucket, rest & np.uint32(0xFFFFFFFE) | (place % BLOCK == 0).astype(np.uint32)


def _probe(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, texts = unpack(row)
                words = words_of(texts, SPACED)
                at, bucket, values = _block_windows(words, buckets)
                rows = [{"pack": row["pack"]} | x for x in _dealt(ids, words.text_of()[at], bucket, buckets, values)]
                yield pa.RecordBatch.from_pylist(rows, DEALT)

    return run


def _reply(table: pa.Table, flags: np.ndarray) -> pa.Table:
    """Flags of each row's windows, as bits; rows without any are left out."""
    sizes = [int(np.frombuffer(x.as_buffer(), np.uint32).sum()) for x in table.column("counts")]
    ends = np.cumsum([0, *sizes])
    rows = [
        {"pack": pack, "bucket": bucket, "bits": np.packbits(flags[a:b]).tobytes()}
        for pack, bucket, a, b in zip(table.column("pack").to_pylist(), table.column("bucket").to_pylist(), ends[:-1], ends[1:])
        if flags[a:b].any()
    ]
    return pa.Table.from_pylist(rows, pa.schema([("pack", pa.int64()), ("bucket", pa.int32()), ("bits", pa.binary())]))


def _hits(table: pa.Table) -> pa.Table:
    """Windows equal to a block of an earlier document, and blocks that a later one repeats."""
    docs = np.repeat(joined(table.column("docs"), np.int64), joined(table.column("counts"), np.uint32))
    values = joined(table.column("windows"), np.uint32)
    order = np.argsort(values >> np.uint32(1), kind="stable")
    docs, block = docs[order], (values[order] & np.uint32(1)).astype(bool)
    at = runs(values[order] >> np.uint32(1))
    each = np.diff(at)
    first = np.minimum.reduceat(np.where(block, docs, np.iinfo(np.int64).max), at[:-1])
    last = np.maximum.reduceat(docs, at[:-1])
    flags = np.zeros(len(docs), bool)
    flags[order] = (np.repeat(first, each) < docs) | (block & (np.repeat(last, each) > docs))
    return _reply(table, flags)


def _told(replies: list[dict] | None, bucket: np.ndarray, buckets: int) -> np.ndarray:
    """The flags that came back, in the order of the windows."""
    order, at = by_bucket(bucket, buckets)
    flags = np.zeros(len(bucket), bool)
    for reply in replies or []:
        low, high = at[reply["bucket"]], at[reply["bucket"] + 1]
        flags[low:high] = np.unpackbits(np.frombuffer(reply["bits"], np.uint8), count=high - low)
    out = np.zeros(len(bucket), bool)
    out[order] = flags
    return out


def _extended(words: Words, hits: list[dict] | None, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """13-word windows that hold a hit: where they begin, their buckets and hashes."""
    at, bucket, _ = _block_windows(words, buckets)
    total = np.zeros(len(words.hashes) + 1, np.int64)
    total[at[_told(hits, bucket, buckets)] + 1] = 1
    np.cumsum(total, out=total)
    starts = np.flatnonzero(window_starts(words.first, REPEAT))
    starts = starts[total[starts + REPEAT - BLOCK + 1] > total[starts]]
    hashes = window_hashes(words.hashes, REPEAT)[starts]
    return starts, split_hash(hashes, buckets)[0], hashes


def _extend(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, texts = unpack(row)
                words = words_of(texts, SPACED)
                at, bucket, hashes = _extended(words, row["hits"], buckets)
                rows = [{"pack": row["pack"]} | x for x in _dealt(ids, words.text_of()[at], bucket, buckets, hashes)]
                yield pa.RecordBatch.from_pylist(rows, DEALT)

    return run


def _repeated(table: pa.Table) -> pa.Table:
    """Windows that also begin in an earlier document."""
    docs = np.repeat(joined(table.column("docs"), np.int64), joined(table.column("counts"), np.uint32))
    values = joined(table.column("windows"), np.uint64)
    order = np.argsort(values, kind="stable")
    docs = docs[order]
    at = runs(values[order])
    flags = np.zeros(len(docs), bool)
    flags[order] = np.repeat(np.minimum.reduceat(docs, at[:-1]), np.diff(at)) < docs
    return _reply(table, flags)


def _laid_out(text: bytes, keep: list[bool]) -> bytes:
    """The words to keep with the white space between them; round a cut, that with most line breaks stays."""
    parts = re.split(rb"(\s+)", text)
    spaces, words = ([b""] + parts[1::2], parts[::2]) if parts[0] else (parts[1::2], parts[2::2])
    out, cut = [], []
    for space, word, kept in zip(spaces, words, keep):
        cut.append(space)
        if kept:
            out += [max(cut, key=lambda x: x.count(b"\n")), word]
            cut = []
    return b"".join(out)


def _remove(buckets: int, layout: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, texts = unpack(row)
                words = words_of(texts, SPACED)
                at, bucket, _ = _extended(words, row["hits"], buckets)
                at = at[_told(row["repeats"], bucket, buckets)]
                cover = np.zeros(len(words.hashes) + 1, np.int32)
                cover[at] += 1
                cover[at + REPEAT] -= 1
                keep = np.cumsum(cover)[:-1] == 0
                counts = np.diff(words.first)
                kept = np.concatenate([[0], np.cumsum(keep)])
                removed = counts - (kept[words.first[1:]] - kept[words.first[:-1]])
                out = []
                for i, text in enumerate(texts):
                    data, held = text.as_buffer().to_pybytes(), keep[words.first[i] : words.first[i + 1]].tolist()
                    if layout:
                        out.append(_laid_out(data, held) if removed[i] else data)
                    else:
                        out.append(b" ".join(compress(data.split(), held) if removed[i] else data.split()))
                yield pa.record_batch({"id": ids, "n_words": counts, "n_removed": removed, "kept": pa.array(out, pa.binary()).cast(pa.string())})

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", layout: bool = False) -> DataFrame:
    """Remove every word inside a 13-word sequence that also begins in a document of smaller id.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and ``kept``, the words
    left, joined by single spaces.  With ``layout``, texts that lose no word are returned as they
    are (null ones as empty), and others keep the white space between the words left.  Words are
    runs without white space, unchanged.  Sequences are judged on the input, not on what is left.

    Null, empty and blank texts have no words; texts of fewer than 13 words, and the first of
    several copies, stay whole.  Rows that repeat an id don't remove words from each other.
    Other columns are ignored.

    Sequences are compared by 64-bit hashes.
    """
    buckets = bucket_count(docs, text_col)
    packs = packed(docs, id_col, text_col, "repeats")

    def replies(windows: DataFrame, find, name: str) -> DataFrame:
        told = stored(windows.groupBy("bucket").applyInArrow(find, REPLIES), "repeats")
        return told.groupBy("pack").agg(F.collect_list(F.struct("bucket", "bits")).alias(name))

    hits = replies(packs.mapInArrow(_probe(buckets), DEALT_SQL), _hits, "hits")
    packs = packs.join(hits, "pack", "left")
    repeats = replies(packs.mapInArrow(_extend(buckets), DEALT_SQL), _repeated, "repeats")
    rows = packs.join(repeats, "pack", "left").mapInArrow(_remove(buckets, layout), "id long, n_words long, n_removed long, kept string")
    return rows.withColumnRenamed("id", id_col)
