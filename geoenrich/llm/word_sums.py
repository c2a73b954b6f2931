"""Sums over the words of each document of a value that depends on the whole corpus.

A word's value is worked out once, where all its occurrences meet: tasks send, for each
hash bucket, their distinct words with the documents that hold them; the bucket finds each
word's value and returns partial sums per document.  Neither a vocabulary nor a model ever
sits in one place, and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from geoenrich.llm.blocks import by_bucket, split_hash
from geoenrich.llm.words import slices

CODEC = pa.Codec("zstd", 1)
# Words of a slice: which distinct word each is, how many each text has, and the distinct ones.
Cut = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, pa.LargeBinaryArray]]


def shut(values: np.ndarray) -> bytes:
    data = values.tobytes()
    return len(data).to_bytes(8, "little") + CODEC.compress(data, asbytes=True)


def opened(data: bytes, dtype: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(CODEC.decompress(data[8:], size, asbytes=True) if size else b"", dtype)


SENT = pa.schema(
    [("unit", pa.int64()), ("bucket", pa.int32())]
    + [(x, pa.binary()) for x in ("ids", "facts", "lengths", "letters", "owners", "steps", "times")]
)
SENT_SQL = "unit long, bucket int, ids binary, facts binary, lengths binary, letters binary, owners binary, steps binary, times binary"


def _send(cut: Cut, key: Callable, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                which, counts, words = cut(part.column("text"))
                owner = np.repeat(np.arange(len(part), dtype=np.uint64), counts)
                bucket = split_hash(key(words), buckets)[0]
                order, at = by_bucket(bucket, buckets)
                moved = np.empty(len(order), np.uint64)
                moved[order] = np.arange(len(order), dtype=np.uint64)
                pairs, times = np.unique(moved[which] << np.uint64(32) | owner, return_counts=True)
                place, owner = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                words = words.take(pa.array(order))
                offsets = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]
                letters = np.frombuffer(words.buffers()[2] or b"", np.uint8)
                begin = np.searchsorted(place, at)
                ids = part.column("id").to_numpy().astype(np.int64)
                facts = part.column("fact").fill_null(-1).to_numpy().astype(np.int8)
                rows = []
                for b in range(buckets):
                    if b and at[b] == at[b + 1]:
                        continue
                    ends, mine = offsets[at[b] : at[b + 1] + 1], slice(begin[b], begin[b + 1])
                    rows.append(
                        {
                            "unit": unit,
                            "bucket": b,
                            # The first bucket answers for every document, also for those without words.
                            "ids": shut(ids) if not b else None,
                            "facts": shut(facts),
                            "lengths": shut(np.diff(ends).astype(np.uint32)),
                            "letters": shut(letters[ends[0] : ends[-1]]),
                            "owners": shut(owner[mine]),
                            "steps": shut(np.diff(place[mine], prepend=at[b]).astype(np.uint32)),
                            "times": shut(times[mine].astype(np.uint32)),
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, SENT)
                unit += 1

    return run


def _answer(value: Callable):
    def run(table: pa.Table) -> pa.Table:
        rows, parts, held = table.to_pylist(), [], []
        for row in rows:
            ends = np.concatenate([[0], np.cumsum(opened(row["lengths"], np.uint32), dtype=np.int64)])
            parts.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(opened(row["letters"], np.uint8))]))
            held.append((np.cumsum(opened(row["steps"], np.uint32), dtype=np.int64), opened(row["owners"], np.uint32), opened(row["times"], np.uint32), opened(row["facts"], np.int8)))
        coded = pa.chunked_array(parts, pa.large_binary()).combine_chunks().dictionary_encode()
        codes = np.split(coded.indices.to_numpy(), np.cumsum([len(x) for x in parts])[:-1])
        # Documents that hold a word, by fact: learning material of either class.
        seen = np.zeros((2, len(coded.dictionary)), np.int64)
        for code, (place, owner, _, facts) in zip(codes, held):
            for fact in (0, 1):
                seen[fact] += np.bincount(code[place[facts[owner] == fact]], minlength=seen.shape[1])
        values = value(coded.dictionary, seen)
        sums = [
            shut(np.bincount(owner, weights=values[code[place]] * times, minlength=len(facts)))
            for code, (place, owner, times, facts) in zip(codes, held)
        ]
        counts = [shut(np.bincount(owner, weights=times, minlength=len(facts))) for _, owner, times, facts in held]
        return pa.table({"unit": table.column("unit"), "ids": table.column("ids"), "sums": pa.array(sums, pa.binary()), "counts": pa.array(counts, pa.binary())})

    return run


def _total(table: pa.Table) -> pa.Table:
    total, count, ids = 0, 0, None
    for row in table.to_pylist():
        total, count = total + opened(row["sums"], np.float64), count + opened(row["counts"], np.float64)
        ids = opened(row["ids"], np.int64) if row["ids"] else ids
    return pa.table({"id": ids, "total": total, "n_words": count.astype(np.int64)})


def sum_word_values(docs: DataFrame, cut: Cut, key: Callable, value: Callable, buckets: int) -> DataFrame:
    """Rows (id, ``total``, ``n_words``), one per row of ``docs(id, text, fact)``.

    ``key(words)`` gives hashes: words of equal hash are valued together.  ``value(words,
    seen)`` gives the values of distinct words; ``seen[f]`` counts the documents with fact
    ``f`` (0 or 1; others are null) that hold each word.
    """
    sent = docs.select("id", "text", "fact").mapInArrow(_send(cut, key, buckets), SENT_SQL)
    partial = sent.groupBy("bucket").applyInArrow(_answer(value), "unit long, ids binary, sums binary, counts binary")
    return partial.groupBy("unit").applyInArrow(_total, "id long, total double, n_words long")
