"""Passages of benchmark items inside documents, by Wu-Manber search over words.

Patterns are runs of 10 consecutive item words.  The search looks at the last two words of
the window a pattern would fill: a shift table says how far it can move on without missing
any pattern, mostly nine words.  Where the shift is zero, the two words name a short list of
patterns that end so, and these are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.blocks import stored
from geoenrich.llm.words import ALNUM_FOLDED, slices, window_hashes, words_of

WINDOW = 10
# Benchmark words searched for in one pass over the documents; more take further passes.
PASS_WORDS = 500_000


class Patterns:
    """Shift table and suffix buckets for patterns of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.far = length - self.block + 1
        self.shifts: dict[int, int] = {}
        self.ends: dict[int, dict[bytes, set[str]]] = defaultdict(dict)

    def add(self, pattern: np.ndarray, item: str) -> None:
        keys = window_hashes(pattern, self.block).tolist()
        for place, key in enumerate(keys):
            self.shifts[key] = min(self.shifts.get(key, self.far), len(keys) - 1 - place)
        self.ends[keys[-1]].setdefault(pattern.tobytes(), set()).add(item)

    def search(self, words: np.ndarray, keys: list[int]) -> Iterator[tuple[int, set[str]]]:
        """Where patterns begin, and the items that have them; ``keys`` of each two words."""
        at, last, shifts, far = self.length - self.block, len(keys), self.shifts, self.far
        while at < last:
            shift = shifts.get(keys[at], far)
            if shift:
                at += shift
                continue
            begin = at - self.length + self.block
            items = self.ends[keys[at]].get(words[begin : begin + self.length].tobytes())
            if items:
                yield begin, items
            at += 1


def _tables(items: list[tuple[str, str]]) -> list[Patterns]:
    tables: dict[int, Patterns] = {}
    words = words_of(pa.array([text for _, text in items], pa.large_string()), ALNUM_FOLDED)
    for (item, _), low, high in zip(items, words.first[:-1], words.first[1:]):
        length = min(WINDOW, high - low)
        for at in range(low, high - length + 1) if length else ():
            tables.setdefault(length, Patterns(int(length))).add(words.hashes[at : at + length], item)
    return list(tables.values())


HITS = "id long, text string, n_words long, spans array<struct<first:int,last:int>>, items array<string>"
ARROW_HITS = pa.struct([("first", pa.int32()), ("last", pa.int32())])


def _search(items: list[tuple[str, str]], with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables(items)
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"), ALNUM_FOLDED)
                keys = {size: window_hashes(words.hashes, size) for size in (1, 2)}
                spans, names = [], []
                for i, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
                    found, held = [tuple(x.values()) for x in part.column("spans")[i].as_py() or []], set(part.column("items")[i].as_py() or [])
                    own = words.hashes[low:high]
                    of = {size: x[low : max(low, high - size + 1)].tolist() for size, x in keys.items() if any(t.block == size for t in tables)}
                    for table in tables:
                        for begin, which in table.search(own, of[table.block]):
                            found.append((begin, begin + table.length - 1))
                            held |= which
                    spans.append(_merged(found))
                    names.append(sorted(held))
                yield pa.record_batch(
                    {
                        "id": part.column("id"),
                        "text": part.column("text") if with_text else pa.nulls(len(part), pa.string()),
                        "n_words": np.diff(words.first),
                        "spans": pa.array(spans, pa.list_(ARROW_HITS)),
                        "items": pa.array(names, pa.list_(pa.string())),
                    }
                )

    return run


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return [{"first": a, "last": b} for a, b in out]


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """Items in parts of about ``PASS_WORDS`` words, so that a part fits every task."""
    held, size = [], 0
    for row in benchmark.toLocalIterator():
        held.append((row.item, row.text))
        size += len(row.text) // 4 + 1
        if size >= PASS_WORDS:
            yield held
            held, size = [], 0
    yield held


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Rows (id, ``n_words``, ``spans``, ``items``), one per input row.

    ``spans`` are the ranges of words, from 0, inside any occurrence of a run of 10 words of a
    benchmark text; ``items`` names the items they come from, as sorted text.  An item of
    fewer than 10 words is searched for as a whole.  Words are runs of letters, digits and
    non-ASCII characters with A-Z lower-cased.  Null and wordless texts, of documents and of
    items, match nothing; rows that repeat an item id count as one item; items without an id
    are ignored.  Other columns are ignored.
    """
    benchmark = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col("text")).dropna()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumns({"spans": F.lit(None).cast("array<struct<first:int,last:int>>"), "items": F.lit(None).cast("array<string>")})
    parts = _passes(benchmark)
    part = next(parts)
    while part is not None:
        after = next(parts, None)
        rows = rows.select("id", "text", "spans", "items").mapInArrow(_search(part, after is not None), HITS)
        rows, part = rows if after is None else stored(rows, "benchmarks"), after
    return rows.select(F.col("id").alias(id_col), "n_words", "spans", "items")
