"""Words and word windows of many texts at once, as 64-bit hashes in numpy.

Texts arrive as Arrow columns.  A word is a run of bytes of one class; since no byte of a
multi-byte UTF-8 character is ASCII, ASCII-defined word classes can be decided byte by
byte.  Two word classes are defined here: runs without white space, and runs of letters,
digits and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK = 1 << 19
_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _powers(ratio: int, n: int) -> np.ndarray:
    out = np.full(n, ratio, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(int(_RATIO), CHUNK + 1)
_DOWN = _powers(pow(int(_RATIO), -1, 1 << 64), CHUNK + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _fold() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


@dataclass(frozen=True)
class WordClass:
    """Which bytes belong to words, and what each byte counts as."""

    inside: np.ndarray
    bytes: np.ndarray

    @property
    def values(self) -> np.ndarray:
        return _VALUES[self.bytes]


def _outside(*ranges: tuple[int, int]) -> np.ndarray:
    inside = np.ones(256, bool)
    for low, high in ranges:
        inside[low : high + 1] = False
    return inside


SPACED = WordClass(_outside((0x20, 0x20), (0x09, 0x0D)), np.arange(256, dtype=np.uint8))
SPACED_FOLDED = WordClass(SPACED.inside, _fold())
# Upper-case letters are folded before words are taken, so they count as letters.
ALNUM_FOLDED = WordClass(_outside((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)), _fold())


@dataclass
class Words:
    """Words of consecutive texts: hashes and byte spans in ``data``, and each text's first word."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_large_binary(column.type):
        column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def _parts(starts: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Spans cut into consecutive parts of at most ``longest`` bytes."""
    count = -(-(ends - starts) // longest)
    starts = np.repeat(starts - longest * (np.cumsum(count) - count), count) + longest * np.arange(count.sum())
    return starts, np.minimum(starts + longest, np.repeat(ends, count))


def words_of(column: pa.Array, kind: WordClass, longest: int | None = None) -> Words:
    """All words of all texts of a column; those of over ``longest`` bytes in parts, each a word."""
    data, offsets = text_buffers(column)
    inside = np.zeros(len(data) + 1, bool)
    np.take(kind.inside, data, out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    # A text's first byte begins a word even where the text before it ends with one.
    cut = offsets[:-1][np.diff(offsets) > 0]
    begins[cut] = inside[cut]
    stops = inside[:-1] & ~inside[1:]
    stops[cut[1:] - 1] = inside[cut[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if longest:
        starts, ends = _parts(starts, ends, longest)
    hashes = _hash_spans(data, starts, ends, kind.values)
    return Words(data, hashes, starts, ends, np.searchsorted(starts, offsets))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One hash per span, from running sums of byte values times powers, chunk by chunk."""
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, low + CHUNK, side="right")))
        if ends[at] - low > CHUNK:  # a single word longer than a chunk
            out[at] = _hash_long(data[low : ends[at]], values)
        else:
            part = values[data[low : ends[stop - 1]]]
            part *= _UP[: len(part)]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part, out=sums[1:])
            s, e = starts[at:stop] - low, ends[at:stop] - low
            out[at:stop] = (sums[e] - sums[s]) * _DOWN[s]
        at = stop
    return mix(out + (ends - starts).astype(np.uint64) * _RATIO)


def _hash_long(data: np.ndarray, values: np.ndarray) -> np.uint64:
    total, scale = np.zeros(1, np.uint64), np.ones(1, np.uint64)
    for low in range(0, len(data), CHUNK):
        part = values[data[low : low + CHUNK]]
        total += np.sum(part * _UP[: len(part)], dtype=np.uint64) * scale
        scale *= _UP[CHUNK]
    return total[0]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; runs may span texts."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total *= _RATIO
        total += words[i : i + n]
    return mix(total)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """True for each word at which a run of ``size`` words begins that stays in its text."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return left >= size


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has at most ``limit`` bytes of text, or one row."""
    if not len(batch):
        return
    _, offsets = text_buffers(batch.column(column))
    at = 0
    while at < len(batch):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def hash_texts(column: pa.Array) -> np.ndarray:
    """One hash per text of a column, over all its bytes."""
    data, offsets = text_buffers(column)
    return _hash_spans(data, offsets[:-1], offsets[1:], _VALUES)


def distinct_words(texts: pa.Array, kind: WordClass, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, pa.LargeBinaryArray]:
    """Which distinct word each word is, how many words each text has, and the distinct words' bytes.

    Words of over ``longest`` bytes count as several words, one for each part of that length.
    """
    words = words_of(texts, kind, longest)
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, sizes = words.starts[first], (words.ends - words.starts)[first]
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    letters = kind.bytes[words.data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]]
    held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return which, np.diff(words.first), held
