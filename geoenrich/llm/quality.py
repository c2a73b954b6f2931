"""Text quality from a factorisation machine.

Features are hashed words, statistics of a text's structure, and its metadata.  Besides a
weight, each has a short vector; the product of two vectors weighs the pair.  The sum over all
pairs equals half of the squared sum less the sum of squares, so scoring is linear in a
text's features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.blocks import small_or_shuffled, stored
from geoenrich.llm.words import SPACED_FOLDED, slices, text_buffers, words_of

# Labelled rows that the model is fitted to, at most.
FIT_ROWS = 4_000
WORD_SLOTS = 1 << 14
FACTORS = 4
PASSES = 12
STATISTICS = 14


def _features(texts: pa.Array, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word features as (text, slot, value), and a matrix of structure statistics and metadata."""
    data, offsets = text_buffers(texts)
    words = words_of(texts, SPACED_FOLDED)
    n_words, owner = np.diff(words.first), words.text_of().astype(np.uint64)
    keys, times = np.unique(owner << np.uint64(32) | (words.hashes >> np.uint64(32)), return_counts=True)
    owner, slot = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(WORD_SLOTS - 1)).astype(np.int64)
    distinct = np.bincount(owner, minlength=len(texts))
    value = 1 / np.sqrt(np.maximum(distinct, 1))[owner]

    def share(inside: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(inside)])
        return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)

    lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    most = np.zeros(len(texts))
    np.maximum.at(most, owner, times)
    upper, lower = share((data >= 65) & (data <= 90)), share((data >= 97) & (data <= 122))
    marks = share(((data > 32) & (data < 48)) | ((data > 57) & (data < 65)) | ((data > 90) & (data < 97)) | ((data > 122) & (data < 127)))
    again = words.hashes[1:] == words.hashes[:-1]
    repeated = np.concatenate([[0, 0], np.cumsum(again)])[: len(words.hashes) + 1] if len(words.hashes) else np.zeros(1)
    n = np.maximum(n_words, 1)
    table = np.stack(
        [
            np.ones(len(texts)),
            np.log1p(n_words),
            np.log1p(sizes),
            (lengths[words.first[1:]] - lengths[words.first[:-1]]) / n,
            upper,
            lower,
            marks,
            share((data >= 48) & (data <= 57)),
            share(data == 10),
            share(data == 124),
            share(data == 33),
            distinct / n,
            most / n,
            (repeated[words.first[1:]] - repeated[words.first[:-1]]) / n,
        ],
        1,
    )
    return owner, slot, value, table


class Machine:
    """Weights and vectors of all features, fitted by stochastic gradient descent."""

    def __init__(self, owner, slot, value, table, labels):
        self.mean, self.scale = table.mean(0), table.std(0) + 1e-3
        self.mean[0], self.scale[0] = 0, 1
        rng = np.random.default_rng(11)
        size = WORD_SLOTS + STATISTICS
        self.weights, self.vectors = np.zeros(size), rng.normal(size=(size, FACTORS)) * 0.02
        first = np.searchsorted(owner, np.arange(len(labels) + 1))
        table = self._even(table)
        speed_w, speed_v = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
        for _ in range(PASSES):
            for rows in np.array_split(rng.permutation(len(labels)), -(-len(labels) // 64)):
                at = np.concatenate([np.arange(first[r], first[r + 1]) for r in rows])
                row = np.repeat(np.arange(len(rows)), first[rows + 1] - first[rows])
                row, which, x = self._joined(row, slot[at], value[at], table[rows])
                total, sums = self._sums(row, which, x, len(rows))
                error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[rows])[row] / len(rows) * x
                used, place = np.unique(which, return_inverse=True)
                slope_w = np.bincount(place, error) + 1e-5 * self.weights[used]
                inner = sums[row] - self.vectors[which] * x[:, None]
                slope_v = np.stack([np.bincount(place, error * inner[:, f]) for f in range(FACTORS)], 1) + 1e-4 * self.vectors[used]
                speed_w[used] += slope_w**2
                speed_v[used] += slope_v**2
                self.weights[used] -= 0.1 * slope_w / np.sqrt(speed_w[used])
                self.vectors[used] -= 0.05 * slope_v / np.sqrt(speed_v[used])

    def _even(self, table: np.ndarray) -> np.ndarray:
        return np.clip((table - self.mean) / self.scale, -5, 5)

    @staticmethod
    def _joined(row, slot, value, table):
        n, width = table.shape
        return (
            np.concatenate([row, np.repeat(np.arange(n), width)]),
            np.concatenate([slot, np.tile(np.arange(WORD_SLOTS, WORD_SLOTS + width), n)]),
            np.concatenate([value, table.ravel()]),
        )

    def _sums(self, row, which, x, n):
        linear = np.bincount(row, self.weights[which] * x, n)
        held = self.vectors[which] * x[:, None]
        sums = np.stack([np.bincount(row, held[:, f], n) for f in range(FACTORS)], 1)
        squares = np.bincount(row, (held**2).sum(1), n)
        return linear + ((sums**2).sum(1) - squares) / 2, sums

    def score(self, owner, slot, value, table) -> np.ndarray:
        total, _ = self._sums(*self._joined(owner, slot, value, self._even(table)), len(table))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _score(machine: Machine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch({"id": part.column("id"), "score": machine.score(*_features(part.column("text"), part.column("size").to_numpy()))})

    return run


def quality_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", size_col: str | None = "n_chars"
) -> DataFrame:
    """Rows (id, ``score``), one per input row: near 1 for texts like those labelled 1.

    ``labels`` has the rows to learn from, of which at most ``FIT_ROWS``, chosen by a hash of
    the id, fit the model.  ``size_col`` names a metadata column with the text's recorded size.
    Null labels are ignored; null texts count as empty and null or negative sizes as 0.  Without
    learning rows of both classes every score is the share of label 1, or 0.  Other columns
    are ignored.
    """
    size = F.greatest(F.coalesce(F.col(size_col).cast("double"), F.lit(0.0)), F.lit(0.0)) if size_col else F.lit(0.0)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), size.alias("size"))
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(label_col).cast("double").alias("label"))
    known = known.join(rows.select("id").distinct(), "id", "left_semi")
    chosen = stored(known.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS), "quality")
    sample = rows.join(small_or_shuffled(chosen, 24), "id").orderBy("id").toArrow()
    given = sample.column("label").to_numpy()
    if len(set(given)) < 2:
        return rows.select(F.col("id").alias(id_col), F.lit(float(given.mean()) if len(given) else 0.0).alias("score"))
    machine = Machine(*_features(sample.column("text").combine_chunks(), sample.column("size").to_numpy()), given)
    return rows.mapInArrow(_score(machine), "id long, score double").withColumnRenamed("id", id_col)
