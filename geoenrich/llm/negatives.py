"""Hard negatives for contrastive training: rows of other labels that score just below a positive.

Anchors meet all rows in tiles.  In a tile, rows are indexed by dimension, as in L2AP
(Anastasiu and Karypis): dimensions that can't lift a row to the threshold by themselves are
left out of the index, scores add up one group of dimensions after the other, and rows drop
out once the norms of what remains can't make up the difference.  Thresholds start high and
sink until the wanted places are filled.  A tile returns its best few rows per anchor, so what
is sent on stays small, however many copies a row has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geoenrich.llm.blocks import stored

# Components are rounded down to multiples of 1/SCALE: scores are then whole numbers, the same everywhere.
SCALE = 256
POSITIVES = NEGATIVES = 5
# A negative scores between this share of the positive's score, in percent, and all of it.
LEAST_PERCENT = 80
# A tile's rows, and its anchors, hold at most so many components.
TILE_VALUES = 1 << 22
# So many dimensions are added up between two looks at the bounds.
STEP = 8
# Thresholds as shares of the largest score that norms allow; the last admits every row.
LEVELS = (0.7, 0.45, 0.3, -np.inf)


class RowIndex:
    """Rows by dimension, the weightiest first, with the norm of each row from every step on."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-np.square(vectors).sum(0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.left = self.norms(self.vectors)

    @staticmethod
    def norms(vectors: np.ndarray) -> np.ndarray:
        """Norm of what each step and all later ones hold; the last column is zero."""
        steps = np.add.reduceat(np.square(vectors), np.arange(0, vectors.shape[1], STEP), axis=1)
        sums = np.cumsum(steps[:, ::-1], axis=1)[:, ::-1]
        # A trace more than the norm, so that rounding never rules out a row.
        return np.pad(np.sqrt(sums) * (1 + 1e-9), ((0, 0), (0, 1)))

    def scores(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ascending row numbers and all their scores; rows that reach no anchor's ``least`` may be missing."""
        anchors = anchors[:, self.order]
        left = self.norms(anchors)
        live, total, done = np.arange(len(self.vectors)), np.zeros((len(anchors), len(self.vectors))), []

        def reaching(rows, total, step):
            return (total + left[:, step, None] * self.left[rows, step] >= least[:, None]).any(0)

        for step in range(left.shape[1] - 1):
            # From here on, a row is indexed only if these dimensions alone could reach a threshold.
            held = left[:, step].max() * self.left[live, step] >= least.min()
            if not held.all():
                rest, part = live[~held], total[:, ~held]
                near = reaching(rest, part, step)
                rest, part = rest[near], part[:, near]
                done.append((rest, part + anchors[:, step * STEP :] @ self.vectors[rest, step * STEP :].T))
                live, total = live[held], total[:, held]
            at = slice(step * STEP, (step + 1) * STEP)
            total = total + anchors[:, at] @ self.vectors[live, at].T
            near = reaching(live, total, step + 1)
            if not near.all():
                live, total = live[near], total[:, near]
        done.append((live, total))
        rows = np.concatenate([r for r, _ in done])
        order = np.argsort(rows)
        return rows[order], np.concatenate([t for _, t in done], axis=1)[:, order]


def best(scores: np.ndarray, fits: np.ndarray, wanted: int) -> np.ndarray:
    """Marks the ``wanted`` highest fitting scores of every line; of equal ones the first count."""
    if scores.shape[1] <= wanted:
        return fits
    held = np.where(fits, scores, -np.inf)
    last = -np.partition(-held, wanted - 1, axis=1)[:, wanted - 1, None]
    above, equal = held > last, fits & (held == last)
    return above | (equal & (np.cumsum(equal, axis=1) <= wanted - above.sum(1, keepdims=True)))


def _search(same: bool, wanted: int):
    """Per anchor and place, the best rows of a tile whose scores lie between ``low`` and ``high``."""

    def run(key: tuple, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = {"anchor": [], "place": [], "id": [], "score": []}
        if len(rows) and len(anchors):
            rows = rows.sort_by("id")
            ids, labels, vectors = _arrays(rows)
            index = RowIndex(vectors)
            a_ids, a_labels, a_vectors = _arrays(anchors)
            lows, highs = (_matrix(anchors.column(c)) for c in ("low", "high"))
            if max(np.square(a_vectors).sum(1).max(), np.square(vectors).sum(1).max()) >= 2.0**53:
                raise ValueError("components are too large for exact scores")
            most = index.left[:, 0].max()
            lines = max(1, TILE_VALUES // len(ids))
            for start in range(0, len(a_ids), lines):
                open_ = np.arange(start, min(start + lines, len(a_ids)))
                for level in LEVELS:
                    share = level * np.linalg.norm(a_vectors[open_], axis=1) * most if level > 0 else np.full(len(open_), level)
                    least = np.maximum(share, lows[open_].min(1))
                    at, scores = index.scores(a_vectors[open_], least)
                    fits = (scores >= least[:, None]) & ((labels[at] == a_labels[open_, None]) == same) & (ids[at] != a_ids[open_, None])
                    full, found = np.ones(len(open_), bool), []
                    for place in range(lows.shape[1]):
                        low, high = lows[open_, place, None], highs[open_, place, None]
                        chosen = best(scores, fits & (scores >= low) & (scores <= high), wanted)
                        full &= (chosen.sum(1) == wanted) | (least <= low[:, 0]) | (low > high)[:, 0]
                        found.append(chosen)
                    for place, chosen in enumerate(found):
                        line, row = np.nonzero(chosen & full[:, None])
                        for name, values in zip(out, (a_ids[open_[line]], np.full(len(line), place), ids[at[row]], scores[line, row])):
                            out[name].append(values.astype(np.int64))
                    open_ = open_[~full]
                    if not len(open_):
                        break
        return pa.table({name: np.concatenate(v) if v else np.zeros(0, np.int64) for name, v in out.items()})

    return run


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return table.column("id").to_numpy(), table.column("label").to_numpy(), _matrix(table.column("vector"))


def _best_rows(rows: DataFrame, anchors: DataFrame, same: bool, wanted: int) -> DataFrame:
    """Rows (anchor, place, id, score, rank): the best rows between each anchor's ``low`` and ``high`` scores.

    ``same`` says whether they have the anchor's label or another.
    """
    size = F.size("vector").alias("size")
    # One line per vector length: lengths differ by model, not by row.
    sizes = rows.groupBy(size).agg(F.count("*").alias("rows")).join(anchors.groupBy(size).agg(F.count("*").alias("anchors")), "size")
    fit = F.greatest(F.lit(1), F.floor(F.lit(TILE_VALUES) / F.col("size")))
    sizes = sizes.select("size", F.ceil(F.col("rows") / fit).alias("across"), F.ceil(F.col("anchors") / fit).alias("down"))

    def dealt(table: DataFrame, own: str, into: str, other: str, others: str) -> DataFrame:
        table = table.withColumn("size", F.size("vector")).join(sizes, "size")
        table = table.withColumn(own, F.pmod(F.xxhash64("id"), F.col(into)))
        table = table.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1))).drop("across", "down")
        # Anchors are rows too: fresh columns keep the two sides apart.
        return table.toDF(*table.columns)

    tiles = ["size", "i", "j"]
    left = dealt(rows, "i", "across", "j", "down").groupBy(*tiles)
    right = dealt(anchors, "j", "down", "i", "across").groupBy(*tiles)
    found = left.cogroup(right).applyInArrow(_search(same, wanted), "anchor long, place long, id long, score long")
    rank = F.row_number().over(W.partitionBy("anchor", "place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= wanted)


def hard_negatives(
    vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors whose components are rounded down to whole
    multiples of 1/256, in units of 1/65536.  An anchor (a row for which ``anchors`` holds) has
    as positives the five best other rows of its label.  For each it gets the five best rows of
    other labels that score at most as high as the positive, and at least 80 % of that.  Ties
    go to the smaller id; where there are fewer rows, there are fewer results.

    Rows without a label or vector, with an empty vector, or with null or non-finite components
    take no part.  Rows that share an id count once, with the smallest label, then vector.
    Vectors of different lengths never meet.  Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x * SCALE))
    rows = vectors.where(usable & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector"), anchors.alias("anchor")).alias("row")
    )
    rows = stored(rows.where("id is not null").groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "negatives")
    chosen, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    free = chosen.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    positives = stored(_best_rows(rows, free, True, POSITIVES).drop("place"), "negatives")
    # At most five per anchor; missing ones get a place that nothing fits in.
    held = positives.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("held"))
    scores = F.transform(F.sequence(F.lit(0), F.lit(POSITIVES - 1)), lambda i: F.get("held.score", i))
    high = F.transform(scores, lambda s: F.coalesce(s.cast("double"), F.lit(-1.0)))
    low = F.transform(scores, lambda s: F.coalesce(F.ceil(s * LEAST_PERCENT / 100).cast("double"), F.lit(0.0)))
    bounded = chosen.join(held.withColumnRenamed("anchor", "id"), "id").select(*chosen.columns, low.alias("low"), high.alias("high"))
    negatives = _best_rows(rows, bounded, False, NEGATIVES)
    ranked = positives.select("anchor", (F.col("rank") - 1).cast("long").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(ranked, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
