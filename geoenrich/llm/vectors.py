"""Near-duplicate embeddings, found with a forest of random-projection trees.

Each tree splits the space again and again by a random direction, near the middle of a
sample.  Vectors close to a cut go to both sides, so near pairs mostly stay together; pairs
that one tree parts meet in another.  Vectors are compared within leaves only.  Leaves are
compared in pairs of tiles, so that no task has to hold a large group of near copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.blocks import stored
from geoenrich.llm.components import components

SIMILAR = 0.9
TREES = 6
LEAF_ROWS = 1000
# Half the width of the strip round a cut whose vectors go to both sides.
SPILL = 0.03
# The trees are fitted to at most so many vectors; all vectors are indexed.
FIT_ROWS = 20_000
FIT_LEAF = 16
# A leaf of more vectors is dealt into tiles of about so many.
TILE_ROWS = 4096


def _cut(side: np.ndarray) -> float:
    """The tenth of these sorted values at which a split leaves fewest comparisons; infinite if it saves none."""
    if not len(side):
        return np.inf
    cuts = np.quantile(side, np.arange(1, 10) / 10)
    low, high = np.searchsorted(side, cuts + SPILL), len(side) - np.searchsorted(side, cuts - SPILL)
    left = low**2 + high**2
    return cuts[left.argmin()] if left.min() < len(side) ** 2 else np.inf


class Forest:
    """Splits as arrays: node i of a tree has the children 2i+1 and 2i+2.

    Cuts keep clear of large groups of near copies, which would go to both sides.  Where no cut
    saves comparisons, it is infinite: all go to the first child, which tries another direction.
    """

    def __init__(self, sample: np.ndarray, rows: int):
        rng = np.random.default_rng(7)
        leaves = max(1, min(rows // LEAF_ROWS, len(sample) // FIT_LEAF))
        self.depth = int(np.log2(leaves))
        nodes = (1 << self.depth) - 1
        self.directions = rng.normal(size=(TREES, nodes, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.cuts = np.zeros((TREES, nodes))
        for tree in range(TREES):
            held = {0: sample}
            for node in range(nodes):
                own = held.pop(node)
                side = own @ self.directions[tree, node]
                cut = self.cuts[tree, node] = _cut(np.sort(side))
                held[2 * node + 1], held[2 * node + 2] = own[side - cut < SPILL], own[side - cut >= -SPILL]

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (vector, leaf) there is, leaves numbered through all trees."""
        out = []
        for tree in range(TREES):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors[row], self.directions[tree, node]) - self.cuts[tree, node]
                low, high = side < SPILL, side >= -SPILL
                row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low] + 1, 2 * node[high] + 2])
            out.append((row, node + tree * (2 << self.depth)))
        row, leaf = (np.concatenate(x) for x in zip(*out))
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _place(forest: Forest):
    def run(batches):
        for batch in batches:
            if len(batch):
                row, leaf = forest.leaves(_matrix(batch.column("vector")))
                ends = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["node", "copies", "vector", "leaves"])

    return run


def _merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each row leads to, once rows ``a`` and ``b`` are linked too."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(root, a, b)
        while (root[root] != root).any():
            root = root[root]


def _compare(table: pa.Table) -> pa.Table:
    """Links between two tiles of a leaf, or within one: how many each vector has, and the smallest vector they lead to.

    A pair that shares several leaves counts in the first of them.
    """
    leaf, one, other = (table.column(x)[0].as_py() for x in ("leaf", "one", "other"))
    table = table.take(pa.array(np.argsort(table.column("node").to_numpy())))
    nodes, copies, vectors = table.column("node").to_numpy(), table.column("copies").to_numpy(), _matrix(table.column("vector"))
    lists = table.column("leaves").combine_chunks()
    which, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(nodes)), lists.value_lengths().to_numpy())
    which, owner = which[which < leaf], owner[which < leaf]
    kinds, place = np.unique(which, return_inverse=True)
    earlier = np.zeros((len(nodes), len(kinds)), np.float32)
    earlier[owner, place] = 1
    n_links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    tile = table.column("tile").to_numpy()
    left, right = np.flatnonzero(tile == one), np.flatnonzero(tile == other)
    for low in range(0, len(left), 512):
        some = left[low : low + 512]
        near = (vectors[some] @ vectors[right].T >= SIMILAR) & (some[:, None] != right)
        a, b = np.nonzero(near)
        root = _merged(root, some[a], right[b])
        new = near & (earlier[some] @ earlier[right].T == 0)
        n_links[some] += new @ copies[right]
        if one != other:
            n_links[right] += copies[some] @ new
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[root]})


def tile_pairs(leaves: DataFrame) -> DataFrame:
    """Deal ``leaves(leaf, node, ...)`` into groups (``leaf``, ``one``, ``other``) of two tiles each.

    Any two vectors of a leaf meet in one group as members of its tiles, ``tile`` says which.
    """
    # There are no more leaves than the fitted sample allows, whatever the input.
    tiles = leaves.groupBy("leaf").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    dealt = leaves.join(F.broadcast(tiles), "leaf").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
    met = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    return met.withColumn("one", F.least("tile", "with")).withColumn("other", F.greatest("tile", "with")).drop("with", "tiles")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (id, ``n_links``, ``component_id``), one per input row.

    Two vectors link if their cosine, in double precision, is 0.9 or more and a leaf holds
    both.  ``n_links`` counts the other vectors linked directly; ``component_id`` is the
    smallest id reachable by links, itself included.  Vectors that are null, empty, zero, or
    hold null or non-finite components link with nothing, nor do vectors of different
    lengths.  Equal vectors are compared once and counted as often as they occur.  Other
    columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usable = (norm > 0) & (norm < float("inf"))
    rows = rows.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x / norm)))
    rows = stored(rows, "vectors")
    distinct = stored(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    none = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = None
    for size in [r.size for r in distinct.groupBy(F.size("vector").alias("size")).count().collect()]:
        own = distinct.where(F.size("vector") == size)
        sample = own.select("vector").orderBy(F.xxhash64("node")).limit(FIT_ROWS).toArrow()
        forest = Forest(_matrix(sample.column("vector")), own.count())
        placed = own.select("node", "copies", "vector").mapInArrow(_place(forest), "node long, copies long, vector array<double>, leaves array<long>")
        leaves = placed.withColumn("leaf", F.explode("leaves"))
        some = tile_pairs(leaves).groupBy("leaf", "one", "other").applyInArrow(_compare, "node long, n_links long, root long")
        found = some if found is None else found.unionByName(some)
    if found is None:
        return none.withColumnRenamed("id", id_col)
    found = stored(found, "vectors")
    reached = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("others")).join(reached, "node", "left").join(distinct, "node")
    known = rows.join(counts.select("vector", "others", "copies", F.coalesce("component", "node").alias("component")), "vector", "left")
    return known.select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("others") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
