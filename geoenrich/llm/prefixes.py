"""A trie of conversation prefixes: which openings are shared, how widely, and what sharing saves.

Every prefix of a conversation has a digest.  A count-min sketch of all digests, small enough
for every executor, proves most of them to occur once.  Conversations from there on share
nothing, so those nodes are written where they are read.  Only prefixes that may be shared are
shuffled and grouped exactly; a sketch that is too small for the data costs time, not accuracy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geoenrich.llm.blocks import stored

WORD = r"[^\x20\x09-\x0D]+"
# The sketch has so many lines, of at least eight cells a prefix but no more than 2^27 (48 MB in all, as bits).
LINES = 3
CELLS_PER_PREFIX = 8
MOST_CELLS = (1 << 27) - 1
# Cells travel in ranges of this many; a task counts this many prefixes at a time.
RANGE = 1 << 15
PREFIXES_AT_ONCE = 1 << 20
# A node passed by more than a thousandth of all rows is joined by broadcast: there are at most a thousand.
HEAVY = 1000

NODE = ["depth", "h1", "h2"]


@dataclass
class PrefixTrie:
    """``shared`` and ``tails`` are the nodes: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens).

    A node is named by its smallest conversation and its depth.  Nodes of ``tails`` belong to one
    conversation, which ends there if they have no children; ``ends(conv_id, depth, member)``
    lists the conversations that end at nodes of ``shared``.
    """

    shared: DataFrame
    tails: DataFrame
    ends: DataFrame


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth from 0, with digests of the prefix and of the one before it.

    A digest is the exclusive or of hashes of (place, role, text), in two independent halves.
    """
    told = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("kind"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    ids = told.select("conv_id").unionByName(conversations.where("conv_id is not null").select("conv_id")).distinct()
    rows = told.unionByName(ids.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    order = W.partitionBy("conv_id").orderBy("kind", "turn", "role", "text")
    rows = rows.withColumns({"depth": F.row_number().over(order) - 1, "last": F.lead("kind").over(order).isNull()})
    own = {f"own{i}": F.when(F.col("depth") == 0, F.lit(0)).otherwise(F.xxhash64(F.lit(i), "depth", "role", "text")) for i in (1, 2)}
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = rows.select("conv_id", "depth", "last", words.alias("words"), *[c.alias(name) for name, c in own.items()])
    so_far = W.partitionBy("conv_id").orderBy("depth").rowsBetween(W.unboundedPreceding, 0)
    rows = rows.withColumns({f"h{i}": F.bit_xor(f"own{i}").over(so_far) for i in (1, 2)})
    return rows.select("conv_id", *NODE, "last", "words", *[F.col(f"h{i}").bitwiseXOR(F.col(f"own{i}")).alias(f"before{i}") for i in (1, 2)])


def _cells(one: np.ndarray, two: np.ndarray, width: int) -> np.ndarray:
    """The cell of each digest in every line of the sketch."""
    one, two = one.astype(np.uint64), two.astype(np.uint64)
    return np.stack([line * width + ((one + np.uint64(line) * two) % np.uint64(width)).astype(np.int64) for line in range(LINES)])


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _count_cells(width: int):
    """Per range of cells, those that a task's prefixes hit once and those they hit more often."""

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        cells, counts = np.unique(np.concatenate(held), return_counts=True)
        ranges, starts = np.unique(cells // RANGE, return_index=True)
        out = []
        for own, often in zip(np.split((cells % RANGE).astype(np.uint16), starts[1:]), np.split(counts > 1, starts[1:])):
            out.append((own[~often].tobytes(), own[often].tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(ranges), *(pa.array(x, pa.binary()) for x in zip(*out))], names=["range", "once", "often"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if len(batch):
                held.append(_cells(_column(batch, "h1"), _column(batch, "h2"), width).ravel())
                size += len(batch)
            if size >= PREFIXES_AT_ONCE:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)

    return run


def _cells_hit_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each range, which arrive one range after the other, and keep a bit per cell."""

    def bits(at: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"range": at, "bits": np.packbits(counts > 1).tobytes()}], pa.schema([("range", pa.int64()), ("bits", pa.binary())]))

    at, counts = None, np.zeros(RANGE, np.uint8)
    for batch in batches:
        for own, once, often in zip(*(batch.column(c).to_pylist() for c in ("range", "once", "often"))):
            if own != at:
                if at is not None:
                    yield bits(at, counts)
                at, counts = own, np.zeros(RANGE, np.uint8)
            hit = np.frombuffer(once, np.uint16)
            counts[hit] = np.minimum(counts[hit] + 1, 2)
            counts[np.frombuffer(often, np.uint16)] = 2
    if at is not None:
        yield bits(at, counts)


def shared_cells(prefixes: DataFrame) -> tuple[np.ndarray, int]:
    """The sketch of all digests as one bit per cell, set if it was hit more than once, and its width."""
    wanted = min(MOST_CELLS, prefixes.count() * CELLS_PER_PREFIX)
    width = 1 << int(wanted).bit_length()
    hits = prefixes.where("depth > 0").select("h1", "h2").mapInArrow(_count_cells(width), "range long, once binary, often binary")
    merged = hits.repartition("range").sortWithinPartitions("range").mapInArrow(_cells_hit_twice, "range long, bits binary")
    sketch = np.zeros((LINES * width // RANGE + 1, RANGE // 8), np.uint8)
    for row in merged.toLocalIterator():
        sketch[row.range] = np.frombuffer(row.bits, np.uint8)
    return sketch.ravel(), width


def possibly_shared(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` with ``maybe``: false only if no other conversation has the prefix; ``maybe_before`` tells the same of the one before."""
    bits, width = shared_cells(prefixes)
    sketch = prefixes.sparkSession.sparkContext.broadcast(bits)

    def hit(batch: pa.RecordBatch, one: str, two: str, root: int) -> pa.Array:
        cells = _cells(_column(batch, one), _column(batch, two), width)
        twice = (sketch.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1
        return pa.array(twice.all(0) | (_column(batch, "depth") == root))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [hit(batch, "h1", "h2", 0), hit(batch, "before1", "before2", 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *marks], names=[*batch.schema.names, "maybe", "maybe_before"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema)
    return prefixes.mapInArrow(run, f"{schema}, maybe boolean, maybe_before boolean")


def _with_groups(rows: DataFrame) -> DataFrame:
    """Each row with its node's smallest conversation ``first``, its size and whether any member goes on."""
    groups = rows.where("maybe").groupBy(*NODE).agg(F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.max(~F.col("last")).alias("goes_on"))
    groups = stored(groups, "prefixes")
    heavy = F.col("n_convs") * HEAVY > rows.count()
    found = rows.join(F.broadcast(groups.where(heavy)), NODE, "left")
    rest = found.where("first is null").select(*rows.columns).join(groups.where(~heavy), NODE, "left")
    return found.where("first is not null").unionByName(rest)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations in ``turns(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, null first; equal ones by role and text, and repeated rows are
    turns of their own.  Null roles and texts are empty; rows without ``conv_id`` are left out.
    ``conversations(conv_id)`` may add conversations without turns, which end at the root.
    ``n_leaves`` and ``saved_tokens`` cover the whole subtree: its childless nodes, and the words
    that needn't be processed again if each node's last text is processed once.  Without
    conversations there are no nodes.  Other columns are ignored.
    """
    rows = stored(conversation_prefixes(turns, turns if conversations is None else conversations), "prefixes")
    marked = stored(possibly_shared(rows), "prefixes")
    none = F.lit(0).cast("long")
    goes_on = (~F.col("last")).cast("long")
    tails = marked.where("not maybe and not maybe_before").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), (none + 1).alias("n_convs"), goes_on.alias("n_children"), (none + 1).alias("n_leaves"), none.alias("saved_tokens")
    )
    held = _with_groups(marked.where("maybe or maybe_before"))
    held = held.withColumns({"first": F.coalesce("first", "conv_id"), "n_convs": F.coalesce("n_convs", none + 1), "goes_on": F.coalesce("goes_on", ~F.col("last"))})
    # A node's conversation stands for it.  Sums over a subtree are sums over the node's members of
    # what each of them stands for further down.
    stands = F.col("first") == F.col("conv_id")
    order = W.partitionBy("conv_id").orderBy("depth")
    below = order.rowsBetween(0, W.unboundedFollowing)
    ending = F.when(F.col("last"), (stands & ~F.col("goes_on")).cast("long"))
    # Where the next or the previous prefix is missing here, it belongs to this conversation alone.
    next_first = F.when(F.lead("depth").over(order) == F.col("depth") + 1, F.lead("first").over(order)).otherwise(F.col("conv_id"))
    previous = F.when(F.lag("depth").over(order) == F.col("depth") - 1, F.lag("first").over(order)).otherwise(F.col("conv_id"))
    held = held.select(
        "conv_id", "depth", "first", "last",
        F.when(F.col("depth") > 0, previous).alias("parent"),
        (~F.col("last") & (next_first == F.col("conv_id"))).cast("long").alias("child"),
        F.coalesce(F.max(ending).over(below), none + 1).alias("leaf"),
        F.sum(F.when(stands, (F.col("n_convs") - 1) * F.col("words")).otherwise(none)).over(below).alias("saved"),
    )
    held = stored(held, "prefixes")
    shared = held.groupBy(F.col("first").alias("conv_id"), "depth").agg(
        F.min("parent").alias("parent_conv_id"), F.count("*").alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    )
    ends = held.where("last").select(F.col("first").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    return PrefixTrie(shared, tails, ends)


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over the blocks of its list, which arrive in order."""
    at, digest = None, None
    for batch in batches:
        out = []
        for node in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
            if node[:2] != at:
                if at is not None:
                    out.append((*at, digest.hexdigest()))
                at, digest = node[:2], hashlib.sha256(node[2].encode())
            else:
                digest.update(b"," + node[2].encode())
        if out:
            yield _digests(out)
    if at is not None:
        yield _digests([(*at, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    ids, depths, digests = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(depths, pa.int32()), pa.array(digests)], names=["conv_id", "depth", "ends_sha256"])


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``member`` ids, ascending and joined by commas.

    Ids are joined in blocks of 4096 neighbouring numbers first, so a long list reaches its one
    task as few long rows, which pass through it one after the other.
    """
    block = F.shiftright("member", 12)
    blocks = ends.groupBy("conv_id", "depth", block.alias("block")).agg(F.array_join(F.transform(F.array_sort(F.collect_list("member")), lambda i: i.cast("string")), ",").alias("ids"))
    ordered = blocks.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "block")
    return ordered.mapInArrow(_digest_lists, "conv_id long, depth int, ends_sha256 string")


def trie_nodes(trie: PrefixTrie) -> DataFrame:
    """All nodes in one table, each with a digest of the conversations that end there."""
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    own = F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)
    tails = trie.tails.withColumn("ends_sha256", F.when(F.col("n_children") == 0, own).otherwise(nothing))
    shared = trie.shared.join(member_digests(trie.ends), ["conv_id", "depth"], "left")
    return shared.withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).unionByName(tails).withColumn("depth", F.col("depth").cast("long"))
