"""Set-similarity self-join of documents on word shingles, with PartEnum signatures.

Two sets whose Jaccard similarity reaches the threshold differ in few features.  The
feature domain is cut into more partitions than they can differ in, so at least one
partition holds the same features in both sets; a signature is the content of one
partition.  How far sets can differ depends on their size, so partitions are laid out per
band of sizes, and a set signs for its own band and the one below.

Shingles that many documents share say little and would bring all those documents
together, so they are left out of the partitions wherever the rest still guarantees a
match.  Documents that consist largely of shared text sign with their least common single
shingles instead (see ``_prefixes``), which keeps the join complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.blocks import (
    bucket_count,
    by_bucket,
    joined,
    runs,
    small_or_shuffled,
    split_hash,
    stored,
)
from geoenrich.llm.components import components
from geoenrich.llm.words import (
    SPACED_FOLDED,
    Words,
    mix,
    slices,
    window_hashes,
    words_of,
)

SHINGLE = 5
# Similarity threshold as a fraction of integers, so that comparisons are exact.
NUMERATOR, DENOMINATOR = 3, 4
# Shingles are counted in so many counters, by hash; a counter's excess over the mean shows common ones.
COUNTERS = 1 << 22
COUNTERS_PER_ROW = 1 << 12
COMMON_LEAST = 12
# Bits of a sketch, as 64-bit numbers.
SKETCH = 16
# Sets of a hub meet in pairs while that takes no more sketch comparisons than this per set.
COMPARED_PER_SET = 1024
SALT = np.uint64(0x9E3779B97F4A7C15)


def _bands() -> np.ndarray:
    """Sizes at which bands begin; linked sets lie in the same or in adjacent bands."""
    begins = [1]
    while begins[-1] < 1 << 40:
        begins.append(begins[-1] * DENOMINATOR // NUMERATOR + 1)
    return np.array(begins, np.int64)


BANDS = _bands()


def _band_limits() -> tuple[np.ndarray, np.ndarray]:
    """Per band: the most features a set of it and a linked, no smaller one differ in; partitions."""
    largest = BANDS[1:] - 1
    differ = (largest + largest * DENOMINATOR // NUMERATOR) * (DENOMINATOR - NUMERATOR) // (DENOMINATOR + NUMERATOR)
    share = np.where(BANDS[1:] > 100, 0.45, 0.6)
    return differ, np.where(differ > 0, np.ceil(BANDS[1:] * share), 1).astype(np.int64)


DIFFER, PARTS = _band_limits()


def _narrow_bands() -> np.ndarray:
    """Sizes at which the narrow bands of single-shingle signatures begin."""
    begins = [1]
    while begins[-1] < 1 << 40:
        begins.append(begins[-1] * 17 // 16 + 1)
    return np.array(begins, np.int64)


NARROW = _narrow_bands()


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, and where each text's shingles begin.

    A text of fewer words than a shingle has its whole word sequence as its only one.
    """
    words = words_of(texts, SPACED_FOLDED)
    hashes, owner = _shingles(words)
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    if len(hashes):
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(words.first)
    owner = words.text_of()
    left = np.repeat(words.first[1:], counts) - np.arange(len(owner))
    full = window_hashes(words.hashes, SHINGLE)
    whole = left[: len(full)] >= SHINGLE
    hashes, owners = full[whole], owner[: len(full)][whole]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    few = np.zeros(len(short), np.uint64)
    for i in range(SHINGLE - 1):
        has = counts[short] > i
        few[has] = few[has] * SALT + words.hashes[words.first[short[has]] + i]
    few = mix(few + counts[short].astype(np.uint64))
    return np.concatenate([hashes, few]), np.concatenate([owners, short]).astype(np.int32)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 63-bit id per set, equal for equal sets."""
    return (mix(_sums(mix(hashes + SALT), first) + np.diff(first).astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counters of a task in rows of ``COUNTERS_PER_ROW``: the counts, or where few, the place of each shingle."""
    counts = np.zeros(COUNTERS, np.uint32)
    for batch in batches:
        for part in slices(batch, "text"):
            np.add.at(counts, _counter(shingle_sets(part.column("text"))[0]), 1)
    counts = counts.reshape(-1, COUNTERS_PER_ROW)
    for at in np.flatnonzero(counts.any(axis=1)):
        dense = bool(counts[at].sum() >= 2 * COUNTERS_PER_ROW)
        held = counts[at] if dense else np.repeat(np.arange(COUNTERS_PER_ROW, dtype=np.uint16), counts[at])
        yield pa.record_batch({"at": pa.array([at], pa.int32()), "dense": [dense], "held": pa.array([held.tobytes()], pa.binary())})


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, dense, held in zip(*(column.to_pylist() for column in batch.columns)):
            own = np.frombuffer(held, np.uint32) if dense else np.bincount(np.frombuffer(held, np.uint16), minlength=COUNTERS_PER_ROW)
            total[at] = total.get(at, 0) + own.astype(np.int64)
    for at, counts in total.items():
        yield pa.record_batch({"at": pa.array([at], pa.int32()), "counts": pa.array([counts.tobytes()], pa.binary())})


def shingle_levels(docs: DataFrame) -> tuple[np.ndarray, int]:
    """How common shingles are, per counter on a logarithmic scale, and the level from which they count as common.

    All documents are counted, in a table of fixed size.  Counters are shared by chance, so a
    rare shingle may pass for a common one: any such table gives a complete join, and a good
    one keeps it fast.
    """
    rows = docs.mapInArrow(_count_shingles, "at int, dense boolean, held binary").repartition("at")
    counts = np.zeros((COUNTERS // COUNTERS_PER_ROW, COUNTERS_PER_ROW))
    for row in rows.mapInArrow(_add_counts, "at int, counts binary").toArrow().to_pylist():
        counts[row["at"]] = np.frombuffer(row["counts"], np.int64)
    mean = counts.mean()
    least = mean + 6 * mean**0.5 + COMMON_LEAST
    return (8 * np.log2(counts.ravel() + 1)).astype(np.uint8), int(8 * np.log2(least + 1))


def _contents(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of each set for the band ``below`` its own, their owners, and the non-empty count less the most that may differ."""
    band = np.maximum(np.searchsorted(BANDS, np.maximum(sizes, 1), side="right") - 1 - below, 0)
    parts = PARTS[band]
    begin = np.concatenate([[0], np.cumsum(parts)])
    slot = (mix(hashes) >> np.uint64(32)) * parts[owner].astype(np.uint64) >> np.uint64(32)
    slot = slot.astype(np.int64) + begin[owner]
    content = np.zeros(begin[-1], np.uint64)
    np.add.at(content, slot, mix(hashes + SALT))
    held = np.zeros(begin[-1], bool)
    held[slot] = True
    at = np.flatnonzero(held)
    whose = np.searchsorted(begin, at, side="right") - 1
    place = (at - begin[whose]).astype(np.uint64) * SALT + band[whose].astype(np.uint64)
    return mix(content[at] + place), whose, np.bincount(whose, minlength=len(sizes)) - DIFFER[band]


def _prefixes(hashes: np.ndarray, first: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Single-shingle signatures of each set, and their owners.

    With all shingles in one order, rarest first, two sets of sizes x and y that share s
    shingles share one among the first x - s + 1 of the one and y - s + 1 of the other.
    Linked sets share three sevenths of x + y or more.  A set signs for each narrow band that
    its partners can lie in, so that sets of like size need only share a seventh from the front.
    """
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rank = (levels[_counter(hashes)].astype(np.uint64) << np.uint64(56)) | (mix(hashes) >> np.uint64(8))
    hashes = hashes[np.lexsort((rank, owner))]
    least = -(-sizes * NUMERATOR // DENOMINATOR)
    own, low, high = (np.searchsorted(NARROW, x, side="right") - 1 for x in (sizes, least, sizes * DENOMINATOR // NUMERATOR))
    bands = high - low + 1
    whose = np.repeat(np.arange(len(sizes)), bands)
    band = np.arange(len(whose)) - np.repeat(np.cumsum(bands) - bands - low, bands)
    partner = np.maximum(NARROW[band], least[whose])
    length = sizes[whose] + 1 + -(sizes[whose] + partner) * NUMERATOR // (NUMERATOR + DENOMINATOR)
    pair = np.minimum(own[whose], band) * len(NARROW) + np.maximum(own[whose], band)
    at = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length - first[whose], length)
    return mix(mix(hashes[at]) + np.repeat(pair, length).astype(np.uint64) * SALT), np.repeat(whose, length)


def _signatures(hashes: np.ndarray, first: np.ndarray, levels: np.ndarray, common: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures and the sets they belong to.

    A linked pair shares the content of a partition if either set has more non-empty
    partitions of rare shingles than the pair can differ in.  Otherwise both sets also sign
    with single shingles.
    """
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rare = levels[_counter(hashes)] < common
    weak = np.zeros(len(sizes), bool)
    out = []
    for below in (0, 1):
        values, whose, spare = _contents(hashes[rare], owner[rare], sizes, below)
        out.append((values, whose))
        weak |= spare <= 0
    weak &= sizes > 0
    which = np.flatnonzero(weak)
    values, whose = _prefixes(hashes[weak[owner]], np.concatenate([[0], np.cumsum(sizes[which])]), levels)
    out.append((values, which[whose]))
    return np.concatenate([x[0] for x in out]), np.concatenate([x[1] for x in out])


def _typical(hashes: np.ndarray, first: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """How common each set's shingles are on average; of near copies, the one with fewest changes leads."""
    total = np.concatenate([[0], np.cumsum(levels[_counter(hashes)], dtype=np.int64)])
    return ((total[first[1:]] - total[first[:-1]]) * 256 // np.maximum(np.diff(first), 1)).astype(np.uint16)


BLOCKS = pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in ("sets", "typical", "counts", "signatures"))])


def _sign_blocks(levels: np.ndarray, common: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = shingle_sets(part.column("text"))
                ids, sizes = set_ids(hashes, first), np.diff(first)
                fresh = np.zeros(len(ids), bool)
                fresh[np.unique(ids, return_index=True)[1]] = True
                fresh &= (sizes > 0) & ~np.isin(ids, np.fromiter(seen, np.int64, len(seen)))
                if len(seen) < 1 << 20:  # copies met again only repeat signatures
                    seen.update(ids[fresh].tolist())
                hashes = hashes[np.repeat(fresh, sizes)]
                ids, first = ids[fresh], np.concatenate([[0], np.cumsum(sizes[fresh])])
                values, whose = _signatures(hashes, first, levels, common)
                typical = _typical(hashes, first, levels)
                bucket, rest = split_hash(values, buckets)
                order, at = by_bucket(bucket, buckets)
                rest, whose = rest[order], whose[order]
                rows = []
                for b in np.flatnonzero(np.diff(at)):
                    mine = whose[at[b] : at[b + 1]]
                    turn = np.argsort(mine, kind="stable")
                    edge = runs(mine[turn])
                    held = mine[turn][edge[:-1]]
                    rows.append((int(b), ids[held].tobytes(), typical[held].tobytes(), np.diff(edge).astype(np.uint32).tobytes(), rest[at[b] : at[b + 1]][turn].tobytes()))
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(BLOCKS.names, row)) for row in rows],
                    BLOCKS,
                )

    return run


def _shared(table: pa.Table) -> pa.Table:
    """Sets that share a signature, each paired with the hub of its group.

    The hub is the set that comes first in one fixed order of all sets, most typical ones first.
    Groups of much the same sets mostly have the same hub, and the others differ little from it.
    """
    counts = joined(table.column("counts"), np.uint32)
    nodes = np.repeat(joined(table.column("sets"), np.int64), counts)
    typical = np.repeat(joined(table.column("typical"), np.uint16), counts)
    values = joined(table.column("signatures"), np.uint32)
    order = np.argsort(values, kind="stable")
    at = runs(values[order])
    order = order[np.repeat(np.diff(at) > 1, np.diff(at))]
    values, nodes = values[order], nodes[order]
    order = np.lexsort((mix(nodes.view(np.uint64)), ~typical[order], values))
    values, nodes = values[order], nodes[order]
    at = runs(values)
    hubs = np.repeat(nodes[at[:-1]], np.diff(at))
    pairs = np.unique(np.stack([hubs, nodes])[:, hubs != nodes], axis=1)
    return pa.table({"hub": pairs[0], "node": pairs[1]})


def sketches(hashes: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """Odd sketches: each shingle of a set flips one bit, chosen by its hash.

    A shingle that only one of two sets has changes at most one bit, so sketches never
    differ in more bits than their sets do in shingles.
    """
    n, width = len(first) - 1, SKETCH * 64
    out = np.zeros((n, SKETCH), np.int64)
    bit = (mix(hashes + SALT) >> np.uint64(32)).astype(np.int64) % width
    for low in range(0, n, 1024):
        high = min(low + 1024, n)
        mine = slice(first[low], first[high])
        owner = np.repeat(np.arange(high - low), np.diff(first[low : high + 1]))
        flips = np.bincount(owner * width + bit[mine], minlength=(high - low) * width) & 1
        out[low:high] = np.packbits(flips.astype(np.uint8)).view(np.int64).reshape(-1, SKETCH)
    return pa.ListArray.from_arrays(np.arange(0, (n + 1) * SKETCH, SKETCH, dtype=np.int32), out.ravel())


def _may_link() -> str:
    """Condition that linked sets ``x`` and ``y`` (with ``size`` and ``sketch``) always meet and others rarely do."""
    bits = " + ".join(f"bit_count(x.sketch[{i}] ^ y.sketch[{i}])" for i in range(SKETCH))
    least = f"greatest(abs(x.size - y.size), {bits})"
    return f"{DENOMINATOR + NUMERATOR} * {least} <= {DENOMINATOR - NUMERATOR} * (x.size + y.size)"


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, first = shingle_sets(part.column("text"))
            sizes = np.diff(first)
            node = pa.array(set_ids(hashes, first), mask=sizes == 0)
            yield pa.record_batch({"id": part.column("id"), "n_shingles": sizes, "node": node, "sketch": sketches(hashes, first)})


def wide_sketch(hashes: np.ndarray) -> bytes:
    """An odd sketch that grows with its set: four to eight bits a shingle, a power of two in all."""
    width = max(1024, 1 << (4 * len(hashes) - 1).bit_length()) if len(hashes) else 1024
    bit = (mix(hashes + SALT) >> np.uint64(16)) % np.uint64(width)
    return np.packbits((np.bincount(bit.astype(np.int64), minlength=width) & 1).astype(np.uint8)).tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """Shingles in which the sets of two wide sketches differ at least; the wider one is folded."""
    if len(x) < len(y):
        x, y = y, x
    bits = int.from_bytes(x)
    for half in (len(x) * 4 >> i for i in range((len(x) // len(y)).bit_length() - 1)):
        bits = bits >> half ^ bits & (1 << half) - 1
    return (bits ^ int.from_bytes(y)).bit_count()


def _hold(whole: bool):
    """The sets themselves, or their wide sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = shingle_sets(part.column("text"))
                held = [hashes[a:b].tobytes() if whole else wide_sketch(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
                yield pa.record_batch({"node": set_ids(hashes, first), "size": np.diff(first), "shingles": pa.array(held, pa.binary())})

    return run


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose wide sketches show more differences than linked sets have."""
    for batch in batches:
        total = batch.column("x_size").to_numpy() + batch.column("y_size").to_numpy()
        most = total * (DENOMINATOR - NUMERATOR) // (DENOMINATOR + NUMERATOR)
        pairs = zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())
        keep = np.array([least_difference(x, y) for x, y in pairs], np.int64) <= most
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b")}).filter(pa.array(keep))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets reach the threshold."""
    for batch in batches:
        keep = np.zeros(len(batch), bool)
        for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"))):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            if min(len(x), len(y)) * DENOMINATOR < max(len(x), len(y)) * NUMERATOR:
                continue
            both = np.sort(np.concatenate([x, y]))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep[i] = shared * DENOMINATOR >= (len(both) - shared) * NUMERATOR
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b")}).filter(pa.array(keep))


def _differences(levels: np.ndarray):
    """Shingles in which sets differ from their hub, as far as they can lead to a linked set.

    Let a set of size x differ from its hub in d shingles, and call 7 d - x its excess.  Two
    linked sets share at least a fourteenth of the sum of their excesses among these
    differences.  With the differences in one order, those that the hub lacks first and rare
    ones before common ones, ``left`` counts the differences from each one on; the first that
    two linked sets share leaves enough on both sides.  Sets linked with the hub itself
    (near) need no link with each other, so one of each pair is far from it.
    """

    def ranked(shingles: np.ndarray) -> np.ndarray:
        return shingles[np.lexsort((mix(shingles), levels[_counter(shingles)]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hub, node, component, x, y in zip(*(batch.column(name) for name in ("a", "b", "component", "x", "y"))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                differ = np.concatenate([ranked(np.setdiff1d(y, x, True)), ranked(np.setdiff1d(x, y, True))])
                left = np.arange(len(differ), 0, -1)
                excess = 7 * len(differ) - len(y)
                far = excess > len(x)
                widest = 2 * (len(y) * DENOMINATOR // NUMERATOR)
                to_far = 14 * left >= excess + max(len(x) + 1, excess - widest)
                to_near = (14 * left >= 2 * excess - widest) & (excess - widest <= len(x))
                for partner_far, keep in ((True, to_far), (False, to_near)) if far else ((True, to_far),):
                    n = int(keep.sum())
                    if n:
                        same = {"hub": hub, "node": node, "component": component, "excess": excess, "far": far, "partner_far": partner_far}
                        columns = {name: pa.repeat(value, n) for name, value in same.items()}
                        yield pa.record_batch(columns | {"shingle": differ[keep].view(np.int64), "left": left[keep]})

    return run


def _through_hubs(pairs: DataFrame, held: DataFrame, levels: np.ndarray) -> DataFrame:
    """Pairs of sets with the same hub that may be linked though not both linked with the hub."""
    schema = "hub long, node long, component long, excess long, far boolean, partner_far boolean, shingle long, left long"
    rows = stored(_with_sets(pairs, held).mapInArrow(_differences(levels), schema), "jaccard")
    x, y = rows.where("far").alias("x"), rows.alias("y")
    meet = "x.hub = y.hub and x.shingle = y.shingle and x.partner_far = y.far and y.partner_far and x.component != y.component"
    enough = "14 * least(x.left, y.left) >= x.excess + y.excess and (not y.far or x.node < y.node)"
    return x.join(y, F.expr(f"{meet} and {enough}")).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def jaccard_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of 0.75 or more on 5-word shingles.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``, the smallest
    id reachable by links, itself included.  Words are runs without white space with A-Z
    lower-cased.  A text with fewer than five words has its whole sequence as one shingle.
    Null, empty and blank texts have no shingles and link with nothing, not even with each
    other.  Other columns are ignored; repeated rows are linked like any other copies.

    Equal sets are one node throughout, so copies are never compared with each other.  Sets
    that share a signature are first compared with one of them, their hub.  Where that leaves
    them in several components, those of different components are compared by sketches.  A
    hub with too many of them for that has them matched by how they differ from it, which
    keeps a large group of near copies from being paired up.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    levels, common = shingle_levels(docs)
    buckets = bucket_count(docs, "text", 0.9)
    described = stored(docs.mapInArrow(_describe, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, node long, sketch array<long>"), "jaccard")
    blocks = docs.mapInArrow(_sign_blocks(levels, common, buckets), "bucket int, sets binary, typical binary, counts binary, signatures binary")
    shared = stored(blocks.groupBy("bucket").applyInArrow(_shared, "hub long, node long").distinct(), "jaccard")
    hubs = shared.select("hub").distinct()
    grouped = shared.unionByName(hubs.withColumn("node", F.col("hub")))
    facts = described.join(grouped.select("node").distinct(), "node", "left_semi").groupBy("node")
    facts = facts.agg(F.any_value("n_shingles").alias("size"), F.any_value("sketch").alias("sketch"))
    members = stored(grouped.join(facts, "node"), "jaccard")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "jaccard")
        sketched = _with_sets(pairs, _held_sets(docs, described, pairs, whole=False))
        near = stored(sketched.mapInArrow(_screen, "a long, b long"), "jaccard")
        return stored(_with_sets(near, _held_sets(docs, described, near, whole=True)).mapInArrow(_compare, "a long, b long"), "jaccard")

    x, y = members.where("node = hub").alias("x"), members.where("node != hub").alias("y")
    links = verified(x.join(y, F.expr(f"x.hub = y.hub and {_may_link()}")).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    apart = _apart(members.where("node != hub"), components(links))
    many = apart.where("not few").select(F.col("hub").alias("a"), F.col("node").alias("b"), "component")
    rest = _in_pairs(apart.where("few"))
    if not many.isEmpty():
        rest = rest.unionByName(_through_hubs(many, _held_sets(docs, described, many, whole=True), levels))
    return _classed(described, components(links.unionByName(verified(rest)))).withColumnRenamed("id", id_col)


def _classed(described: DataFrame, found: DataFrame) -> DataFrame:
    """Each document with the smallest id of its component; copies are aggregated before anything is joined."""
    nodes = described.where("node is not null").groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    nodes = stored(nodes.join(found, "node", "left").where("copies > 1 or component is not null"), "jaccard")
    nodes = nodes.select("node", "first", F.coalesce("component", "node").alias("class"))
    smallest = stored(nodes.groupBy("class").agg(F.min("first").alias("component_id")), "jaccard")
    placed = stored(nodes.join(small_or_shuffled(smallest, 16), "class").select("node", "component_id"), "jaccard")
    return described.join(small_or_shuffled(placed, 16), "node", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def _held_sets(docs: DataFrame, described: DataFrame, pairs: DataFrame, whole: bool) -> DataFrame:
    """Shingles of the sets in the given pairs, or their wide sketches, from one document for each."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    wanted = described.join(nodes.distinct(), "node", "left_semi").groupBy("node").agg(F.min("id").alias("id"))
    wanted = stored(wanted.select("id").distinct(), "jaccard")
    texts = docs.join(small_or_shuffled(wanted, 16), "id").select("text")
    return stored(texts.mapInArrow(_hold(whole), "node long, size long, shingles binary"), "jaccard")


def _with_sets(pairs: DataFrame, held: DataFrame) -> DataFrame:
    for key, side in (("b", "y"), ("a", "x")):
        pairs = pairs.join(held.select(F.col("node").alias(key), F.col("shingles").alias(side), F.col("size").alias(f"{side}_size")), key)
    return pairs


def _apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """Sets of hubs whose sets lie in several components.

    ``widest`` is the hub's component with most sets; ``few`` tells whether the sets of
    different components can meet in pairs.
    """
    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("hub", "component").agg(F.count("*").alias("n"))
    spans = sizes.groupBy("hub").agg(
        F.max_by("component", F.struct("n", "component")).alias("widest"),
        (F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n")) <= 2 * COMPARED_PER_SET * F.sum("n")).alias("few"),
        F.count("*").alias("components"),
    )
    return stored(placed.join(spans.where("components > 1").drop("components"), "hub"), "jaccard")


def _in_pairs(apart: DataFrame) -> DataFrame:
    """Pairs of sets of one hub in different components whose sketches let them be linked.

    One set of each pair lies outside the widest component, so the join never tries many more
    pairs than there are between components.
    """
    x, y = apart.where("component != widest").alias("x"), apart.alias("y")
    once = "x.component != y.component and (y.component = y.widest or x.node < y.node)"
    return x.join(y, F.expr(f"x.hub = y.hub and {once} and {_may_link()}")).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
