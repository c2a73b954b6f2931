"""Documents packed into training sequences of bounded length, with few sequences.

Documents are cut into pieces that fit a sequence.  Partitions of the pieces are packed by
best-fit decreasing, and dual feasible functions bound from below how many sequences each
partition needs.  The loosest sequences of every partition, more of them where its count
exceeds the bound, are opened again; their pieces meet in fewer, newly dealt partitions and
are packed anew, until one partition is left.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoenrich.llm.blocks import stored
from geoenrich.llm.words import slices

LENGTH = 4096
END = 1
PARTITION_PIECES = 50_000
REMEMBERED = 600_000
STOPS = (b",", b".")
# Sequences that a partition opens again even when its bound is met.
LOOSE = 4


@lru_cache(maxsize=2)
def _encoder(definition: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer, and which ids end a word; none if it doesn't mark them."""
    made = Tokenizer.from_str(definition)
    made.no_truncation()
    made.no_padding()
    vocabulary = made.get_vocab(with_added_tokens=True)
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    suffix = json.loads(definition)["model"].get("end_of_word_suffix")
    if suffix:
        ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    return made, ends


def _encode(definition: str, words: list[str]) -> Iterator[bytes]:
    """Token ids of each word.

    Words of letters alone are encoded as one text, which takes two thirds of the time.  If as many
    tokens in it end a word as there are words, they tell where each word's ids end.
    """
    made, ends = _encoder(definition)
    if all(map(str.isalpha, words)):
        ids = np.array(made.encode_batch_fast(["\n".join(words)], add_special_tokens=False)[0].ids, "<u4")
        stops = np.flatnonzero(ends[ids]) + 1
        if len(stops) == len(words):
            data, stops = ids.tobytes(), (stops * 4).tolist()
            return (data[low:high] for low, high in zip([0, *stops], stops))
    found = (x.ids for x in made.encode_batch_fast(words, add_special_tokens=False))
    return (pack(f"<{len(ids)}I", *ids) for ids in found)


def _runs(text: str | None) -> list[bytes]:
    """Runs between blanks; letters A-Z are folded, as the tokenizer does, unless marks of special tokens occur."""
    data = (text or "").encode()
    return (data if b"<|" in data else data.lower()).split()


PIECES = "id long, piece int, start long, length int, row long, ids binary"


def _pieces(definition: str, length: int):
    """Token ids of each document and the end id, cut into pieces.

    The tokenizer's rules never reach across white space, so runs between blanks are
    encoded once and remembered as bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        end, serial = np.array([END], "<u4").tobytes(), count(TaskContext.get().partitionId() << 33)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                texts = [_runs(x.as_py()) for x in part.column("text")]
                if len(known) > REMEMBERED:
                    known = {}
                new = set().union(*texts).difference(known)
                # A comma or stop after a letter is a token of its own.
                ended = [w for w in new if w[-1:] in STOPS and w[-2:-1].isalpha()]
                some = new.difference(ended).union(w[:-1] for w in ended).union(w[-1:] for w in ended)
                some = [w.decode() for w in some.difference(known)]
                for group in ([w for w in some if w.isalpha()], [w for w in some if not w.isalpha()]):
                    for low in range(0, len(group), 4096):
                        some = group[low : low + 4096]
                        known.update(zip(map(str.encode, some), _encode(definition, some)))
                for w in ended:
                    known[w] = known[w[:-1]] + known[w[-1:]]
                rows = []
                for doc, words in zip(part.column("id").to_pylist(), texts):
                    ids = b"".join([*map(known.__getitem__, words), end])
                    for piece, at in enumerate(range(0, len(ids), length * 4)):
                        held = ids[at : at + length * 4]
                        rows.append((doc, piece, at // 4, len(held) // 4, next(serial), held))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
                names = ("id", "piece", "start", "length", "row", "ids")
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)

    return run


def least_sequences(sizes: np.ndarray, length: int) -> int:
    """A lower bound on the sequences that pieces of these sizes need.

    Dual feasible functions never let the values of pieces that fit one sequence exceed 1:
    rounding to multiples of 1/k, and counting pieces too large for any small one to join.
    """
    held = np.bincount(sizes, minlength=length + 1)
    at = np.arange(length + 1)
    best = -(-int(held @ at) // length)
    for k in range(1, 21):
        rounded = np.where((k + 1) * at % length == 0, at * k, (k + 1) * at // length * length)
        best = max(best, -(-int(held @ rounded) // (length * k)))
    number, total = np.cumsum(held), np.cumsum(held * at)
    small = np.arange(1, length // 2 + 1)
    large = number[-1] - number[length - small]
    between = total[length - small] - total[small - 1]
    return max(best, int((large - (-between // length)).max()))


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and what each sequence has left, by best-fit decreasing."""
    where, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    spare: list[list[int]] = [[] for _ in range(length + 1)]
    left: list[int] = []
    rooms = 0  # bit r is set while a sequence has exactly r left
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            into = spare[room].pop()
            if not spare[room]:
                rooms ^= 1 << room
        else:
            room, into = length, len(left)
            left.append(length)
        where[i], offset[i] = into, length - room
        left[into] = room - size
        if room > size:
            spare[room - size].append(into)
            rooms |= 1 << (room - size)
    return where, offset, np.array(left, np.int64)


PLACED = "row long, length int, sequence_id long, offset int, again boolean"


def _pack(turn: int, length: int, last: bool):
    def run(table: pa.Table) -> pa.Table:
        sizes = table.column("length").to_numpy()
        where, offset, left = best_fit(sizes, length)
        again = np.zeros(len(left), bool)
        if not last:
            gap = len(left) - least_sequences(sizes, length)
            again[np.argsort(-left, kind="stable")[: LOOSE * (gap + 1)]] = True
            again &= left > 0
        first = (turn << 56) + (table.column("part")[0].as_py() << 28)
        return pa.table(
            {"row": table.column("row"), "length": table.column("length"), "sequence_id": where + first, "offset": offset.astype(np.int32), "again": again[where]}
        )

    return run


def place_pieces(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Rows (``row``, ``sequence_id``, ``offset``) for ``pieces(row, length)``.

    Pieces have a length from 1 to ``length`` and a unique ``row``.  Sequences have no gaps.
    """
    pieces, done, turn = pieces.select("row", "length"), None, 0
    while True:
        parts = -(-pieces.count() // PARTITION_PIECES)
        dealt = pieces.withColumn("part", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(max(parts, 1))))
        placed = stored(dealt.groupBy("part").applyInArrow(_pack(turn, length, parts <= 1), PLACED), "packing")
        kept = placed.where(~F.col("again")).select("row", "sequence_id", "offset")
        done = kept if done is None else done.unionByName(kept)
        if parts <= 1:
            return done
        pieces, turn = placed.where("again").select("row", "length"), turn + 1


def pack_documents(
    docs: DataFrame, tokenizer_path: str, keep: Column | None = None, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens; one row per piece.

    A document is its token ids and the end id 1.  Only documents longer than a sequence are
    cut; all their pieces but the last are full.  Rows have the id, ``piece`` (from 0),
    ``start`` (the document's tokens before it), ``length``, ``ids`` (little-endian unsigned
    32-bit ids), ``sequence_id`` and ``offset``, its place in the sequence.  ``keep`` replaces
    ``ids`` by an expression of it, such as a checksum, before anything is shuffled.

    Null and empty texts consist of the end id.  Repeated rows are packed like any others.
    Other columns are ignored.  The tokenizer must not join words across white space and
    must ignore the case of letters.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = rows.mapInArrow(_pieces(definition, length), PIECES)
    pieces = stored(pieces.withColumn("ids", F.col("ids") if keep is None else keep), "packing")
    placed = pieces.join(place_pieces(pieces, length), "row")
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids", "sequence_id", "offset")
