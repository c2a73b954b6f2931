"""The hotel lookup index: every distinct hotel filed under its geohash prefixes.

Prefix matching is turned into equality: each hotel is listed under its geohash as
given and under its shorter prefixes, so a reading probes the index with plain hash
lookups (one per precision) instead of a ``startswith`` join, which Spark would run as a
nested loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.session import checkpoint_root

DEFAULT_PRECISIONS = (5, 4, 3)


def prefix_expand(hotels: DataFrame, precisions=DEFAULT_PRECISIONS) -> DataFrame:
    """One row per distinct hotel and distinct key: its geohash as given for the longest
    precision, and its first ``p`` characters for each shorter one."""
    g = F.col("geohash")
    longest, *shorter = sorted(precisions, reverse=True)
    keys = F.array_distinct(F.array(g, *[F.substring(g, 1, p) for p in shorter]))
    return hotels.withColumn("prefix", F.explode(keys)).withColumn("prefix_len", F.char_length("prefix").cast("int"))


def prefix_buckets(entries: DataFrame) -> DataFrame:
    """One row per prefix: how many distinct hotels and distinct non-null ids it holds."""
    return entries.groupBy("prefix").agg(
        F.first("prefix_len").alias("prefix_len"),
        F.count(F.lit(1)).alias("hotel_count"),
        F.countDistinct("id").alias("id_count"),
    )


@dataclass
class Dimension:
    """A DataFrame with a measured size, and whether it may be broadcast."""

    frame: DataFrame
    rows: int
    bytes: int
    broadcastable: bool

    def side(self) -> DataFrame:
        return F.broadcast(self.frame) if self.broadcastable else self.frame


# Largest dimension that is broadcast to every executor; beyond it joins shuffle.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def measure(frame: DataFrame, row_bytes, max_bytes: int = MAX_BROADCAST_BYTES) -> Dimension:
    """Count ``frame`` and estimate its bytes with the column ``row_bytes`` per row."""
    stats = frame.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("b")).first()
    rows, size = int(stats["n"]), int(stats["b"])
    return Dimension(frame, rows, size, size <= max_bytes)


class HotelIndex:
    """Distinct hotels pinned once, with the index entries and buckets derived from them.

    ``hotels`` must carry ``hotel_key, id, geohash, hotel_json`` (see
    ``hotels.distinct_hotels``).  The pinned copy is a reliable checkpoint, so the index
    does not change while a job uses it and its size is known before any join is planned.
    """

    def __init__(self, hotels: DataFrame, precisions=DEFAULT_PRECISIONS, pin: bool = True, max_broadcast_bytes: int = MAX_BROADCAST_BYTES):
        checkpoint_root(hotels.sparkSession)
        self.precisions = tuple(sorted(precisions, reverse=True))
        self.hotels = hotels.checkpoint(eager=True) if pin else hotels
        self.entries = prefix_expand(self.hotels, self.precisions)
        # The bucket table is probed once per precision: materialise it once.
        self.buckets = prefix_buckets(self.entries).checkpoint(eager=True)
        size = measure(self.hotels, F.octet_length("hotel_json") + F.lit(64), max_broadcast_bytes)
        # Each hotel appears under at most len(precisions) keys.
        entry_bytes = size.bytes * len(self.precisions)
        self.entries_dim = Dimension(self.entries, size.rows * len(self.precisions), entry_bytes, entry_bytes <= max_broadcast_bytes)
        self.keys_dim = measure(self.buckets.select("prefix", "hotel_count"), F.octet_length("prefix") + F.lit(24), max_broadcast_bytes)
