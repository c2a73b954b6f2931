"""Longest-prefix fallback join and match fan-out.

For each message the winning precision is found against the bucket keys alone (one hash
probe per precision, left joins), then a single equi-join to the index entries emits one
row per hotel in the chosen bucket.  When the index is small enough (measured, see
``index.HotelIndex``) both joins broadcast it and the message side is never shuffled;
otherwise they shuffle, with AQE skew splitting and optional salting of the probe side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.operators.index import HotelIndex


def longest_prefix(messages: DataFrame, index: HotelIndex, cell_col: str = "geohash") -> DataFrame:
    """Add ``precision`` (largest p whose first p characters of the cell are an index key,
    else null), ``bucket_size`` (hotels under that key, 0 when none) and ``matched_prefix``."""
    keys = index.keys_dim
    out = messages
    sizes = []
    for p in index.precisions:
        k = keys.frame.select(F.col("prefix").alias(f"_key{p}"), F.col("hotel_count").alias(f"_size{p}"))
        k = F.broadcast(k) if keys.broadcastable else k
        out = out.join(k, F.substring(F.col(cell_col), 1, p) == F.col(f"_key{p}"), "left")
        sizes.append((p, F.col(f"_size{p}")))
    precision = F.coalesce(*[F.when(s.isNotNull(), F.lit(p)) for p, s in sizes]).cast("int")
    size = F.coalesce(*[s for _, s in sizes], F.lit(0)).cast("long")
    drop = [c for p in index.precisions for c in (f"_key{p}", f"_size{p}")]
    return (
        out.withColumn("precision", precision)
        .withColumn("bucket_size", size)
        .withColumn("matched_prefix", F.expr(f"substring({cell_col}, 1, precision)"))
        .drop(*drop)
    )


# Hotels of a bucket that messages are fanned out to at a time.  Parquet packs the lengths of texts in
# groups of 128, so a block of so many hotels looks the same for every message.
HOTELS_PER_BLOCK = 128


def with_blocks(matched: DataFrame) -> DataFrame:
    """Messages once for each ``hotel_block`` of their bucket, and at least once.

    Sorted by prefix and block, they fan out to a few hotels again and again, however many their
    bucket holds.  What is written of it then compresses well, since the repeats lie close together.
    """
    last = F.greatest(F.ceil(F.col("bucket_size") / HOTELS_PER_BLOCK), F.lit(1)) - 1
    return matched.withColumn("hotel_block", F.explode(F.sequence(F.lit(0), last.cast("int"))))


def fanout(matched: DataFrame, index: HotelIndex, hotel_columns=("hotel_key", "id", "hotel_json"), salt: int = 1) -> DataFrame:
    """One row per matched message and hotel in its chosen bucket (inner: unmatched
    messages emit nothing).  Hotel columns are added under ``hotel_`` names where they
    would clash.  Messages ``with_blocks`` meet the hotels of their block only."""
    entries = index.entries_dim
    side = entries.frame.select(F.col("prefix").alias("_prefix"), *[F.col(c) for c in hotel_columns])
    probe = matched.where(F.col("precision").isNotNull())
    if "hotel_block" in matched.columns:
        place = F.row_number().over(Window.partitionBy("prefix").orderBy("hotel_key"))
        blocks = entries.frame.withColumn("_block", F.floor((place - 1) / HOTELS_PER_BLOCK).cast("int"))
        side = blocks.select(F.col("prefix").alias("_prefix"), "_block", *[F.col(c) for c in hotel_columns])
        side = F.broadcast(side) if entries.broadcastable else side
        same = (F.col("matched_prefix") == F.col("_prefix")) & (F.col("hotel_block") == F.col("_block"))
        return probe.join(side, same, "inner").drop("_prefix", "_block", "hotel_block")
    if entries.broadcastable or salt <= 1:
        side = F.broadcast(side) if entries.broadcastable else side
        return probe.join(side, F.col("matched_prefix") == F.col("_prefix"), "inner").drop("_prefix")
    # Salted shuffle join: each probe row picks one of ``salt`` copies of its bucket, so a
    # hot bucket is spread over ``salt`` tasks instead of one.
    probe = probe.withColumn("_probe_salt", F.pmod(F.xxhash64("kpartition", "koffset"), F.lit(salt)))
    side = side.withColumn("_copy_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt - 1).cast("long"))))
    cond = (F.col("matched_prefix") == F.col("_prefix")) & (F.col("_probe_salt") == F.col("_copy_salt"))
    return probe.join(side, cond, "inner").drop("_prefix", "_probe_salt", "_copy_salt")
