"""Topic hygiene: redeliveries, producer resends and late timestamps in the weather topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich.plans.common import weather_feed


# What the topic-hygiene queries return, stated in SQL (DuckDB, tables as views under their names).
MESSAGE_DELIVERIES_SQL = """
SELECT kpartition, koffset, kts, msg_key, payload, count(*) AS deliveries
FROM weather_feed
GROUP BY ALL
"""

RESENT_MESSAGES_SQL = """
WITH m AS (
    SELECT DISTINCT kpartition, koffset, msg_key, payload FROM weather_feed
    WHERE payload IS NOT NULL AND payload <> ''
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY msg_key, payload ORDER BY kpartition, koffset) AS rn,
           count(*) OVER (PARTITION BY msg_key, payload) AS copies,
           max(koffset) OVER (PARTITION BY msg_key, payload) AS last_offset
    FROM m
)
SELECT msg_key, payload, copies, kpartition AS first_partition, koffset AS first_offset, last_offset
FROM ranked WHERE rn = 1 AND copies >= 2
"""

LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT kpartition, koffset, kts FROM weather_feed),
w AS (
    SELECT kpartition, koffset, kts,
           max(kts) OVER (PARTITION BY kpartition ORDER BY koffset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM m
)
SELECT kpartition, count(*) AS messages, count(*) FILTER (WHERE prev > kts) AS late,
       coalesce(max(CASE WHEN prev > kts THEN (epoch_us(prev) - epoch_us(kts)) / 1e6 END), 0.0) AS max_lateness_s
FROM w GROUP BY kpartition
"""


def weather_message_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per topic message ``(kpartition, koffset)`` with its delivery count.

    Redelivered rows are identical, so grouping on all five columns equals grouping on
    the message key, and the count is combined map-side before the shuffle.
    """
    feed = weather_feed(spark, sf_dir)
    return feed.groupBy("kpartition", "koffset", "kts", "msg_key", "payload").agg(
        F.count(F.lit(1)).alias("deliveries")
    )


def weather_resend_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of distinct messages with the same key and payload text (at least two).

    The payload itself is the grouping key; an equality of long texts is done by the
    shuffle's hash and compare, with no per-row Python.
    """
    msgs = weather_feed(spark, sf_dir).select("kpartition", "koffset", "msg_key", "payload").distinct()
    msgs = msgs.where(F.col("payload").isNotNull() & (F.col("payload") != ""))
    groups = msgs.groupBy("msg_key", "payload").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("kpartition", "koffset")).alias("first"),
        F.max("koffset").alias("last_offset"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "msg_key",
        "payload",
        "copies",
        F.col("first.kpartition").alias("first_partition"),
        F.col("first.koffset").alias("first_offset"),
        "last_offset",
    )


# Offsets per block of the two-level running maximum in ``late_message_report``.
OFFSET_BLOCK = 1 << 16


def late_message_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per partition: messages, late messages (some earlier offset carries a later
    timestamp) and the largest lateness in seconds.

    The running maximum of ``kts`` over earlier offsets is computed in two levels so no
    task has to sort a whole topic partition: offsets are cut into blocks, the maximum of
    all earlier blocks comes from a small window over per-block maxima, and only the
    running maximum inside a block is a window over messages.
    """
    msgs = weather_feed(spark, sf_dir).select("kpartition", "koffset", "kts").distinct()
    msgs = msgs.withColumn("block", F.floor(F.col("koffset") / F.lit(OFFSET_BLOCK)))
    blocks = msgs.groupBy("kpartition", "block").agg(F.max("kts").alias("block_max"))
    earlier_blocks = Window.partitionBy("kpartition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("kpartition", "block", F.max("block_max").over(earlier_blocks).alias("before_block"))
    in_block = Window.partitionBy("kpartition", "block").orderBy("koffset").rowsBetween(Window.unboundedPreceding, -1)
    lagged = msgs.withColumn("in_block", F.max("kts").over(in_block)).join(blocks, ["kpartition", "block"])
    prev_max = F.greatest(F.col("before_block"), F.col("in_block"))
    lateness = F.unix_micros(prev_max) - F.unix_micros(F.col("kts"))
    flagged = lagged.withColumn("lateness_s", F.when(lateness > 0, lateness / F.lit(1e6)))
    return flagged.groupBy("kpartition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("lateness_s").alias("late"),
        F.coalesce(F.max("lateness_s"), F.lit(0.0)).alias("max_lateness_s"),
    )
