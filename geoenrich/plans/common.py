"""Shared building blocks of the registered queries: inputs, the hotel index, messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich import session
from geoenrich.functions.geohash import geohash
from geoenrich.operators import hotels as H
from geoenrich.operators import weather as W
from geoenrich.operators.index import DEFAULT_PRECISIONS, HotelIndex
from geoenrich.operators.match import longest_prefix, with_blocks
from geoenrich.sources import sinks, topics


# Decoding a message costs far more than reading it, so a task gets less of a topic table than
# Spark's 128 MB.
TOPIC_SPLIT_BYTES = 16 * 1024 * 1024


def prepare(spark: SparkSession) -> None:
    session.configure(spark)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(TOPIC_SPLIT_BYTES))
    session.checkpoint_root(spark)


def weather_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    prepare(spark)
    return topics.read_weather_feed(spark, sf_dir)


def hotel_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    prepare(spark)
    return topics.read_hotel_feed(spark, sf_dir)


def distinct_hotels(hotel_rows: DataFrame) -> DataFrame:
    return H.distinct_hotels(hotel_rows)


def hotel_index(spark: SparkSession, hotel_rows: DataFrame, precisions=DEFAULT_PRECISIONS, hotels: DataFrame | None = None) -> HotelIndex:
    """The pinned lookup index over the distinct hotels of ``hotel_rows``."""
    prepare(spark)
    return HotelIndex(hotels if hotels is not None else H.distinct_hotels(hotel_rows), precisions)


def weather_messages(feed: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct valid weather messages carrying ``columns``."""
    return W.messages(feed, columns)


def decoded_messages(feed: DataFrame, extra: list[str]) -> DataFrame:
    """Distinct valid weather messages with decoded reading fields ``extra``."""
    return W.distinct_messages(W.readings(feed), ["msg_key", "geohash", *extra])


ENVELOPE_COLUMNS = ["kts", "msg_key", "geohash", "weather_json", "weather_fields", "wthr_date"]


def with_envelope(readings: DataFrame) -> DataFrame:
    """Valid readings plus the JSON of the reading (geohash replaced) and its field count."""
    return readings.withColumns(
        {
            "weather_json": W.weather_json(F.col("doc"), F.col("geohash")),
            "weather_fields": (F.size(F.map_filter("doc", lambda k, v: k != F.lit("geohash"))) + 1).cast("int"),
        }
    )


def envelope_rows(feed: DataFrame) -> DataFrame:
    """Valid rows, redelivered ones included, with the JSON of their reading (geohash replaced)."""
    return with_envelope(W.readings(feed)).select(*W.MESSAGE_KEY, *ENVELOPE_COLUMNS)


def envelope_messages(feed: DataFrame) -> DataFrame:
    """Distinct valid messages with the JSON of their reading (geohash replaced)."""
    return envelope_rows(feed).distinct()


QUARANTINE_COLUMNS = ["kpartition", "koffset", "msg_key", "payload", "reason"]


def judged_messages(rows: DataFrame) -> DataFrame:
    """Messages with the JSON of their reading, or with their payload and the reason for rejecting them."""
    valid = F.col("reason").isNull()
    checked = W.with_reason(rows).withColumn("geohash", F.when(valid, geohash(F.col("lat"), F.col("lng"), 5)))
    either = {"weather_json": F.when(valid, F.col("weather_json")), "payload": F.when(~valid, F.col("payload"))}
    return with_envelope(checked).withColumns(either).select(*dict.fromkeys([*QUARANTINE_COLUMNS, *ENVELOPE_COLUMNS]))


# The messages under one prefix are dealt out to so many tasks, as some prefixes hold a tenth of them.
TASKS_PER_PREFIX = 8


def pin_located(messages: DataFrame, index: HotelIndex, cluster_by: str | Column | None = None) -> DataFrame:
    """Messages with their longest prefix in ``index``, written once and sorted by it.

    Messages under one prefix match the same hotels.  Fanned out one after the other, they repeat
    the hotels' text in the same order, so written forecasts take next to nothing a row.  The fan-out
    can be repeated from this copy, which grows with the messages only.  Messages that match no hotel
    are left out, unless they have a ``reason`` for being rejected.

    Messages are brought together by prefix, and redelivered rows dropped in the same shuffle.  With
    ``cluster_by``, distinct messages that are equal in it come together first: for tables partitioned by it.
    """
    spark = messages.sparkSession
    session.store_repeated_text(spark)
    located = longest_prefix(messages, index)
    needed = F.col("precision").isNotNull()
    located = located.where(needed | F.col("reason").isNotNull() if "reason" in located.columns else needed)
    if cluster_by is None:
        shared = located.withColumn("_task", F.pmod(F.xxhash64(*W.MESSAGE_KEY), F.lit(TASKS_PER_PREFIX)))
        dealt = shared.repartition("matched_prefix", "_task").distinct().drop("_task")
        located = with_blocks(dealt).sortWithinPartitions("matched_prefix", "hotel_block", *W.MESSAGE_KEY)
    else:
        clustered = located.withColumn("_cluster", F.col(cluster_by) if isinstance(cluster_by, str) else cluster_by)
        dealt = with_blocks(clustered.hint("rebalance", "_cluster"))
        located = dealt.sortWithinPartitions("_cluster", "matched_prefix", "hotel_block").drop("_cluster")
    return sinks.pin(spark, located, f"{session.run_dir(spark, 'located_messages')}/messages")


def forecast_value(weather_json, hotel_json, precision):
    """The forecast record ``{"weather": ..., "hotel": ..., "precision": p}`` as JSON text.

    Both objects are serialised once (per message and per hotel) and only spliced here,
    so the fan-out does not serialise a reading again for every hotel it matches.
    """
    return F.concat(
        F.lit('{"weather":'), weather_json, F.lit(',"hotel":'), hotel_json, F.lit(',"precision":'), precision.cast("string"), F.lit("}")
    )
