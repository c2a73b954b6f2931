"""Matching queries: longest-prefix fallback, fan-out, forecast records and variants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions.geohash import coordinates_valid, geohash
from geoenrich.operators import hotels as H
from geoenrich.operators.index import HotelIndex
from geoenrich.operators.match import fanout, longest_prefix
from geoenrich.plans.common import (
    envelope_rows,
    forecast_value,
    hotel_feed,
    hotel_index,
    pin_located,
    prepare,
    weather_feed,
    weather_messages,
)

# Hotels whose messages arrive from this instant on are missed by a snapshot taken at
# the stream's start.
SNAPSHOT_CUTOFF = dt.datetime(2017, 10, 1, tzinfo=dt.timezone.utc)


def longest_prefix_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per distinct valid message: the longest matching precision (5, 4 or 3) and the
    number of hotels in that bucket."""
    index = hotel_index(spark, hotel_feed(spark, sf_dir))
    msgs = weather_messages(weather_feed(spark, sf_dir), ["msg_key", "geohash"])
    return longest_prefix(msgs, index).select("kpartition", "koffset", "msg_key", "geohash", "precision", "bucket_size")


def match_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per matched message and hotel in its chosen bucket."""
    index = hotel_index(spark, hotel_feed(spark, sf_dir))
    msgs = weather_messages(weather_feed(spark, sf_dir), ["msg_key", "geohash"])
    return fanout(longest_prefix(msgs, index), index, ("id",)).select(
        "kpartition", "koffset", "msg_key", "geohash", "precision", F.col("id").alias("hotel_id")
    )


def forecasts(weather_rows: DataFrame, index: HotelIndex) -> DataFrame:
    """Forecast records of matched messages against ``index``: the message key, the
    match, and the forecast JSON, with the field counts of both nested objects."""
    return forecasts_of(pin_located(envelope_rows(weather_rows), index), index)


def forecasts_of(located: DataFrame, index: HotelIndex) -> DataFrame:
    """Forecast records of messages whose prefix is known (``pin_located``)."""
    matched = fanout(located, index, ("id", "hotel_json", "hotel_fields"))

    return matched.select(
        "kpartition",
        "koffset",
        "kts",
        "msg_key",
        "geohash",
        F.col("id").alias("hotel_id"),
        "precision",
        forecast_value(F.col("weather_json"), F.col("hotel_json"), F.col("precision")).alias("forecast"),
        "weather_fields",
        "hotel_fields",
        "wthr_date",
    )


def forecast_envelope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each match nested as one forecast JSON record, keyed by the message key."""
    index = hotel_index(spark, hotel_feed(spark, sf_dir))
    return forecasts(weather_feed(spark, sf_dir), index).select(
        "kpartition", "koffset", "hotel_id", "msg_key", F.col("forecast").alias("value"), "weather_fields", "hotel_fields"
    )


def unmatched_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid messages whose geohash shares not even 3 characters with any hotel key."""
    index = hotel_index(spark, hotel_feed(spark, sf_dir))
    msgs = weather_messages(weather_feed(spark, sf_dir), ["msg_key", "geohash", "lat", "lng"])
    return (
        longest_prefix(msgs, index)
        .where(F.col("precision").isNull())
        .select("kpartition", "koffset", "msg_key", "geohash", "lat", "lng")
    )


def deep_prefix_fallback(spark: SparkSession, sf_dir: str, precisions=(5, 4, 3, 2, 1)) -> DataFrame:
    """Longest-prefix matching with a configurable precision list (default 5 down to 1)."""
    index = hotel_index(spark, hotel_feed(spark, sf_dir), precisions)
    msgs = weather_messages(weather_feed(spark, sf_dir), ["geohash"])
    return longest_prefix(msgs, index).select("kpartition", "koffset", "geohash", "precision", "bucket_size")


def parse_decimal(text):
    """Decimal text as double after trimming blanks, tabs and line breaks; null when
    it does not parse."""
    return F.btrim(text, F.lit(" \t\r\n")).try_cast("double")


def hotels_with_computed_geohash(hotels: DataFrame) -> DataFrame:
    """Distinct hotels plus ``computed``: the 5-character geohash of their own stored
    coordinates (blanks trimmed, parsed as numbers), null when they don't parse or lie
    out of range."""
    lat = parse_decimal(F.col("latitude"))
    lng = parse_decimal(F.col("longitude"))
    with_coords = hotels.withColumns({"hotel_lat": lat, "hotel_lng": lng})
    ok = coordinates_valid(F.col("hotel_lat"), F.col("hotel_lng"))
    return with_coords.withColumn("computed", F.when(ok, geohash(F.col("hotel_lat"), F.col("hotel_lng"), 5)))


def forecast_by_computed_hotel_geohash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matching against hotels filed under the geohash of their own coordinates."""
    prepare(spark)
    hotels = hotels_with_computed_geohash(H.distinct_hotels(hotel_feed(spark, sf_dir)))
    hotels = hotels.where(F.col("computed").isNotNull()).withColumn("geohash", F.col("computed"))
    index = hotel_index(spark, None, hotels=hotels)
    msgs = weather_messages(weather_feed(spark, sf_dir), ["geohash"])
    return fanout(longest_prefix(msgs, index), index, ("id",)).select(
        "kpartition", "koffset", "geohash", "precision", F.col("id").alias("hotel_id")
    )


def forecast_as_of_hotel_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matching where a message sees only hotels first announced at or before its own
    timestamp: a time-aware snapshot instead of one fixed at start-up."""
    index = hotel_index(spark, hotel_feed(spark, sf_dir))
    msgs = weather_messages(weather_feed(spark, sf_dir), ["kts", "geohash"])
    # Per key, the earliest time at which it holds at least one hotel.
    opened = index.entries.groupBy("prefix").agg(F.min("first_kts").alias("opened"))
    out = msgs
    for p in index.precisions:
        k = opened.select(F.col("prefix").alias(f"_key{p}"), F.col("opened").alias(f"_open{p}"))
        k = F.broadcast(k) if index.keys_dim.broadcastable else k
        cond = (F.substring("geohash", 1, p) == F.col(f"_key{p}")) & (F.col(f"_open{p}") <= F.col("kts"))
        out = out.join(k, cond, "left")
    precision = F.coalesce(*[F.when(F.col(f"_key{p}").isNotNull(), F.lit(p)) for p in index.precisions]).cast("int")
    matched = out.withColumn("precision", precision).where(F.col("precision").isNotNull())
    matched = matched.withColumn("matched_prefix", F.expr("substring(geohash, 1, precision)"))
    side = index.entries.select(F.col("prefix").alias("_prefix"), "first_kts", "id")
    side = F.broadcast(side) if index.entries_dim.broadcastable else side
    cond = (F.col("matched_prefix") == F.col("_prefix")) & (F.col("first_kts") <= F.col("kts"))
    return matched.join(side, cond, "inner").select(
        "kpartition", "koffset", "kts", "geohash", "precision", F.col("id").alias("hotel_id")
    )


def forecast_delta_after_restart(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = SNAPSHOT_CUTOFF) -> DataFrame:
    """Messages whose match differs between a snapshot taken before ``cutoff`` and one
    reloaded with all hotels."""
    rows = hotel_feed(spark, sf_dir)
    early = hotel_index(spark, rows.where(F.col("kts") < F.lit(cutoff)))
    full = hotel_index(spark, rows)
    msgs = weather_messages(weather_feed(spark, sf_dir), ["geohash"])
    before = longest_prefix(msgs, early).select(
        "kpartition", "koffset", "geohash", F.col("precision").alias("precision_before"), F.col("bucket_size").alias("bucket_before")
    )
    after = longest_prefix(before, full).withColumnsRenamed({"precision": "precision_after", "bucket_size": "bucket_after"})
    changed = ~F.col("precision_before").eqNullSafe(F.col("precision_after")) | (F.col("bucket_before") != F.col("bucket_after"))
    return after.where(changed).select(
        "kpartition", "koffset", "geohash", "precision_before", "bucket_before", "precision_after", "bucket_after"
    )
