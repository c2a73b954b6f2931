"""Record-level queries: decoding, validation, geohash tagging and the hotel index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich import session
from geoenrich.functions import json as J
from geoenrich.operators import hotels as H
from geoenrich.operators import weather as W
from geoenrich.operators.index import prefix_buckets, prefix_expand
from geoenrich.plans.common import hotel_feed, weather_feed
from geoenrich.sources import sinks


def weather_json_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every weather row with its payload decoded strictly into typed reading fields."""
    return W.decode_weather(weather_feed(spark, sf_dir)).select(
        "kpartition", "koffset", "msg_key", "decoded", *W.WEATHER_FIELDS
    )


def weather_reject_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invalid weather rows with the reason (unparsable, missing_coordinate,
    out_of_range), written to a quarantine table and read back."""
    return sinks.pin(spark, W.rejected(weather_feed(spark, sf_dir)), session.run_dir(spark, "weather_quarantine"))


def weather_geohash_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every valid weather row tagged with the 5-character geohash of its coordinates."""
    return W.readings(weather_feed(spark, sf_dir)).select("kpartition", "koffset", "msg_key", "lat", "lng", "geohash")


def hotel_json_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every hotel row with its raw capitalised fields as text."""
    raw = [f"raw_{n.lower()}" for n in H.HOTEL_FIELDS] + ["raw_geohash"]
    return H.decode_hotels(hotel_feed(spark, sf_dir)).select("kpartition", "koffset", "decoded", *raw)


def hotel_reject_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hotel rows that cannot be indexed (unparsable, no_geohash, short_geohash), written to
    a quarantine table and read back."""
    return sinks.pin(spark, H.rejected(hotel_feed(spark, sf_dir)), session.run_dir(spark, "hotel_quarantine"))


def hotel_field_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid hotel rows with the capitalised fields renamed to lower case."""
    return H.normalise(hotel_feed(spark, sf_dir)).select("kpartition", "koffset", *H.HOTEL_COLUMNS, "extra_fields")


def hotel_record_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct normalised hotel records with how many valid rows carry each."""
    return H.distinct_hotels(hotel_feed(spark, sf_dir)).select(*H.HOTEL_COLUMNS, "copies")


def hotel_prefix_expand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The index keys: each distinct hotel under its geohash and its 4- and 3-prefixes."""
    return prefix_expand(H.distinct_hotels(hotel_feed(spark, sf_dir))).select("id", "geohash", "prefix", "prefix_len")


def hotel_prefix_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lookup buckets: distinct hotels and distinct ids under each prefix."""
    return prefix_buckets(prefix_expand(H.distinct_hotels(hotel_feed(spark, sf_dir)))).select(
        "prefix", "prefix_len", "hotel_count", "id_count"
    )


def payload_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top-level field names seen in decoded weather and hotel payloads, with how many
    distinct messages carry each and how many JSON value types it takes."""
    return field_profile(weather_feed(spark, sf_dir), "weather").unionByName(field_profile(hotel_feed(spark, sf_dir), "hotel"))


def field_profile(feed: DataFrame, source: str) -> DataFrame:
    # Redelivered rows are identical: collapse them on the raw columns, then decode once.
    msgs = J.with_decoded(feed.select("kpartition", "koffset", "payload").distinct()).where(F.col("doc").isNotNull())
    fields = msgs.select(F.explode(F.map_entries("doc")).alias("e")).select(
        F.col("e.key").alias("field"), J.json_type(F.col("e.value")).alias("json_type")
    )
    per_field = fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("json_type").cast("int").alias("json_types")
    )
    total = msgs.agg(F.count(F.lit(1)).alias("total")).withColumn("source", F.lit(source))
    return (
        per_field.withColumn("source", F.lit(source))
        .join(F.broadcast(total), "source")
        .select("source", "field", "messages", (F.col("messages") / F.col("total")).alias("share"), "json_types")
    )
