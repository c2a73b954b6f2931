"""Weather messages: decode, validate, tag with a geohash, and collapse redeliveries.

All steps are narrow (row-local) except ``distinct_messages``, which shuffles once on
``(kpartition, koffset)`` after the payload has been reduced to the columns a query needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions import json as J
from geoenrich.functions.geohash import coordinates_valid, geohash

MESSAGE_KEY = ["kpartition", "koffset"]

WEATHER_FIELDS = ["lat", "lng", "avg_tmpr_f", "avg_tmpr_c", "wthr_date", "year", "month", "day"]

UNPARSABLE = "unparsable"
MISSING_COORDINATE = "missing_coordinate"
OUT_OF_RANGE = "out_of_range"


def decode_weather(feed: DataFrame) -> DataFrame:
    """Add ``doc`` (the decoded object), ``decoded`` and the typed reading fields."""
    d = F.col("doc")
    return J.with_decoded(feed).withColumns(
        {
            "decoded": d.isNotNull(),
            "has_lat": J.has_field(d, "lat"),
            "has_lng": J.has_field(d, "lng"),
            "lat": J.as_coordinate(d, "lat"),
            "lng": J.as_coordinate(d, "lng"),
            "avg_tmpr_f": J.as_number(d, "avg_tmpr_f"),
            "avg_tmpr_c": J.as_number(d, "avg_tmpr_c"),
            "wthr_date": J.as_string(d, "wthr_date"),
            "year": J.as_integer(d, "year"),
            "month": J.as_integer(d, "month"),
            "day": J.as_integer(d, "day"),
        }
    )


def reject_reason(decoded: DataFrame) -> Column:
    """Why a decoded weather row cannot be used; null for a valid row."""
    return (
        F.when(~F.col("decoded"), F.lit(UNPARSABLE))
        .when(~(F.col("has_lat") & F.col("has_lng")), F.lit(MISSING_COORDINATE))
        .when(~coordinates_valid(F.col("lat"), F.col("lng")), F.lit(OUT_OF_RANGE))
    )


def with_reason(feed: DataFrame) -> DataFrame:
    decoded = decode_weather(feed)
    return decoded.withColumn("reason", reject_reason(decoded))


def rejected(feed: DataFrame) -> DataFrame:
    """Invalid weather rows, repeated rows kept, with the stored payload and a reason."""
    return with_reason(feed).where(F.col("reason").isNotNull()).select(
        "kpartition", "koffset", "msg_key", "payload", "reason"
    )


def readings(feed: DataFrame) -> DataFrame:
    """Valid weather rows tagged with the 5-character geohash of their coordinates."""
    return readings_of(with_reason(feed))


def readings_of(reasoned: DataFrame) -> DataFrame:
    """The valid rows of an already decoded and checked table (``with_reason``), tagged
    with their geohash."""
    return reasoned.where(F.col("reason").isNull()).withColumn("geohash", geohash(F.col("lat"), F.col("lng"), 5))


def weather_json(doc: Column, cell: Column) -> Column:
    """JSON text of the decoded reading with ``geohash`` set to ``cell``."""
    without = F.map_filter(doc, lambda k, v: k != F.lit("geohash"))
    return F.to_json(F.map_concat(without, F.create_map(F.lit("geohash"), J.variant_string(cell))))


def distinct_messages(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per topic message ``(kpartition, koffset)``.

    Rows sharing partition and offset are redeliveries of one message and identical, so
    any one represents them, and so are all columns derived from them: a distinct over
    the carried columns equals a deduplication by key, and runs as a hash aggregate with
    a map-side combine instead of a sort.  Only ``columns`` travel through the shuffle.
    """
    return rows.select(*dict.fromkeys(MESSAGE_KEY + columns)).distinct()


def messages(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct valid weather messages with their geohash and the requested fields."""
    cols = columns if columns is not None else ["msg_key", "geohash"]
    return distinct_messages(readings(feed), cols)
