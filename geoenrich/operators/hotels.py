"""Hotel messages: decode, validate, normalise field names and collapse equal records.

The hotel topic is the dimension of the enrichment.  Its size does not grow with the
weather data, but nothing here assumes it is small: every step is a DataFrame operation
and the only shuffle is the grouping of equal records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions import json as J

# The capitalised hotel fields that are renamed to lower case, in record order.
HOTEL_FIELDS = ["Id", "Name", "Country", "City", "Address", "Latitude", "Longitude"]
NORMALISED_FIELDS = [f.lower() for f in HOTEL_FIELDS]
HOTEL_COLUMNS = NORMALISED_FIELDS + ["geohash"]

UNPARSABLE = "unparsable"
NO_GEOHASH = "no_geohash"
SHORT_GEOHASH = "short_geohash"


def decode_hotels(feed: DataFrame) -> DataFrame:
    """Add ``doc``, ``decoded`` and the raw capitalised fields as text."""
    d = F.col("doc")
    raw = {f"raw_{name.lower()}": J.as_text(J.field(d, name)) for name in HOTEL_FIELDS}
    raw["raw_geohash"] = J.as_text(J.field(d, "geohash"))
    return J.with_decoded(feed).withColumn("decoded", d.isNotNull()).withColumns(raw)


def with_reason(feed: DataFrame) -> DataFrame:
    decoded = decode_hotels(feed)
    g = J.field(F.col("doc"), "geohash")
    is_string = F.schema_of_variant(g) == "STRING"
    text = F.try_variant_get(g, "$", "string")
    reason = (
        F.when(~F.col("decoded"), F.lit(UNPARSABLE))
        .when(g.isNull() | ~is_string, F.lit(NO_GEOHASH))
        .when(F.char_length(text) < 4, F.lit(SHORT_GEOHASH))
    )
    return decoded.withColumn("reason", reason)


def rejected(feed: DataFrame) -> DataFrame:
    """Hotel rows that cannot be indexed, repeated rows kept, with a reason."""
    return with_reason(feed).where(F.col("reason").isNotNull()).select("kpartition", "koffset", "payload", "reason")


def normalise(feed: DataFrame) -> DataFrame:
    """Valid hotel rows with the seven capitalised names renamed to lower case.

    ``hotel`` is the renamed record (``map<string, variant>``): each lower-case field
    takes the capitalised field's value, null when that is absent, overwriting a
    lower-case field the payload already had.  Other fields are kept unchanged.
    """
    valid = with_reason(feed).where(F.col("reason").isNull())
    doc = F.col("doc")
    replaced = F.array(*[F.lit(n) for n in HOTEL_FIELDS + NORMALISED_FIELDS])
    others = F.map_filter(doc, lambda k, v: ~F.array_contains(replaced, k))
    renamed = F.map_from_arrays(
        F.array(*[F.lit(n) for n in NORMALISED_FIELDS]),
        F.array(*[J.field(doc, n) for n in HOTEL_FIELDS]),
    )
    hotel = F.map_concat(renamed, others)
    typed = {n: F.col(f"raw_{n}") for n in NORMALISED_FIELDS}
    typed["geohash"] = F.try_variant_get(J.field(doc, "geohash"), "$", "string")
    return (
        valid.withColumn("hotel", hotel)
        .withColumns(typed)
        .withColumn("extra_fields", (F.size("hotel") - F.lit(len(HOTEL_COLUMNS))).cast("int"))
    )


def distinct_hotels(feed: DataFrame) -> DataFrame:
    """One row per distinct normalised hotel record, with the number of copies.

    Records are equal when they hold the same names with equal values (order, white space
    and number spelling aside).  ``hotel_key`` identifies a distinct record and
    ``hotel_json`` is its JSON text.  There is no upsert by id.
    """
    norm = normalise(feed).withColumn("hotel_json", J.canonical_json(F.col("hotel")))
    return (
        norm.groupBy("hotel_json")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("kts").alias("first_kts"),
            F.first(F.size("hotel")).cast("int").alias("hotel_fields"),
            *[F.first(c).alias(c) for c in HOTEL_COLUMNS],
        )
        .withColumn("hotel_key", F.sha2(F.col("hotel_json"), 256))
    )
