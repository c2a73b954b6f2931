"""The typed daily weather table: validation, geohash, matching and cell aggregates.

The table has fixed columns and no row id, so every row is a reading and equal rows are
indistinguishable; nothing here deduplicates except ``typed_weather_dedup``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich import session
from geoenrich.functions.geohash import coordinates_valid, geohash, geohash_sql
from geoenrich.operators.match import fanout, longest_prefix
from geoenrich.plans.common import hotel_feed, hotel_index, prepare
from geoenrich.sources import sinks, topics

TYPED_COLUMNS = ["lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "wthr_date", "year", "month", "day"]

MISSING_COORDINATE = "missing_coordinate"
OUT_OF_RANGE = "out_of_range"


# What the typed-table queries return, stated in SQL (DuckDB, tables as views under their names).
_TYPED_VALID = "lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng) AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"

TYPED_REJECTED_ROWS_SQL = f"""
SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day,
       CASE WHEN lat IS NULL OR lng IS NULL THEN 'missing_coordinate' ELSE 'out_of_range' END AS reason
FROM weather_daily
WHERE NOT coalesce({_TYPED_VALID}, false)
"""

TYPED_ROWS_WITH_GEOHASH_SQL = f"""
SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day, {geohash_sql("lat", "lng")} AS geohash
FROM weather_daily
WHERE {_TYPED_VALID}
"""

TYPED_CELL_DAY_TEMPERATURES_SQL = f"""
SELECT geohash, wthr_date, count(*) AS readings, avg(avg_tmpr_f) AS avg_tmpr_f, avg(avg_tmpr_c) AS avg_tmpr_c,
       min(avg_tmpr_c) AS min_tmpr_c, max(avg_tmpr_c) AS max_tmpr_c
FROM ({TYPED_ROWS_WITH_GEOHASH_SQL}) AS g
GROUP BY geohash, wthr_date
"""

TYPED_ROW_COPIES_SQL = """
SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day, count(*) AS copies
FROM weather_daily
GROUP BY ALL
"""


def typed_reason():
    """Why a typed row cannot be geohashed; null when it can."""
    lat, lng = F.col("lat"), F.col("lng")
    return F.when(lat.isNull() | lng.isNull(), F.lit(MISSING_COORDINATE)).when(
        ~coordinates_valid(lat, lng), F.lit(OUT_OF_RANGE)
    )


def typed_rejected(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", typed_reason()).where(F.col("reason").isNotNull())


def typed_readings(rows: DataFrame) -> DataFrame:
    """Valid typed rows with the 5-character geohash of their coordinates."""
    return rows.where(coordinates_valid(F.col("lat"), F.col("lng"))).withColumn(
        "geohash", geohash(F.col("lat"), F.col("lng"), 5)
    )


def typed_weather_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invalid typed rows with their reason, written to a quarantine table and read back."""
    prepare(spark)
    bad = typed_rejected(topics.read_weather_daily(spark, sf_dir))
    return sinks.pin(spark, bad, f"{session.run_dir(spark, 'typed_quarantine')}/rejected")


def typed_weather_geohash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every valid typed row with its geohash."""
    prepare(spark)
    return typed_readings(topics.read_weather_daily(spark, sf_dir))


def typed_forecast_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The hotel matching over the typed table: one row per reading and matched hotel.

    Invalid rows go to a quarantine table first.
    """
    prepare(spark)
    rows = topics.read_weather_daily(spark, sf_dir)
    sinks.write_table(typed_rejected(rows), f"{session.run_dir(spark, 'typed_forecast')}/quarantine")
    index = hotel_index(spark, hotel_feed(spark, sf_dir))
    readings = typed_readings(rows).select("lng", "lat", "wthr_date", "avg_tmpr_c", "geohash")
    return fanout(longest_prefix(readings, index), index, ("id",)).select(
        "lng", "lat", "wthr_date", "avg_tmpr_c", "geohash", "precision", F.col("id").alias("hotel_id")
    )


def typed_cell_daily_temperature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per geohash cell and date: readings and mean, minimum and maximum temperatures."""
    prepare(spark)
    readings = typed_readings(topics.read_weather_daily(spark, sf_dir))
    return readings.groupBy("geohash", "wthr_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("avg_tmpr_f").alias("avg_tmpr_f"),
        F.avg("avg_tmpr_c").alias("avg_tmpr_c"),
        F.min("avg_tmpr_c").alias("min_tmpr_c"),
        F.max("avg_tmpr_c").alias("max_tmpr_c"),
    )


def typed_weather_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct typed rows with how often each occurs (nulls and NaNs group together)."""
    prepare(spark)
    rows = topics.read_weather_daily(spark, sf_dir)
    return rows.groupBy(*TYPED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
