"""Reports over the matching: precision mix, hot cells and stations, partition skew,
per-hotel and per-country summaries, and profiles of the lookup index.

Message-level reports work from ``longest_prefix`` alone: a message's forecast rows are
its ``bucket_size``, so they are counted without materialising the fan-out.  Reports
that need the hotel of each row (per hotel, per country) sum the readings of each lookup
key before they join its hotels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich.operators import hotels as H
from geoenrich.operators import weather as W
from geoenrich.operators.index import prefix_buckets, prefix_expand
from geoenrich.operators.match import longest_prefix
from geoenrich.plans.common import decoded_messages, hotel_feed, hotel_index, weather_feed, weather_messages

PRECISIONS = (5, 4, 3)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of a one-row aggregate (such as a grand total) attached."""
    return df.join(F.broadcast(one_row), how="cross")


def matched_messages(spark: SparkSession, sf_dir: str, columns: list[str]):
    index = hotel_index(spark, hotel_feed(spark, sf_dir))
    msgs = weather_messages(weather_feed(spark, sf_dir), columns)
    return longest_prefix(msgs, index), index


def precision_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages and forecast rows at each precision, and the unmatched messages."""
    matched, _ = matched_messages(spark, sf_dir, ["geohash"])
    counts = matched.groupBy("precision").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("bucket_size").alias("forecast_rows")
    )
    levels = spark.createDataFrame([(p,) for p in PRECISIONS] + [(None,)], "precision int")
    return levels.join(counts, levels["precision"].eqNullSafe(counts["precision"]), "left").select(
        levels["precision"],
        F.coalesce(counts["messages"], F.lit(0)).cast("long").alias("messages"),
        F.coalesce(counts["forecast_rows"], F.lit(0)).cast("long").alias("forecast_rows"),
    )


def hot_cell_readings(spark: SparkSession, sf_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` geohash cells by valid messages, with the forecast rows they cause."""
    matched, _ = matched_messages(spark, sf_dir, ["geohash"])
    cells = matched.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("messages"),
        F.first("precision").alias("precision"),
        F.sum("bucket_size").alias("forecast_rows"),
    )
    # A top-k report: the global ordering runs as a take-ordered over per-task tops.
    ranked = cells.orderBy(F.desc("messages"), F.asc("geohash")).limit(top)
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("geohash")))).select(
        F.col("rank").cast("int"), "geohash", "messages", "precision", "forecast_rows"
    )


def station_fanout_top(spark: SparkSession, sf_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` record keys by forecast rows caused, with their share of all rows."""
    matched, _ = matched_messages(spark, sf_dir, ["msg_key", "geohash"])
    per_key = matched.groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("bucket_size").alias("forecast_rows")
    )
    total = per_key.agg(F.sum("forecast_rows").alias("total"))
    order = [F.desc("forecast_rows"), F.desc("messages"), F.asc_nulls_first("msg_key")]
    ranked = with_scalars(per_key.orderBy(*order).limit(top), total)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "msg_key",
        "messages",
        "forecast_rows",
        F.when(F.col("total") > 0, F.col("forecast_rows") / F.col("total")).otherwise(F.lit(0.0)).alias("share"),
    )


def partition_skew_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per topic partition: rows, distinct messages, valid messages and forecast rows."""
    feed = weather_feed(spark, sf_dir)
    raw = feed.groupBy("kpartition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("koffset").alias("messages"),
        F.min("koffset").alias("min_offset"),
        F.max("koffset").alias("max_offset"),
    )
    index = hotel_index(spark, hotel_feed(spark, sf_dir))
    matched = longest_prefix(weather_messages(feed, ["geohash"]), index)
    valid = matched.groupBy("kpartition").agg(
        F.count(F.lit(1)).alias("valid"), F.sum("bucket_size").alias("forecast_rows")
    )
    return raw.join(valid, "kpartition", "left").select(
        "kpartition",
        "rows",
        "messages",
        F.coalesce("valid", F.lit(0)).cast("long").alias("valid"),
        F.coalesce("forecast_rows", F.lit(0)).cast("long").alias("forecast_rows"),
        "min_offset",
        "max_offset",
    )


def hotels_with_readings(
    spark: SparkSession, sf_dir: str, hotel_columns: list[str], by: list[str], temperatures: list[str]
) -> DataFrame:
    """Hotels with the readings matched to them, summed per lookup key and ``by``.

    All hotels under a key get the same readings, so these are counted and their
    temperatures added up before the hotels are joined.
    """
    index = hotel_index(spark, hotel_feed(spark, sf_dir))
    msgs = decoded_messages(weather_feed(spark, sf_dir), [*by, *temperatures])
    matched = longest_prefix(msgs, index).where(F.col("precision").isNotNull())
    sums = [agg(t).alias(f"{t}_{name}") for t in temperatures for name, agg in (("sum", F.sum), ("n", F.count))]
    per_key = matched.groupBy(F.col("matched_prefix").alias("prefix"), "precision", *by).agg(
        F.count(F.lit(1)).alias("readings"), *sums
    )
    hotels = index.entries.select("prefix", *hotel_columns)
    return per_key.join(F.broadcast(hotels) if index.entries_dim.broadcastable else hotels, "prefix")


def mean_of(temperature: str) -> Column:
    """Mean of a temperature over summed readings, null if none has it."""
    return F.try_divide(F.sum(f"{temperature}_sum"), F.sum(f"{temperature}_n")).alias(temperature)


def hotel_daily_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hotel id and reading date: matched readings, best precision, mean temperatures."""
    rows = hotels_with_readings(spark, sf_dir, ["id"], ["wthr_date"], ["avg_tmpr_f", "avg_tmpr_c"])
    return rows.groupBy(F.col("id").alias("hotel_id"), "wthr_date").agg(
        F.sum("readings").alias("readings"),
        F.max("precision").alias("best_precision"),
        mean_of("avg_tmpr_f"),
        mean_of("avg_tmpr_c"),
    )


def hotel_match_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per distinct hotel record, matched messages at each precision (zeros kept).

    A hotel's matches at precision p are the messages whose chosen key is the hotel's
    p-key, so they are counted per key first and then summed per hotel: the fan-out is
    never materialised.
    """
    matched, index = matched_messages(spark, sf_dir, ["geohash"])
    per_key = matched.where(F.col("precision").isNotNull()).groupBy("matched_prefix", "precision").agg(
        F.count(F.lit(1)).alias("n")
    )
    entries = index.entries.select("hotel_key", "id", "geohash", "prefix")
    hits = entries.join(per_key, entries["prefix"] == per_key["matched_prefix"], "left")
    at = {p: F.sum(F.when(F.col("precision") == p, F.col("n")).otherwise(F.lit(0))).cast("long") for p in PRECISIONS}
    out = hits.groupBy("hotel_key").agg(
        F.first("id").alias("id"), F.first("geohash").alias("geohash"), *[at[p].alias(f"at_{p}") for p in PRECISIONS]
    )
    return out.select("id", "geohash", "at_5", "at_4", "at_3", (F.col("at_5") + F.col("at_4") + F.col("at_3")).alias("total"))


def country_monthly_temperature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hotel country and decoded reading year and month: match rows, hotels reached
    and mean Celsius temperature."""
    rows = hotels_with_readings(spark, sf_dir, ["id", "country"], ["year", "month"], ["avg_tmpr_c"])
    return rows.groupBy("country", "year", "month").agg(
        F.sum("readings").alias("match_rows"),
        F.count_distinct("id").alias("hotels"),
        mean_of("avg_tmpr_c"),
    )


def hotel_coverage_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hotel country and city: distinct hotels and how many received a forecast."""
    matched, index = matched_messages(spark, sf_dir, ["geohash"])
    used = matched.where(F.col("precision").isNotNull()).select(F.col("matched_prefix").alias("prefix")).distinct()
    hit = index.entries.join(used, "prefix", "left_semi").select("hotel_key").distinct().withColumn("hit", F.lit(1))
    hotels = index.hotels.select("hotel_key", "country", "city").join(hit, "hotel_key", "left")
    return hotels.groupBy("country", "city").agg(
        F.count(F.lit(1)).alias("hotels"), F.count("hit").alias("matched")
    ).withColumn("share", F.col("matched") / F.col("hotels"))


def bucket_size_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per key length: buckets, hotels they hold, largest and mean bucket, top prefix."""
    buckets = prefix_buckets(prefix_expand(H.distinct_hotels(hotel_feed(spark, sf_dir))))
    return buckets.groupBy("prefix_len").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.sum("hotel_count").alias("hotels"),
        F.max("hotel_count").alias("max_hotels"),
        (F.sum("hotel_count") / F.count(F.lit(1))).alias("avg_hotels"),
        # Largest count first, then the smallest prefix (strings order by code point).
        F.min_by("prefix", F.struct(-F.col("hotel_count"), F.col("prefix"))).alias("top_prefix"),
    )


def fanout_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matched messages and forecast rows by precision and log2 bin of their bucket size."""
    matched, _ = matched_messages(spark, sf_dir, ["geohash"])
    binned = matched.where(F.col("precision").isNotNull()).withColumn(
        "bin", (F.length(F.bin("bucket_size")) - 1).cast("int")
    )
    return binned.groupBy("precision", "bin").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("bucket_size").alias("forecast_rows")
    ).select("precision", "bin", F.expr("shiftleft(1L, bin)").alias("lo"), "messages", "forecast_rows")


def reject_reason_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected weather and hotel rows by source and reason, with each reason's share of
    the source's distinct messages."""

    def counts(feed: DataFrame, rejected: DataFrame, source: str) -> DataFrame:
        total = feed.select("kpartition", "koffset").distinct().agg(F.count(F.lit(1)).alias("total"))
        per = rejected.groupBy("reason").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("kpartition", "koffset").alias("messages")
        )
        return with_scalars(per, total).select(
            F.lit(source).alias("source"), "reason", "rows", "messages", (F.col("messages") / F.col("total")).alias("share")
        )

    wf, hf = weather_feed(spark, sf_dir), hotel_feed(spark, sf_dir)
    return counts(wf, W.rejected(wf), "weather").unionByName(counts(hf, H.rejected(hf), "hotel"))


def daily_station_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per decoded reading date: valid messages, distinct stations and distinct cells."""
    msgs = decoded_messages(weather_feed(spark, sf_dir), ["wthr_date"])
    return msgs.groupBy("wthr_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("msg_key").alias("stations"),
        F.count_distinct("geohash").alias("cells"),
    )
