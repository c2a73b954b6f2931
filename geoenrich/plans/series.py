"""Daily series per hotel without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich.plans.reports import hotel_daily_weather


def unbroken_days(known: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """``known(key, day, value)`` with a row for each day missing between two known ones, marked ``filled``.

    The values of missing days lie on the straight line between their neighbours.  Each known day
    brings forth the missing ones after it, so nothing has to be joined.
    """
    order = Window.partitionBy(key).orderBy(day)
    rows = known.withColumns({"next_day": F.lead(day).over(order), "next_value": F.lead(value).over(order)})
    gap = F.coalesce(F.date_diff("next_day", day), F.lit(1))
    rows = rows.withColumn("gap", gap).withColumn("after", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
    between = F.col(value) + (F.col("next_value") - F.col(value)) * F.col("after") / F.col("gap")
    filled = F.col("after") > 0
    return rows.select(key, F.date_add(day, F.col("after")).alias(day), F.when(filled, between).otherwise(F.col(value)).alias(value), filled.alias("filled"))


def hotel_weather_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean temperature at every matched hotel for each day from its first to its last reading."""
    daily = hotel_daily_weather(spark, sf_dir).where(F.col("hotel_id").isNotNull() & F.col("avg_tmpr_c").isNotNull())
    written = F.when(F.col("wthr_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("wthr_date"))
    days = daily.select("hotel_id", written.try_cast("date").alias("day"), "avg_tmpr_c").where(F.col("day").isNotNull())
    return unbroken_days(days, "hotel_id", "day", "avg_tmpr_c")
