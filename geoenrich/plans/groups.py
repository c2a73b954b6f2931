"""What consumer groups did, judging by their commit log: deliveries missed or repeated, and past lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich.operators.match import longest_prefix
from geoenrich.plans.common import hotel_feed, hotel_index, prepare, weather_feed, weather_messages
from geoenrich.plans.jobs import ENRICHER_GROUP
from geoenrich.sources import topics

# Messages are swept in blocks of so many offsets, so no task has to hold a topic partition.
SWEEP_BLOCK = 1 << 16


def delivered_ranges(commits: DataFrame, starts: DataFrame) -> DataFrame:
    """Offset ranges (kpartition, low, high), ``high`` excluded, that a group's commits moved over.

    ``commits`` are those of one group.  A partition's position begins at ``starts.log_start`` and
    each commit, in order of time, sets it.  Moves back deliver nothing.
    """
    order = Window.partitionBy("kpartition").orderBy("commit_ts", "committed_offset")
    moves = commits.withColumn("before", F.lag("committed_offset").over(order)).join(starts, "kpartition")
    moves = moves.select("kpartition", F.coalesce("before", "log_start").alias("low"), F.col("committed_offset").alias("high"))
    return moves.where("low < high")


def with_deliveries(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """``messages`` with ``deliveries``: how many ranges cover each one's offset.

    A sweep over offsets adds one where a range begins and takes one away where it ends.  It runs
    in two levels: sums per block of offsets first, then the running sum inside each block.
    """
    ends = F.array(F.struct(F.col("low").alias("koffset"), F.lit(1).alias("step")), F.struct(F.col("high").alias("koffset"), F.lit(-1).alias("step")))
    steps = ranges.select("kpartition", F.inline(ends)).groupBy("kpartition", "koffset").agg(F.sum("step").alias("step"))
    rows = messages.withColumn("is_message", F.lit(True)).unionByName(steps, allowMissingColumns=True)
    rows = rows.withColumn("block", F.floor(F.col("koffset") / SWEEP_BLOCK))
    blocks = rows.groupBy("kpartition", "block").agg(F.coalesce(F.sum("step"), F.lit(0)).alias("steps"))
    earlier = Window.partitionBy("kpartition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("kpartition", "block", F.coalesce(F.sum("steps").over(earlier), F.lit(0)).alias("open"))
    # At equal offsets, ranges begin and end before the message is looked at.
    inside = Window.partitionBy("kpartition", "block").orderBy("koffset", F.col("is_message").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    swept = rows.withColumn("within", F.coalesce(F.sum("step").over(inside), F.lit(0))).where("is_message").join(blocks, ["kpartition", "block"])
    return swept.withColumn("deliveries", F.col("open") + F.col("within")).select(*messages.columns, "deliveries")


def forecast_delivery_audit(spark: SparkSession, sf_dir: str, group_id: str = ENRICHER_GROUP) -> DataFrame:
    """Matched messages that the enrichment group never handled, or handled more than once."""
    feed = weather_feed(spark, sf_dir)
    commits = topics.read_group_offsets(spark, sf_dir).where((F.col("group_id") == group_id) & (F.col("topic") == topics.WEATHER_TOPIC))
    ranges = delivered_ranges(commits, feed.groupBy("kpartition").agg(F.min("koffset").alias("log_start")))
    matched = longest_prefix(weather_messages(feed, ["msg_key", "geohash"]), hotel_index(spark, hotel_feed(spark, sf_dir)))
    matched = matched.where(F.col("precision").isNotNull()).select("kpartition", "koffset", "msg_key", F.col("bucket_size").alias("forecast_rows"))
    problem = F.when(F.col("deliveries") == 0, "missing").otherwise("repeated")
    return with_deliveries(matched, ranges).where("deliveries != 1").select(
        "kpartition", "koffset", "msg_key", "deliveries", "forecast_rows", problem.alias("problem")
    )


# Messages that one instance of a group is meant to be behind at most, and how many instances there can be.
LAG_PER_INSTANCE = 10_000
MOST_INSTANCES = 3

# Lag by the hour stated in SQL (DuckDB, tables as views under their names).
LAG_BY_HOUR_SQL = """
WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(kts)) + INTERVAL 1 HOUR, date_trunc('hour', max(kts)) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_end
    FROM weather_feed
), parts AS (SELECT kpartition, min(koffset) AS log_start, max(koffset) + 1 AS log_end FROM weather_feed GROUP BY kpartition
), by_hour AS (SELECT kpartition, date_trunc('hour', kts) AS hour, min(koffset) AS first_offset FROM weather_feed GROUP BY ALL
), ends AS (
    SELECT p.kpartition, h.hour_end, p.log_start,
           coalesce((SELECT min(b.first_offset) FROM by_hour b WHERE b.kpartition = p.kpartition AND b.hour >= h.hour_end), p.log_end) AS log_end
    FROM parts p CROSS JOIN hours h
), lags AS (
    SELECT g.group_id, e.hour_end, greatest(0, e.log_end - coalesce((
        SELECT arg_max(c.committed_offset, (c.commit_ts, c.committed_offset)) FROM group_offsets c
        WHERE c.group_id = g.group_id AND c.kpartition = e.kpartition AND c.topic = 'weather_readings' AND c.commit_ts < e.hour_end
    ), e.log_start)) AS lag
    FROM (SELECT DISTINCT group_id FROM group_offsets) g CROSS JOIN ends e
)
SELECT group_id, hour_end, sum(lag)::BIGINT AS lag, max(lag) AS max_lag,
       least(3, greatest(1, ceil(sum(lag) / 10000)))::INTEGER AS instances
FROM lags GROUP BY group_id, hour_end
"""


def log_ends(feed: DataFrame) -> DataFrame:
    """Per topic partition and full hour, the offset at which the log ended then.

    Messages enter in offset order but may carry older timestamps.  The log ended before the first
    message of that hour or a later one, so the smallest offset of each hour is enough to know.
    """
    hour = F.date_trunc("hour", "kts")
    by_hour = feed.groupBy("kpartition", hour.alias("hour_end")).agg(F.min("koffset").alias("first"), F.max("koffset").alias("last")).checkpoint(eager=True)
    span = by_hour.agg(F.min("hour_end").alias("low"), F.max("hour_end").alias("high"))
    parts = by_hour.groupBy("kpartition").agg(F.min("first").alias("log_start"), (F.max("last") + 1).alias("log_end"))
    step = F.expr("INTERVAL 1 HOUR")
    # One row of bounds: every partition gets a row for every hour.
    grid = parts.join(F.broadcast(span)).where("low is not null").select("*", F.explode(F.sequence(F.col("low") + step, F.col("high") + step, step)).alias("hour_end"))
    later = Window.partitionBy("kpartition").orderBy(F.desc("hour_end")).rowsBetween(Window.unboundedPreceding, 0)
    found = grid.join(by_hour.select("kpartition", "hour_end", "first"), ["kpartition", "hour_end"], "left")
    return found.select("kpartition", "hour_end", "log_start", F.coalesce(F.min("first").over(later), "log_end").alias("log_end"))


def positions_by_hour(commits: DataFrame, ends: DataFrame) -> DataFrame:
    """``ends`` for every group, with the group's ``position``: its last commit before that hour's end."""
    last = F.max_by("committed_offset", F.struct("commit_ts", "committed_offset")).alias("position")
    hour_end = F.date_trunc("hour", "commit_ts") + F.expr("INTERVAL 1 HOUR")
    held = commits.where(F.col("topic") == topics.WEATHER_TOPIC).groupBy("group_id", "kpartition", hour_end.alias("hour_end")).agg(last)
    # A handful of groups.
    grid = ends.join(F.broadcast(commits.select("group_id").distinct()))
    # Commits from before the first hour have rows of their own until positions are carried on.
    rows = grid.join(held, ["group_id", "kpartition", "hour_end"], "full")
    earlier = Window.partitionBy("group_id", "kpartition").orderBy("hour_end").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("position", F.last("position", ignorenulls=True).over(earlier)).where("log_end is not null")


def group_lag_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each consumer group lagged behind the weather topic at every full hour, and the instances this called for."""
    prepare(spark)
    rows = positions_by_hour(topics.read_group_offsets(spark, sf_dir), log_ends(weather_feed(spark, sf_dir)))
    lag = F.greatest(F.lit(0), F.col("log_end") - F.coalesce("position", "log_start"))
    out = rows.withColumn("lag", lag).groupBy("group_id", "hour_end").agg(F.sum("lag").alias("lag"), F.max("lag").alias("max_lag"))
    wanted = F.ceil(F.col("lag") / LAG_PER_INSTANCE)
    return out.withColumn("instances", F.least(F.lit(MOST_INSTANCES), F.greatest(F.lit(1), wanted)).cast("int"))
