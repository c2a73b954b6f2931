"""Sources for the landed message topics and the typed weather table.

Topic tables carry one row per delivered message: ``kpartition, koffset, kts, msg_key,
payload``.  They are read with explicit schemas, never inferred.  The same schema drives
the streaming read, and ``kafka_options`` gives the equivalent live-broker settings.
"""

from __future__ import annotations

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoenrich.session import table_path

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("koffset", T.LongType()),
        T.StructField("kts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Quarantined messages as the topic had them, with the reason for which they were turned away.
QUARANTINE_SCHEMA = T.StructType([T.StructField("kpartition", T.LongType()), *TOPIC_SCHEMA.fields[1:], T.StructField("old_reason", T.StringType())])

WEATHER_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("lng", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("avg_tmpr_f", T.DoubleType()),
        T.StructField("avg_tmpr_c", T.DoubleType()),
        T.StructField("wthr_date", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

GROUP_OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_ts", T.TimestampType()),
    ]
)

WEATHER_TOPIC = "weather_readings"
HOTEL_TOPIC = "hotel_listings"
FORECAST_TOPIC = "hotels_forecast"


# Rows of a message table that a task is given when a table is dealt out anew.
TASK_ROWS = 250_000


def spread(df: DataFrame, *key: str) -> DataFrame:
    """``df``, dealt out by ``key`` (without one round-robin) if its input splits keep few tasks busy.

    That is so if there are fewer splits than cores, or if one of them holds far more rows than
    a task should decode: a row group is read by one task, however many splits its file has.
    Other inputs are left as they are, so they are not shuffled before their first real use."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except PySparkNotImplementedError:
        # A remote (Connect) session plans splits on the server; leave them as they are.
        return df
    if splits < cores:
        return df.repartition(2 * cores)
    # Counting reads no column, only the numbers of rows in the files' footers.
    counts = df.groupBy(F.spark_partition_id().alias("split")).count()
    rows, most = counts.agg(F.sum("count"), F.max("count")).first()
    if not rows or most <= 2 * TASK_ROWS:
        return df
    return df.repartition(max(2 * cores, -(-rows // TASK_ROWS)), *key)


def stored_topic(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic table in the splits it is stored in: for work that decodes nothing."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic table as a bounded batch DataFrame."""
    return spread(stored_topic(spark, path), "kpartition", "koffset")


def read_weather_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_topic(spark, table_path(sf_dir, "weather_feed"))


def read_hotel_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_topic(spark, table_path(sf_dir, "hotel_feed"))


def read_weather_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(spark.read.schema(QUARANTINE_SCHEMA).parquet(table_path(sf_dir, "weather_quarantine")), "kpartition", "koffset")


def read_weather_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(spark.read.schema(WEATHER_DAILY_SCHEMA).parquet(table_path(sf_dir, "weather_daily")))


def read_group_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.schema(GROUP_OFFSETS_SCHEMA).parquet(table_path(sf_dir, "group_offsets"))


def read_topic_stream(spark: SparkSession, sf_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic table as a stream, from the earliest data on first start.

    A table stored as one file ``<table>.parquet`` is watched through a file-name filter
    on its folder; a table stored as a folder of that name is watched itself, so new
    part files are new messages.  Progress is kept by the writing query's checkpoint.
    """
    path = table_path(sf_dir, table)
    files = spark.read.schema(TOPIC_SCHEMA).parquet(path).inputFiles()
    single_file = bool(files) and all(f.rstrip("/").endswith(f"/{table}.parquet") for f in files)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(sf_dir)
    return reader.parquet(path)


def read_topic_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of topic parquet files as a stream (each new file is new messages)."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_options(bootstrap_servers: str, topic: str, starting: str = "earliest") -> dict[str, str]:
    """Reader options for the same topic on a live broker (``format("kafka")``)."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": "true",
        "includeHeaders": "true",
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source rows to the topic-table columns (key and value as text)."""
    return records.selectExpr(
        "cast(partition as int) as kpartition",
        "offset as koffset",
        "timestamp as kts",
        "cast(key as string) as msg_key",
        "cast(value as string) as payload",
    )


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = WEATHER_TOPIC) -> DataFrame:
    """The weather topic from a live broker; needs the Spark Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic))
    return from_kafka_records(reader.load())


def read_kafka_snapshot(spark: SparkSession, bootstrap_servers: str, topic: str = HOTEL_TOPIC) -> DataFrame:
    """A bounded read of a whole topic, earliest to latest offsets."""
    opts = kafka_options(bootstrap_servers, topic)
    opts["endingOffsets"] = "latest"
    return from_kafka_records(spark.read.format("kafka").options(**opts).load())
