"""Sinks: quarantine tables, pinned snapshots, batch folders and versioned tables.

Every writer takes its target folder as an argument and only ever adds files to it;
nothing here deletes or overwrites what is already there.

- A batch folder holds one sub-folder per batch id.  Each write attempt goes to its own
  ``attempt=<id>`` folder and is then named in a commit marker under ``_commits``; a batch
  that already has a marker is not written again, and readers see committed attempts
  only.  A retry after a failure therefore neither duplicates nor removes records; the
  files of a failed attempt stay unreferenced.
- A versioned table keeps every version of its rows (per partition when partitioned).  A
  merge writes the partitions it touches to a new ``attempt=<id>`` folder and then names it
  in a marker under ``_versions``; readers take each partition's latest marked version, so
  a merge that stops part way changes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoenrich.sources.topics import FORECAST_TOPIC

COMMITS = "_commits"
COMMIT_SCHEMA = "batch string, attempt string"
VERSION = "version"
VERSIONS = "_versions"
VERSION_SCHEMA = f"{VERSION} long, attempt string"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` once as Parquet; fails if the folder already holds a table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def pin(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: later changes to its sources cannot
    change what jobs see, and the read-back's size is known to the planner."""
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _commits(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/{COMMITS}")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def committed_attempt(spark: SparkSession, path: str, batch_id) -> str | None:
    try:
        row = spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/{COMMITS}/batch={batch_id}").first()
    except AnalysisException:
        return None
    return row["attempt"] if row else None


def write_batch_once(df: DataFrame, path: str, batch_id, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as batch ``batch_id`` of the batch folder at ``path``, unless that
    batch is already committed; returns the folder holding the batch's rows."""
    spark = df.sparkSession
    done = committed_attempt(spark, path, batch_id)
    if done is None:
        done = uuid.uuid4().hex
        write_table(df, f"{path}/batch={batch_id}/attempt={done}", partition_by)
        marker = spark.createDataFrame([(str(batch_id), done)], COMMIT_SCHEMA).coalesce(1)
        marker.write.mode("errorifexists").parquet(f"{path}/{COMMITS}/batch={batch_id}")
    return f"{path}/batch={batch_id}/attempt={done}"


def read_batch(spark: SparkSession, path: str, batch_id, schema: T.StructType) -> DataFrame | None:
    """The rows of one committed batch, found without listing the others; None before its commit."""
    attempt = committed_attempt(spark, path, batch_id)
    return None if attempt is None else spark.read.schema(schema).parquet(f"{path}/batch={batch_id}/attempt={attempt}")


def committed_batches(spark: SparkSession, path: str) -> int:
    """How many batches of a batch folder are committed."""
    return _commits(spark, path).count()


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of every committed batch, with its ``batch`` id (as text).

    Without ``schema`` the data schema is taken from one committed attempt.
    """
    commits = _commits(spark, path)
    if schema is None:
        first = commits.first()
        if first is None:
            raise ValueError(f"no committed batch under {path}")
        schema = spark.read.parquet(f"{path}/batch={first['batch']}/attempt={first['attempt']}").schema
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.StringType()), T.StructField("attempt", T.StringType())])
    if commits.isEmpty():
        return spark.createDataFrame([], full).drop("attempt")
    rows = spark.read.schema(full).option("basePath", path).parquet(path)
    return rows.join(commits, ["batch", "attempt"], "left_semi").drop("attempt")


def keyed(records: DataFrame) -> DataFrame:
    """The ``key`` and ``value`` of records, as text."""
    return records.select(F.col("key").cast("string"), F.col("value").cast("string"))


def write_keyed(records: DataFrame, path: str, batch_id: str) -> None:
    """Append ``key, value`` records as batch ``batch_id`` of an append-only folder;
    writing the same batch again leaves each record once."""
    write_batch_once(keyed(records), path, batch_id)


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Writer options for a topic on a live broker (``format("kafka")``)."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "kafka.acks": "all"}


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str = FORECAST_TOPIC) -> None:
    """Send ``key, value`` records to a topic; needs the Spark Kafka connector on the classpath.

    A stream can call it for each micro-batch.  Delivery is at least once: a task that is
    retried sends its records again.
    """
    keyed(records).write.format("kafka").options(**kafka_sink_options(bootstrap_servers, topic)).save()


KEYED_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, KEYED_SCHEMA).select("key", "value")


def _write_attempt(df: DataFrame, path: str, partition_col: str) -> str:
    attempt = uuid.uuid4().hex
    write_table(df, f"{path}/attempt={attempt}", [partition_col])
    return attempt


def _mark_attempt(partitions: DataFrame, path: str, attempt: str, mode: str) -> None:
    """Name ``attempt`` as the given version of ``partitions``, in one file, so all of it counts or nothing."""
    partitions.withColumn("attempt", F.lit(attempt)).coalesce(1).write.mode(mode).parquet(f"{path}/{VERSIONS}")


def _latest_attempts(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> DataFrame:
    """Per partition of a versioned table, its latest version and the attempt that holds it."""
    markers = spark.read.schema(f"{partition_col} {schema[partition_col].dataType.simpleString()}, {VERSION_SCHEMA}")
    latest = F.max(F.struct(VERSION, "attempt")).alias("latest")
    return markers.parquet(f"{path}/{VERSIONS}").groupBy(partition_col).agg(latest).select(partition_col, "latest.*")


def create_versioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` as version 0 of every partition of a new versioned table."""
    attempt = _write_attempt(df, path, partition_col)
    written = df.sparkSession.read.schema(df.schema).parquet(f"{path}/attempt={attempt}")
    partitions = written.select(partition_col).distinct().withColumn(VERSION, F.lit(0).cast("long"))
    _mark_attempt(partitions, path, attempt, "errorifexists")


def read_versioned(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> DataFrame:
    """The latest version of every partition of the versioned table at ``path``."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])).parquet(path)
    latest = _latest_attempts(spark, path, schema, partition_col).select(partition_col, "attempt")
    # One row per partition of the table: a small table, joined by broadcast.
    return rows.join(F.broadcast(latest), [partition_col, "attempt"], "left_semi").drop("attempt")


def _next_versions(spark: SparkSession, path: str, schema: T.StructType, rows: DataFrame, partition_col: str) -> DataFrame:
    """The partitions that ``rows`` lie in, with the number of their next version."""
    latest = _latest_attempts(spark, path, schema, partition_col).select(partition_col, VERSION)
    return rows.select(partition_col).distinct().join(latest, partition_col, "left").select(
        partition_col, (F.coalesce(F.col(VERSION), F.lit(-1)) + 1).cast("long").alias(VERSION)
    ).checkpoint(eager=True)


# So many keys are broadcast at most.
MAX_BROADCAST_KEYS = 1_000_000


def _without_keys(rows: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """The ``rows`` whose key is not among ``keys``.

    The keys that stay are worked out first, without the other columns.  If they are few, as when a
    merge replaces nearly all it touches, the rows themselves are not shuffled.
    """
    staying = rows.select(*key).distinct().join(keys.select(*key), key, "left_anti").checkpoint(eager=True)
    few = staying.count() <= MAX_BROADCAST_KEYS
    staying = staying.select(*[F.col(c).alias(f"_{c}") for c in key])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    return rows.join(F.broadcast(staying) if few else staying, same, "left_semi")


def merge_by_key(spark: SparkSession, path: str, updates: DataFrame, key: list[str], partition_col: str, processed: DataFrame | None = None) -> None:
    """Upsert ``updates`` into the versioned table at ``path``: every key present in
    ``updates`` keeps only its rows from ``updates``; keys absent from it keep their
    stored rows.  ``processed`` names keys that were worked on, so that those without any
    row in ``updates`` lose their stored rows.

    Only the partitions that hold these keys get a new version, also where no row of
    theirs is left.  One merge may run on a table at a time.
    """
    schema = updates.schema
    keys = (updates if processed is None else processed).select(*dict.fromkeys([*key, partition_col])).distinct()
    touched = _next_versions(spark, path, schema, keys, partition_col)
    current = read_versioned(spark, path, schema, partition_col).join(F.broadcast(touched), partition_col, "left_semi")
    kept = _without_keys(current, keys, key)
    attempt = _write_attempt(kept.unionByName(updates), path, partition_col)
    _mark_attempt(touched, path, attempt, "append")


def change_rows(spark: SparkSession, path: str, added: DataFrame, withdrawn: DataFrame, key: list[str], partition_col: str) -> None:
    """Take the rows named by ``withdrawn`` out of the versioned table at ``path`` and put ``added`` in.

    ``key`` names a row.  Rows that are already gone or already there are left as they are, so the
    same changes can be applied again after a failure.  Only partitions that hold changes get a new
    version.  One change may run on a table at a time.
    """
    columns = [*key, partition_col]
    keys = added.select(*columns).unionByName(withdrawn.select(*columns))
    touched = _next_versions(spark, path, added.schema, keys, partition_col)
    current = read_versioned(spark, path, added.schema, partition_col).join(F.broadcast(touched), partition_col, "left_semi")
    # What is added replaces an equal row, if there is one.
    kept = current.join(keys, columns, "left_anti")
    _mark_attempt(touched, path, _write_attempt(kept.unionByName(added), path, partition_col), "append")


def replace_versioned(df: DataFrame, path: str, partition_col: str, clustered: bool = False) -> None:
    """Make ``df`` all there is in the versioned table at ``path``, new or not.

    Every partition, old or new, gets its next version with one marker: readers see the table
    before or after the change.  A partition's rows go to as few files as their size allows;
    rows that come ``clustered`` by partition already are written as they come, without a shuffle.
    """
    spark = df.sparkSession
    attempt = _write_attempt(df if clustered else df.hint("rebalance", partition_col), path, partition_col)
    written = spark.read.schema(df.schema).parquet(f"{path}/attempt={attempt}").select(partition_col).distinct()
    try:
        known = _latest_attempts(spark, path, df.schema, partition_col).select(partition_col)
    except AnalysisException:  # a new table
        versions = written.withColumn(VERSION, F.lit(0).cast("long"))
    else:
        versions = _next_versions(spark, path, df.schema, written.unionByName(known), partition_col)
    _mark_attempt(versions, path, attempt, "append")


def _latest_version(spark: SparkSession, path: str):
    """``(version, attempt)`` of the latest committed version, or None."""
    try:
        markers = spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/{VERSIONS}")
    except AnalysisException:
        return None
    row = markers.orderBy(F.desc(VERSION)).first()
    return (row[VERSION], row["attempt"]) if row else None


def append_version(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Write ``df`` as the next version of the unpartitioned versioned table at ``path``.

    Each attempt writes its own folder; the version counts once a marker under
    ``_versions`` names it (written after the data), so an interrupted write is never
    read, a retry does not collide with it, and an empty version is still a version.
    """
    top = _latest_version(spark, path)
    version = 0 if top is None else top[0] + 1
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{path}/{VERSION}={version}/attempt={attempt}")
    marker = spark.createDataFrame([(version, attempt)], VERSION_SCHEMA).coalesce(1)
    marker.write.mode("append").parquet(f"{path}/{VERSIONS}")


def read_latest_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The latest committed version of an unpartitioned versioned table."""
    top = _latest_version(spark, path)
    if top is None:
        raise ValueError(f"no version written under {path}")
    return spark.read.schema(schema).parquet(f"{path}/{VERSION}={top[0]}/attempt={top[1]}")
