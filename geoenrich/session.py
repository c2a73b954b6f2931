"""Session settings and shared folders for jobs that write tables.

Jobs that write (quarantines, snapshots, sinks, checkpoints) put their output under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on; all can be changed at run time on an existing session.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Nested objects that repeat a name keep its last value, as top-level ones do.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


# Forecasts repeat the text of their message and hotel.  With these settings Parquet stores only what
# differs from the row before, and compresses pages that are large enough to show the repeats.
# Row groups stay small, since one of them can unfold to a gigabyte of text.
REPEATED_TEXT_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
    "parquet.page.size": str(8 * 1024 * 1024),
    "parquet.page.row.count.limit": "1000000",
    "parquet.block.size": str(8 * 1024 * 1024),
    # Folders partitioned by a column are written as rows come, without sorting all text first.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def store_repeated_text(spark: SparkSession) -> None:
    """From now on the session's Parquet files, also those its user writes, suit texts that repeat each other."""
    for key, value in REPEATED_TEXT_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="geoenrich-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/geoenrich/{job}/{uuid.uuid4().hex}"


def table_path(sf_dir: str, name: str) -> str:
    return os.path.join(sf_dir, f"{name}.parquet")
