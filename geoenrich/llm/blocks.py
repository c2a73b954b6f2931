"""Hash exchanges in blocks: numpy arrays travel as binary columns, Spark moves them.

A corpus has far more word windows than documents.  Sending each window as a row costs
tens of bytes and a JVM object each; here a task packs all its windows of one hash bucket
into one row.  Spark still partitions, shuffles and retries the work, and a lost executor
only costs the tasks it ran.
"""

from __future__ import annotations

import ctypes
import sys
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.session import run_dir

# Python workers live on between tasks.  Blocks of a megabyte or more are mapped by themselves, so
# that the arrays of one task go back to the machine when they are freed, not to a pool.
MMAP_THRESHOLD = -3
if sys.platform == "linux" and hasattr(ctypes.CDLL(None), "mallopt"):
    ctypes.CDLL(None).mallopt(MMAP_THRESHOLD, 1 << 20)

# One bucket's arrays must fit a Python worker several times over.
ITEMS_PER_BUCKET = 3_000_000
BYTES_PER_WORD = 6


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared checkpoint folder and read it back.

    Cuts the lineage, so that later steps neither recompute it nor depend on executors.
    """
    path = f"{run_dir(df.sparkSession, name)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket_count(docs: DataFrame, text: str, items_per_word: float = 1.0) -> int:
    """How many hash buckets keep each bucket's items near ``ITEMS_PER_BUCKET``."""
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    return max(16, int(size / BYTES_PER_WORD * items_per_word / ITEMS_PER_BUCKET) + 1)


def split_hash(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each hash, and 32 further bits that tell hashes of one bucket apart."""
    bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return bucket.astype(np.int64), (hashes * np.uint64(0xA24BAED4963EE407) >> np.uint64(32)).astype(np.uint32)


def by_bucket(bucket: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Stable order that brings buckets together, and where each bucket begins in it."""
    small = bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket
    return np.argsort(small, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])


def joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All binary values of a column as one array."""
    return np.frombuffer(b"".join(x.as_buffer() for x in column), dtype) if len(column) else np.zeros(0, dtype)


def runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the end."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1, [len(sorted_values)]])


def small_or_shuffled(side: DataFrame, row_bytes: int, limit: int = 64 << 20) -> DataFrame:
    """Mark a join side for broadcast if its counted rows stay under ``limit`` bytes.

    Beyond that the join shuffles both sides, with the same result.
    """
    return F.broadcast(side) if side.count() * row_bytes <= limit else side
