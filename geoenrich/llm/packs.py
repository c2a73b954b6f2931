"""Documents packed into compressed rows of a few megabytes, the unit that block jobs answer to."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.words import slices, text_buffers
from geoenrich.session import run_dir

CODEC = pa.Codec("zstd", 1)
SCHEMA = "pack long, ids binary, ends binary, size long, data binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    serial = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_buffers(part.column("text"))
            yield pa.record_batch(
                {
                    "pack": pa.array([serial], pa.int64()),
                    "ids": pa.array([part.column("id").to_numpy().astype(np.int64).tobytes()], pa.binary()),
                    "ends": pa.array([offsets.tobytes()], pa.binary()),
                    "size": pa.array([len(data)], pa.int64()),
                    "data": pa.array([CODEC.compress(data.tobytes(), asbytes=True)], pa.binary()),
                }
            )
            serial += 1


def packed(docs: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """Write ``docs`` as packs to the shared checkpoint folder; null texts become empty ones."""
    path = run_dir(docs.sparkSession, name)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(_pack, SCHEMA)
    # The data are compressed already; small row groups keep a reader's batches small.
    rows.write.option("compression", "none").option("parquet.block.size", 8 << 20).parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def unpack(row: dict) -> tuple[np.ndarray, pa.Array]:
    """Ids and texts of a pack."""
    ids, ends = np.frombuffer(row["ids"], np.int64), row["ends"]
    data = CODEC.decompress(row["data"], row["size"]) if row["size"] else pa.py_buffer(b"")
    return ids, pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(ends), data)
