"""How topic tables are dealt out to tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from geoenrich.sources import topics


def test_one_large_row_group_is_dealt_out(spark, table_dir, monkeypatch):
    monkeypatch.setattr(topics, "TASK_ROWS", 500)
    rows = spark.range(0, 4000, 1, 1).select(
        (F.col("id") % 3).cast("int").alias("kpartition"), F.col("id").alias("koffset"), F.lit(None).cast("timestamp").alias("kts"),
        F.lit(None).cast("string").alias("msg_key"), F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )
    rows.write.parquet(f"{table_dir}/feed")
    settings = {"spark.sql.files.maxPartitionBytes": "16384", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert spark.read.parquet(f"{table_dir}/feed").rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        read = topics.read_topic(spark, f"{table_dir}/feed")
        parts = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(parts) == 4000 and max(parts) <= 1000
        assert read.exceptAll(rows).isEmpty()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
