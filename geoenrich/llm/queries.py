"""Corpus jobs over a folder of tables: one function (spark, folder) -> DataFrame each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.benchmarks import find_benchmark_passages
from geoenrich.llm.jaccard import jaccard_classes
from geoenrich.llm.outliers import COUNTS, quality_verdicts
from geoenrich.llm.packing import pack_documents
from geoenrich.llm.quality import quality_scores
from geoenrich.llm.repeats import remove_repeats
from geoenrich.llm.tokens import count_tokens
from geoenrich.llm.toxicity import toxicity_scores
from geoenrich.llm.vectors import near_duplicate_vectors
from geoenrich.llm.warc import read_archives, write_archives

TOXIC_FROM = 0.7
GOOD_FROM = 0.3
TOKEN_LIMIT = 512


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A document's fold, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard_classes(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    found = find_benchmark_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside one of three folds."""
    labels = read(spark, folder, "labels").where(fold(3) != 1)
    scores = toxicity_scores(read(spark, folder, "documents"), labels)
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more; the smallest id of each is kept."""
    found = near_duplicate_vectors(read(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside one of five folds."""
    labels = read(spark, folder, "labels").where(fold(5) != 0)
    scores = quality_scores(read(spark, folder, "documents"), labels)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    records = read_archives(write_archives(read(spark, folder, "pages")))
    return records.select(F.col("page_id").cast("string"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("string"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that earlier ones already hold."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a byte-level BPE vocabulary, and which exceed the limit."""
    docs = read(spark, folder, "documents")
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    tokens = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return sizes.join(tokens, "doc_id").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    packed = pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), keep=F.crc32("ids"))
    return packed.select(
        "doc_id", "piece", "start", F.col("length").cast("long"), F.col("ids").alias("ids_crc32"), "sequence_id", F.col("offset").cast("long")
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass fixed limits and resemble others of their language and source."""
    return quality_verdicts(read(spark, folder, "documents")).select("doc_id", *COUNTS, "base_failed", "kept")
