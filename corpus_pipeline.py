"""Prepare documents for training: filter, deduplicate, decontaminate and pack.

``STAGES`` are applied in order.  Each takes (spark, documents, folder), where the folder
holds the tables ``labels`` and ``benchmark``, and its result is written and read back before
the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.benchmarks import find_benchmark_passages
from geoenrich.llm.blocks import small_or_shuffled, stored
from geoenrich.llm.jaccard import jaccard_classes
from geoenrich.llm.packing import pack_documents
from geoenrich.llm.queries import TOXIC_FROM, fold, read, tokenizer_file
from geoenrich.llm.repeats import remove_repeats
from geoenrich.llm.toxicity import toxicity_scores


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents but for those whose ids are rejected."""
    ids = stored(rejected.select("doc_id"), "pipeline")
    return docs.join(small_or_shuffled(ids, 16), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic."""
    labels = read(spark, folder, "labels").where(fold(3) != 1)
    return _without(docs, toxicity_scores(docs, labels).where(F.col("score") >= TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id from each group of near duplicates."""
    return _without(docs, jaccard_classes(docs).where("component_id != doc_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that earlier documents hold; drop documents of which nothing is left."""
    kept = remove_repeats(docs, layout=True).where("n_removed = 0 or n_removed < n_words").select("doc_id", F.col("kept").alias("text"))
    facts = small_or_shuffled(docs.drop("text", "n_chars"), 64)
    return kept.join(facts, "doc_id").withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    found = find_benchmark_passages(docs, read(spark, folder, "benchmark"))
    return _without(docs, found.where(F.size("spans") > 0))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' token ids in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("benchmark_passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
