"""Quality rules: fixed limits on text statistics, then robust outliers among similar documents.

Documents that pass the fixed limits are compared with others of their language and source.
Mean and covariance of their transformed statistics come from the three quarters that lie
closest together (minimum covariance determinant, Rousseeuw and Van Driessen), so that bad
documents don't shape what counts as normal.  Each step towards that subset is one Spark
aggregation: documents are summed up by group and distance, and the nearest sums are added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.blocks import runs, small_or_shuffled, stored
from geoenrich.llm.words import SPACED, hash_texts, mix, slices, text_buffers, window_hashes, window_starts, words_of

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Smaller groups are judged by the estimate for all small groups together.
LEAST_GROUP = 200
CORE = 0.75
STEPS = 6
# Of five independent normal statistics, the nearest three quarters of points have this share of the whole variance.
CORE_VARIANCE = 0.7082
# Documents are rejected beyond this squared distance; one in 2.6 million normal ones lies there.
FARTHEST = 38.0
# Least standard deviation of each transformed statistic, for groups where nearly all documents agree.
LEAST_SPREAD = np.array([0.3, 0.1, 0.4, 0.4, 0.7])
# Squared distances are told apart in steps of about 5 %.
BINS_PER_E = 20


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of per-byte values over each text."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    split = pc.split_pattern(texts, "\n")
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    lines = split.flatten()
    data, offsets = text_buffers(lines)
    told = _per_text(SPACED.inside[data], offsets) > 0
    keys = mix(hash_texts(lines) + owner.astype(np.uint64))[told]
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return np.bincount(owner[told][again], minlength=len(texts))


def _repeated_words(hashes: np.ndarray, first: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Words of each text inside runs of ``WINDOW`` words that it holds at least twice."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    at = np.flatnonzero(window_starts(first, WINDOW)) if len(hashes) else np.zeros(0, np.int64)
    if len(at):
        keys = mix(window_hashes(hashes, WINDOW)[at] + owner[at].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        ends = runs(keys[order])
        twice = at[order[np.repeat(np.diff(ends) > 1, np.diff(ends))]]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + WINDOW, -1)
    return np.bincount(owner[np.cumsum(covered)[:-1] > 0], minlength=len(first) - 1)


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """The statistics named in ``COUNTS`` for every text; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    words, (data, offsets) = words_of(texts, SPACED), text_buffers(texts)
    starts_character = (data & 0xC0) != 0x80
    symbol = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
    return [
        np.diff(words.first),
        _per_text(SPACED.inside[data] & starts_character, offsets),
        _per_text(symbol, offsets),
        _repeated_lines(texts),
        _repeated_words(words.hashes, words.first, words.text_of()),
    ]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *(pa.array(c.astype(np.int64)) for c in text_counts(part.column("text")))], names=["doc_id", "kind", *COUNTS])


def transformed() -> Column:
    """The statistics on scales on which ordinary documents are spread about evenly."""

    def per_hundred_words(name: str) -> Column:
        return F.log1p(F.col(name) * 100 / F.col("n_words"))

    word_length = F.log(F.col("word_chars") / F.col("n_words"))
    return F.array(F.log("n_words"), word_length, per_hundred_words("n_symbols"), F.log1p("n_dup_lines"), per_hundred_words("n_repeat_words"))


SIZE = len(LEAST_SPREAD)
PAIRS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
MODEL = "kind string, centre array<double>, inverse array<double>"


def _model(covariance: np.ndarray) -> list[float]:
    """The inverse of a covariance with the least spread added, line by line."""
    return np.linalg.inv(covariance + np.diag(LEAST_SPREAD**2)).ravel().tolist()


def first_models(points: DataFrame) -> DataFrame:
    """Medians and median deviations of each statistic by itself.

    Values are rounded to hundredths, so that a group's exact median needs little memory.
    """

    def medians(values) -> Column:
        return F.array(*[F.percentile(F.round(values(i), 2), 0.5) for i in range(SIZE)])

    centres = stored(points.groupBy("kind").agg(medians(lambda i: F.col("point")[i]).alias("centre")), "outliers")
    off = points.join(small_or_shuffled(centres, 200), "kind")
    spreads = off.groupBy("kind").agg(F.first("centre").alias("centre"), medians(lambda i: F.abs(F.col("point")[i] - F.col("centre")[i])).alias("spread"))

    def run(batches):
        for batch in batches:
            # For normal values, the standard deviation is 1.4826 times the median deviation.
            models = [_model(np.diag((np.array(s) * 1.4826) ** 2)) for s in batch.column("spread").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("kind"), batch.column("centre"), pa.array(models, pa.list_(pa.float64()))], names=["kind", "centre", "inverse"])

    return stored(spreads.mapInArrow(run, MODEL), "outliers")


def with_distance(points: DataFrame, models: DataFrame) -> DataFrame:
    """Each point's offset from its group's centre, and its squared Mahalanobis distance."""
    near = points.join(small_or_shuffled(models, 400), "kind", "left")
    near = near.withColumn("off", F.zip_with("point", "centre", lambda a, b: a - b))
    off, inverse = F.col("off"), F.col("inverse")
    terms = [off[i] * off[j] * inverse[i * SIZE + j] * (1 if i == j else 2) for i, j in PAIRS]
    return near.withColumn("distance", sum(terms[1:], terms[0]))


def _core(table: pa.Table) -> pa.Table:
    """Centre and covariance of the nearest points of a group, from sums by distance."""
    table = table.sort_by("bin")
    count = table.column("count").to_numpy()
    within = np.cumsum(count) - count < CORE * count.sum()
    n = count[within].sum()
    sums = np.array([table.column(f"s{i}").to_numpy()[within].sum() for i in range(SIZE)]) / n
    products = np.zeros((SIZE, SIZE))
    for i, j in PAIRS:
        products[i, j] = products[j, i] = table.column(f"p{i}{j}").to_numpy()[within].sum() / n
    covariance = (products - np.outer(sums, sums)) / (CORE_VARIANCE if n < count.sum() else 1)
    centre = (np.array(table.column("centre")[0].as_py()) + sums).tolist()
    return pa.table({"kind": [table.column("kind")[0].as_py()], "centre": [centre], "inverse": [_model(covariance)]})


def robust_models(points: DataFrame) -> DataFrame:
    """Centre and inverse covariance of the core of every ``kind`` of ``points(kind, point)``.

    Each step takes the three quarters of the points nearest to the last estimate, which never
    raises the determinant of their covariance.
    """
    models = first_models(points)
    off = F.col("off")
    sums = [F.sum(off[i]).alias(f"s{i}") for i in range(SIZE)] + [F.sum(off[i] * off[j]).alias(f"p{i}{j}") for i, j in PAIRS]
    for _ in range(STEPS):
        near = with_distance(points, models).withColumn("bin", F.floor(F.log(F.col("distance") + 0.01) * BINS_PER_E))
        # A group has a few hundred distances at most, however many documents it has.
        summed = near.groupBy("kind", "bin").agg(F.count("*").alias("count"), F.first("centre").alias("centre"), *sums)
        models = stored(summed.groupBy("kind").applyInArrow(_core, MODEL), "outliers")
    return models


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, the statistics in ``COUNTS``, ``base_failed``, ``distance``, ``kept``), one per input row.

    Words are runs without white space.  A document fails the fixed limits with fewer than 20
    words, or if over 30 % of them lie in runs of eight words that it holds more than once.
    The others are kept unless they lie far from the core of their language and source; groups
    of fewer than 200 such documents are judged together.  Null and empty texts have no words
    and fail; null languages and sources are values of their own.  ``distance`` is null for
    documents that fail.  Other columns are ignored.
    """
    group = F.to_json(F.struct("lang", "source"))
    schema = ", ".join(["doc_id long", "kind string", *(f"{c} long" for c in COUNTS)])
    counted = docs.select(F.col("doc_id").cast("long"), group.alias("kind"), F.col("text").cast("string").alias("text")).mapInArrow(_count, schema)
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    counted = stored(counted.withColumn("base_failed", failed), "outliers")
    large = counted.where("not base_failed").groupBy("kind").count().where(F.col("count") >= LEAST_GROUP).select("kind", F.lit(True).alias("large"))
    judged = counted.join(small_or_shuffled(stored(large, "outliers"), 64), "kind", "left")
    judged = judged.withColumn("kind", F.when(F.col("large"), F.col("kind")).otherwise("")).drop("large")
    judged = stored(judged.withColumn("point", F.when(~F.col("base_failed"), transformed())), "outliers")
    models = robust_models(judged.where("not base_failed").select("kind", "point"))
    verdict = with_distance(judged, models)
    kept = ~F.col("base_failed") & (F.col("distance") <= FARTHEST)
    return verdict.select("doc_id", *COUNTS, "base_failed", "distance", F.coalesce(kept, F.lit(False)).alias("kept"))
