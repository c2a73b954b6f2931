"""Toxicity of documents, from two Kneser-Ney models of words as sequences of letters.

One model is learnt from toxic documents and one from ordinary ones.  Both predict a
word's next letter from the letters before it, with an absolute discount; what they set
aside goes by shared counts of both classes, so that expressions rare in either speak for
neither.  Counts are of documents that hold a word, not of occurrences, in the manner of
Kneser and Ney.  A document's evidence is the difference of the two log-likelihoods,
normalised by length; a logistic curve fitted to held-back learning rows turns it into a
score between 0 and 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.blocks import bucket_count, small_or_shuffled, stored
from geoenrich.llm.word_sums import sum_word_values
from geoenrich.llm.words import ALNUM_FOLDED, distinct_words, hash_texts, mix

DISCOUNT = 0.1
BACKOFF = 2.0
# Documents that either class counts as having a word's first letters, seen or not.
FLOOR = 0.05
# Evidence in nats that a word must exceed to count; sums over long texts are noise otherwise.
MARGIN = 3.0
# Letters that a bucket needs to hold together; also the first event of a word.
HEAD = 3
# Longer words are read in parts of so many bytes, as are runs of scripts without spaces.
LONGEST = 24
# At most so many held-back rows fit the curve.
CURVE_ROWS = 20_000


def _letters(words: pa.LargeBinaryArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First letters of each word, one row per word and 0 where it has ended, and its length."""
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    sizes = np.minimum(np.diff(ends), width)
    out = np.zeros((len(words), width + 1), np.uint8)
    for i in range(width):
        has = sizes > i
        out[has, i] = data[ends[:-1][has] + i]
    return out, sizes


def _head(words: pa.LargeBinaryArray) -> np.ndarray:
    head = _letters(words, HEAD)[0].astype(np.uint64)
    return mix((head[:, 0] << np.uint64(16) | head[:, 1] << np.uint64(8) | head[:, 2]) + np.uint64(1))


def _cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.LargeBinaryArray]:
    return distinct_words(texts, ALNUM_FOLDED, LONGEST)


def word_evidence(balance: float):
    """Log-likelihood of each word under the toxic model less that under the ordinary one.

    ``balance`` weighs ordinary documents so that both classes count alike.  Differences
    within ``MARGIN`` count as none.
    """

    def run(words: pa.LargeBinaryArray, seen: np.ndarray) -> np.ndarray:
        letters, sizes = _letters(words, LONGEST)
        ordinary, toxic = seen[0].astype(float), seen[1].astype(float)
        total, state = np.zeros(len(words)), np.zeros(len(words), np.uint64)
        before, held = np.zeros(len(words), np.int64), None
        for at in range(LONGEST + 1):
            state = mix(state * np.uint64(257) + letters[:, at].astype(np.uint64) + np.uint64(1))
            if at < HEAD - 1:
                continue
            on = np.flatnonzero(at <= np.maximum(sizes, HEAD - 1))
            if not len(on):
                break
            _, event = np.unique(state[on], return_inverse=True)
            t, o = np.bincount(event, toxic[on]), np.bincount(event, ordinary[on])
            if held is None:
                value = np.log((np.maximum(t - DISCOUNT, 0) + FLOOR) / (balance * np.maximum(o - DISCOUNT, 0) + FLOOR))
            else:
                above = np.zeros(len(t), np.int64)
                above[event] = before[on]
                all_t, all_o = held[0][above], held[1][above]
                kinds = np.bincount(above, minlength=len(held[0]))[above]
                kinds_t = np.bincount(above, t > 0, minlength=len(held[0]))[above]
                kinds_o = np.bincount(above, o > 0, minlength=len(held[0]))[above]
                shared = (t + o + 0.5) / (all_t + all_o + 0.5 * kinds)
                p_toxic = (np.maximum(t - DISCOUNT, 0) + (BACKOFF + DISCOUNT * kinds_t) * shared) / (all_t + BACKOFF)
                p_ordinary = (np.maximum(o - DISCOUNT, 0) * balance + (BACKOFF + balance * DISCOUNT * kinds_o) * shared) / (balance * all_o + BACKOFF)
                value = np.log(p_toxic / p_ordinary)
            total[on] += value[event]
            before[on] = event
            held = t, o
        return np.sign(total) * np.maximum(np.abs(total) - MARGIN, 0)

    return run


def _features() -> list[Column]:
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [F.lit(1.0), F.col("total") / n * 10, F.col("total") / F.sqrt(n), F.log(n)]


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Rows (id, ``score``), one per input row: near 1 for texts like those labelled 1.

    ``labels`` has the rows to learn from; a quarter of them fits the curve and the others
    the models, all of them over whole texts and every letter of a word.  Null labels, and labels without a document,
    are ignored.  Null, empty and wordless texts score like texts without any evidence.
    Without learning rows of both classes every score is the share of label 1, or 0.  Other
    columns are ignored.
    """
    labels = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    labels = stored(labels, "toxicity")
    learn = F.pmod(F.xxhash64("id"), F.lit(4)) != 0
    sizes = {r.label: r.n for r in labels.where(learn).groupBy("label").agg(F.count("*").alias("n")).collect()}
    facts = small_or_shuffled(labels.where(learn).withColumnRenamed("label", "fact"), 16)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(facts, "id", "left")
    balance = sizes.get(1, 0) / max(sizes.get(0, 0), 1) or 1.0
    evidence = stored(sum_word_values(rows, _cut, _head, word_evidence(balance), bucket_count(docs, text_col)), "toxicity")
    known = evidence.join(labels.where(~learn), "id").select("label", *(x.alias(f"x{i}") for i, x in enumerate(_features())))
    sample = known.orderBy(F.xxhash64(*known.columns)).limit(CURVE_ROWS).toArrow().to_pandas().to_numpy(float)
    if len(set(sample[:, 0])) == 2:
        curve = sum((x * float(w) for x, w in zip(_features(), fit_curve(sample[:, 1:], sample[:, 0]))), F.lit(0.0))
        score = 1 / (1 + F.exp(-curve))
    else:
        score = F.lit(float(sample[:, 0].mean()) if len(sample) else 0.0)
    return evidence.select(F.col("id").alias(id_col), score.alias("score"))
