"""Text statistics against plain Python, and verdicts on groups with planted outliers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geoenrich.llm import outliers as module
from geoenrich.llm.outliers import quality_verdicts, text_counts

SCHEMA = "doc_id long, text string, lang string, source string, kind int, distance int"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered |= set(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


ODD = [None, "", " \n\t", "a", "é" * 9 + " \n" * 3, "x y\nx y\n x y\nx y", "# * $ <b>|&%\n#", "one two " * 20, "\n\n\n", "a\x0bb\x0cc\rd\x1fe", "w " * 7, "w " * 8, "w " * 9]


@pytest.mark.parametrize("batch", [ODD, ODD[::-1], ["last"], [None], []])
def test_counts_of_odd_texts(batch):
    assert list(zip(*(c.tolist() for c in text_counts(pa.array(batch, pa.string()))))) == [plain(t) for t in batch]


@settings(max_examples=80, deadline=None)
@given(st.lists(st.text(alphabet="ab \n#é\t", max_size=60), max_size=5))
def test_counts_of_any_texts(texts):
    assert list(zip(*(c.tolist() for c in text_counts(pa.array(texts, pa.string()))))) == [plain(t) for t in texts]


def prose(rng, length):
    """Made-up words for the test, about six letters long."""
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(length))


def test_outliers_are_found_although_many(spark, monkeypatch):
    """In one source a fifth of the texts is full of symbols; another source consists of nothing else."""
    monkeypatch.setattr(module, "LEAST_GROUP", 50)
    rng = random.Random(3)

    def noisy(length):
        return prose(rng, length).replace(" ", "## ")

    rows = [(i, noisy(rng.randint(40, 400)) if i % 5 == 0 else prose(rng, rng.randint(40, 400)), "en", "mixed", 1, 1) for i in range(300)]
    rows += [(i, noisy(rng.randint(40, 400)), "en", "tables", 1, 1) for i in range(300, 400)]
    rows += [(400, None, None, None, 1, 1), (401, "", "en", "mixed", 1, 1), (402, "same words " * 50, "en", "mixed", 1, 1), (403, prose(rng, 100), None, None, 1, 1)]
    rows += [rows[1], rows[1]]
    got = quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = dict((i, t) for i, t, *_ in rows)[r.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(text)
        assert r.base_failed == (r.doc_id in (400, 401, 402))
        assert r.kept == (not r.base_failed and not (r.doc_id < 300 and r.doc_id % 5 == 0)), r


def test_estimate_equals_the_core_of_normal_points(spark):
    rng = np.random.default_rng(1)
    covariance = np.diag([4.0, 1, 2, 3, 5]) + 0.8
    good = rng.multivariate_normal([1, 2, 3, 4, 5], covariance, 8000)
    bad = rng.normal(60, 1, (1500, 5))
    points = spark.createDataFrame([("k", p.tolist()) for p in np.vstack([good, bad])], "kind string, point array<double>")
    model = module.robust_models(points).first()
    assert np.abs(np.array(model.centre) - [1, 2, 3, 4, 5]).max() < 0.2
    found = np.linalg.inv(np.array(model.inverse).reshape(5, 5))
    assert 0.8 < np.linalg.det(found) ** 0.2 / np.linalg.det(covariance) ** 0.2 < 1.6


def test_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).collect() == []
