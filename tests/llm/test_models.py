"""Fitted models on held-out rows, and token counts against every segmentation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from almacen.llm import quality_model, token_counts, toxicity
from tests.llm.conftest import sentence

HARSH = ["vile", "rotten", "awful", "nasty", "foul"]  # stand-ins for insults, made up for the test


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up texts: a third hold harsh words, the more the higher the grade; a fifth are junk."""
    rows, grades = [], []
    for i in range(900):
        words = sentence(i, 40 + i % 100).split()
        grade = 1 + i // 3 % 3 if i % 3 == 0 else 0
        for k in range(2 * grade - 1 if grade else 0):
            words.insert((i * 7 + k * 11) % len(words), HARSH[(i + k) % 5])
        rows.append((i, " ".join(w + "$$$" * (i % 5 == 0) for w in words)))
        grades.append((i, grade, int(grade > 0), int(i % 5 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(grades, "doc_id long, grade int, toxic int, quality int")


def test_severity_rises_with_the_grade_on_rows_not_fitted(rated, odd_docs, no_docs):
    docs, labels = rated
    found = {r.doc_id: r for r in toxicity.severity(docs, labels.where("doc_id < 600"), label="grade").collect()}
    rest = [r for r in labels.collect() if r.doc_id >= 600]
    assert np.mean([found[r.doc_id].toxic == (r.grade > 0) for r in rest]) > 0.97
    means = [np.mean([found[r.doc_id].severity for r in rest if r.grade == g]) for g in range(4)]
    assert means == sorted(means) and means[0] < 0.2 and means[3] > 2
    plain = {r.doc_id: r for r in toxicity.severity(docs, labels.where("doc_id < 600")).collect()}
    assert np.mean([plain[r.doc_id].toxic == (r.grade > 0) for r in rest]) > 0.97
    odd = toxicity.severity(odd_docs, labels).collect()
    assert len(odd) == odd_docs.count() and not any(r.toxic for r in odd)
    assert toxicity.severity(no_docs, labels).count() == 0
    assert not any(r.toxic for r in toxicity.severity(odd_docs, labels.limit(0)).collect())


def test_thresholds_rise_and_share_weights():
    texts = [np.array([1] * (g > 0) + [2] * (g > 1) + [9]) for g in (0, 1, 2) for _ in range(30)]
    model = toxicity.fit(texts, np.repeat([0, 1, 2], 30))
    assert model.thresholds == sorted(model.thresholds) and model.weights[1] > 0 and model.weights[2] > 0
    one, two = model.above([1, 9]), model.above([1, 2, 9])
    assert one[0] > 0.5 > one[1] and two[1] > 0.5


def test_quality_is_learned_from_documents_outside_the_held_out_part(rated, odd_docs, no_docs):
    docs, labels = rated
    held_out = F.col("doc_id") % 4 == 2
    found = {r.doc_id: r for r in quality_model.quality(docs, labels, held_out).collect()}
    rest = [r for r in labels.collect() if found[r.doc_id].held_out]
    assert len(rest) == 225 and np.mean([(found[r.doc_id].score >= 0.5) == r.quality for r in rest]) > 0.97
    odd = quality_model.quality(odd_docs, labels, held_out).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality_model.quality(no_docs, labels, held_out).count() == 0
    assert quality_model.quality(odd_docs, labels.limit(0), held_out).count() == odd_docs.count()


def test_slopes_match_small_changes_of_the_weights():
    chance = np.random.default_rng(3)
    x, starts, y = chance.normal(size=(9, quality_model.FEATURES)), np.array([0, 2, 5]), np.array([0.0, 1.0, 1.0])
    model = quality_model.Model(width=4)

    def loss():
        p = model._forward(x, starts)[0]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    slopes = model._slopes(x, starts, y)
    for name, weights in model.weights.items():
        at = (0,) * weights.ndim
        before, weights[at] = weights[at], weights[at] + 1e-5
        up = loss()
        weights[at] = before - 1e-5
        down = loss()
        weights[at] = before
        assert slopes[name][at] == pytest.approx((up - down) / 2e-5, abs=1e-6), name


PIECES = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2, "ba": -4.1, "aba": -6.0, "▁ab": -5.0, "abab": -6.4}


def _every_segmentation(text):
    """The best score of a text and its tokens, trying all ways to cut it."""
    if not text:
        return 0.0, 0
    best = (token_counts.BYTE * len(text[0].encode()), -len(text[0].encode()))
    rest = _every_segmentation(text[1:])
    found = [(best[0] + rest[0], len(text[0].encode()) + rest[1])]
    for n in range(1, len(text) + 1):
        if text[:n] in PIECES:
            score, tokens = _every_segmentation(text[n:])
            found.append((PIECES[text[:n]] + score, 1 + tokens))
    return max(found, key=lambda f: f[0])


def test_token_counts_match_the_best_of_all_segmentations(spark, odd_docs, no_docs, monkeypatch):
    words = ["a", "ab", "aba", "abab", "ababab", "bbb", "aé", "é", "日a", "babaab"]
    expected = [_every_segmentation("▁" + w)[1] for w in words]
    assert list(map(token_counts.WordCounts(PIECES).__getitem__, map(str.encode, words))) == expected
    for limit, value in (("NODES", 2), ("LONG", 3)):
        monkeypatch.setattr(token_counts, limit, value)
        assert list(map(token_counts.WordCounts(PIECES).__getitem__, map(str.encode, words * 2))) == expected * 2
    docs = spark.createDataFrame([(1, " ".join(words)), (2, None)], "doc_id long, text string")
    assert {tuple(r) for r in token_counts.token_counts(docs, PIECES).collect()} == {(1, len(words), sum(expected)), (2, 0, 0)}
    assert token_counts.token_counts(odd_docs, PIECES).count() == odd_docs.count()
    assert token_counts.token_counts(no_docs, PIECES).count() == 0
