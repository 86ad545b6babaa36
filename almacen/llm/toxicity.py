"""Severity of toxic language by cumulative-link ordinal regression.

A text's grade is above k with probability sigmoid(w . x - t_k): one set of word weights w for all
grades and one threshold t_k for each, in rising order. Words come in as present or not, and an L1
penalty leaves weights only on those that tell. The score is the expected grade.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from almacen.llm.labels import labelled
from almacen.llm.shared import each_text

WORD = re.compile(r"[^\W\d_]+")
BITS = 22


def word_numbers(text: str) -> list[int]:
    """The distinct words of a text, in lower case, as numbers below 2 ** BITS."""
    return [xxhash.xxh32_intdigest(w.encode()) >> (32 - BITS) for w in set(WORD.findall(text.lower()))]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Severity:
    """Fitted weights by word number, and the thresholds between grades."""

    weights: dict[int, float]
    thresholds: list[float]

    def above(self, words: list[int]) -> list[float]:
        """The probabilities that the grade is above 0, above 1, and so on."""
        score = sum(self.weights.get(w, 0.0) for w in words)
        return _sigmoid(score - np.array(self.thresholds)).tolist()


def fit(texts: list[np.ndarray], grades: np.ndarray, penalty: float = 2e-4, steps: int = 400, least: int = 3) -> Severity:
    """Fit by accelerated proximal gradient steps. Words in fewer than ``least`` texts get no weight;
    without texts of two grades every text is of the only one known."""
    top = int(grades.max(initial=0))
    if not top or not len(grades):
        return Severity({}, [30.0])
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    known, column, often = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    used = (often >= least)[column]
    rows, column = rows[used], column[used]
    over = grades[:, None] > np.arange(top)
    share = np.clip(over.mean(0), 1e-3, 1 - 1e-3)
    w, cuts = np.zeros(len(known)), np.log(1 / share - 1)
    ahead, ahead_cuts, momentum = w, cuts, 1.0
    # A step of 1 over a bound of the curvature, which frequent words dominate; scaled by word.
    scale = 4 / (1 + np.bincount(column, minlength=len(known)) / len(texts) * np.bincount(rows).mean()) / top
    for _ in range(steps):
        gap = over - _sigmoid(np.bincount(rows, ahead[column], len(texts))[:, None] - ahead_cuts)
        slope = np.bincount(column, gap.sum(1)[rows], len(known)) / len(texts)
        moved = ahead + scale * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - scale * penalty, 0)
        new_cuts = np.maximum.accumulate(ahead_cuts - gap.mean(0))
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, ahead_cuts = new + (momentum - 1) / after * (new - w), new_cuts + (momentum - 1) / after * (new_cuts - cuts)
        w, cuts, momentum = new, new_cuts, after
    return Severity({int(known[i]): float(w[i]) for i in np.flatnonzero(w)}, cuts.tolist())


def graded(texts: list[np.ndarray], toxic: np.ndarray, bounds: tuple[int, ...] = (2, 4)) -> np.ndarray:
    """Grades for texts only known to be toxic or not: 0 if not, else 1 and one more for each of
    ``bounds`` that the number of their telling words reaches. Words tell if a model of the plain
    labels gives them at least half its largest weight."""
    weights = fit(texts, toxic.astype(int)).weights
    telling = np.array([k for k, v in weights.items() if v >= max(weights.values()) / 2], np.int64)
    found = np.array([np.isin(t, telling).sum() for t in texts])
    return np.where(toxic > 0, 1 + sum((found >= b).astype(int) for b in bounds), 0)


def severity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", most: int = 10_000
) -> DataFrame:
    """``doc_id, severity, grade, toxic`` per document: the expected grade, the likeliest side of each
    threshold as a whole grade, and whether that is above 0.

    The model is fitted on ``most`` labelled documents at most. A ``label`` above 1 is taken as a
    grade; labels of 0 and 1 get grades from :func:`graded`. A null text counts as empty. Repeated
    rows are scored each; an empty table gives an empty result, and without labels nothing is toxic.
    """
    sample = labelled(docs, labels, label, each_text(ArrayType(IntegerType()))(word_numbers)(text), most, doc_id)
    texts = [np.array(t, np.int64) for t in sample.column("features").to_pylist()]
    marks = sample.column("label").to_numpy().astype(int)
    model = fit(texts, marks if marks.max(initial=0) > 1 else graded(texts, marks) if len(texts) else marks)
    above = each_text(ArrayType(DoubleType()))(lambda t: model.above(word_numbers(t)))
    scored = docs.select(F.col(doc_id).alias("doc_id"), above(text).alias("above"))
    grade = F.size(F.filter("above", lambda p: p >= 0.5))
    return scored.select(
        "doc_id", F.aggregate("above", F.lit(0.0), lambda a, p: a + p).alias("severity"), grade.alias("grade"), (grade > 0).alias("toxic")
    )
