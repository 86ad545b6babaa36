"""Text quality by attention-based multiple-instance learning.

Labels say whether a whole document is good, not where. A document is a bag of passages: each is
encoded from how it is written, gated attention weighs them, and the weighted mean is scored. Label
errors flow back through the attention, which so learns which passages matter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from almacen.llm.labels import labelled
from almacen.llm.shared import each_text

#: Words in a passage, and the numbers that describe one.
PASSAGE, FEATURES = 64, 14
LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
CLASSES = [bytes(range(65, 91)), b"0123456789", b"#*$%&|<>", b".,;:", b"!?", b"'\"()[]{}-_/\\@+=~^`"]


def passages(text: str) -> list[float]:
    """The features of all passages of a text, one after the other; an empty text is one passage."""
    words, found = text.encode().split(), []
    seen: set[tuple[bytes, ...]] = set()
    for at in range(0, max(len(words), 1), PASSAGE):
        some = words[at : at + PASSAGE]
        joined, n = b"".join(some), max(len(some), 1)
        size = max(len(joined), 1)
        known = len(seen)
        seen.update(zip(some, some[1:], some[2:], strict=False))
        repeats = max(len(some) - 2, 0) - (len(seen) - known)
        ends = bytes([w[-1] for w in some])
        found += [
            *(len(joined) - len(joined.translate(None, c)) for c in CLASSES),
            len(joined.translate(None, LETTERS)) / size * n,
            len(set(some)),
            repeats,
            len(ends) - len(ends.translate(None, b".,;:!?")),
            len(set(ends)),
            len([w for w in some if len(w) < 3]),
            n * min(size / n, 20) / 10,
            len(some) * n / PASSAGE,
        ]
        found[-FEATURES:] = [x / n for x in found[-FEATURES:]]
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Model:
    """Passage encoder, gated attention and document score, fitted by Adam on a few bags at a time."""

    def __init__(self, width: int = 16, seed: int = 0):
        chance = np.random.default_rng(seed)
        self.mean, self.spread = np.zeros(FEATURES), np.ones(FEATURES)
        shapes = {"encode": (FEATURES, width), "tanh": (width, width), "gate": (width, width), "attend": (width,), "score": (width,)}
        self.weights = {k: chance.normal(0, shape[0] ** -0.5, shape) for k, shape in shapes.items()}
        self.weights |= {"encode_bias": np.zeros(width), "score_bias": np.zeros(1)}

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        w, sizes = self.weights, np.diff(np.append(starts, len(x)))
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        a = np.exp(np.clip((t * g) @ w["attend"], -30, 30))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return _sigmoid(z @ w["score"] + w["score_bias"]), h, t, g, a, z, sizes

    def _slopes(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, (p, h, t, g, a, z, sizes) = self.weights, self._forward(x, starts)
        dp = (p - y) / len(y)
        dz = np.repeat(dp[:, None] * w["score"], sizes, 0)
        da = (dz * h).sum(1)
        ds = a * (da - np.repeat(np.add.reduceat(a * da, starts), sizes))
        dt, dg = ds[:, None] * w["attend"] * g * (1 - t**2), ds[:, None] * w["attend"] * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - h**2)
        return {
            "encode": x.T @ dh,
            "encode_bias": dh.sum(0),
            "tanh": h.T @ dt,
            "gate": h.T @ dg,
            "attend": (t * g).T @ ds,
            "score": z.T @ dp,
            "score_bias": dp.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], y: np.ndarray, steps: int = 1_500, batch: int = 64, rate: float = 0.02, decay: float = 1e-4) -> Model:
        """Each step takes the next ``batch`` bags in random order, so its arrays stay small."""
        if not len(y):
            return self
        x = np.concatenate(bags)
        self.mean, self.spread = x.mean(0), x.std(0) + 1e-3
        bags, chance, order = [(b - self.mean) / self.spread for b in bags], np.random.default_rng(0), np.zeros(0, int)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            if not len(order):
                order = chance.permutation(len(y))
            taken, order = order[:batch], order[batch:]
            some = [bags[i] for i in taken]
            slopes = self._slopes(np.concatenate(some), np.cumsum([0, *map(len, some[:-1])]), y[taken])
            pace = rate * (1 - (step - 1) / steps)
            for k, slope in slopes.items():
                slope = slope + decay * self.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] = self.weights[k] - pace * move
        return self

    def score(self, bag: np.ndarray) -> float:
        return float(self._forward((bag - self.mean) / self.spread, np.zeros(1, int))[0][0])


def quality(
    docs: DataFrame, labels: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", label: str = "quality", most: int = 8_000
) -> DataFrame:
    """``doc_id, held_out, score`` per document: how likely its ``label`` is 1, by its text alone.

    The model is fitted on ``most`` labelled documents at most, none of them ``held_out`` (a condition
    on the identifier). A null text counts as empty, and an empty one is scored like any other.
    Repeated rows are scored each; an empty table gives an empty result, and without labels scores say
    nothing.
    """
    sample = labelled(docs, labels.where(~held_out), label, each_text(ArrayType(FloatType()))(passages)(text), most, doc_id)
    bags = [np.array(b).reshape(-1, FEATURES) for b in sample.column("features").to_pylist()]
    model = Model().fit(bags, sample.column("label").to_numpy().astype(float))
    score = each_text(DoubleType())(lambda t: model.score(np.array(passages(t), np.float32).reshape(-1, FEATURES)))
    return docs.select(F.col(doc_id).alias("doc_id"), held_out.alias("held_out"), score(text).alias("score"))
