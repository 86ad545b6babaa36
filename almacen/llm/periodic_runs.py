"""Periodic runs of words: stretches such as a chorus or a stuck template that repeat themselves.

A run is a stretch of words with smallest period q (words q apart are the same) that is at least
``LEAST`` words and ``TIMES`` periods long and that no neighbouring word extends. Periods below
``DIRECT`` are found by comparing the text with itself at each lag. Longer ones are found by scale,
from q to 2q: every position stands for the hash of the 2q words that start there, and only the
smallest of any q neighbouring hashes are kept. Inside a run the kept positions repeat one period
apart, so neighbours with equal hashes give a place and a lag, which are then extended word by word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from almacen.llm.shared import slices

LEAST, TIMES = 6, 4
#: Periods below this power of two are found by comparing at each lag.
DIRECT = 16

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
FOUND = StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])


def _is_power(unit: np.ndarray) -> bool:
    """Whether ``unit`` is a shorter stretch repeated, so that its length is no smallest period."""
    rest, factor, n = len(unit), 2, len(unit)
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            short = n // factor
            if (unit[short:] == unit[:-short]).all():
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common at their start."""
    most, done, step = min(len(a), len(b)), 0, 64
    while done < most:
        end = min(done + step, most)
        apart = a[done:end] != b[done:end]
        if apart.any():
            return done + int(apart.argmax())
        done, step = end, 2 * step
    return most


def _at_lag(words: np.ndarray, lag: int) -> Iterator[tuple[int, int]]:
    """``start, length`` of every stretch that is long enough for a run of period ``lag``."""
    same = np.zeros(max(len(words) - lag, 0) + 2, bool)
    same[1:-1] = words[lag:] == words[:-lag]
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2] + lag
    enough = lengths >= max(LEAST, TIMES * lag)
    return zip(starts[enough].tolist(), lengths[enough].tolist(), strict=True)


def _window(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``width`` values, a power of two."""
    step = 1
    while step < width:
        values, step = pick(values[:-step], values[step:]), 2 * step
    return values


def _seeds(words: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags from ``scale`` to twice that, by lag, at which the text may repeat itself."""
    grams, width = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while width < 2 * scale:
        grams = (grams[:-width] ^ (grams[:-width] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + grams[width:]
        width *= 2
    grams ^= grams >> np.uint64(29)
    least = _window(grams, scale, np.minimum)
    edge = np.zeros(scale - 1, np.uint64)
    kept = np.flatnonzero(grams == _window(np.concatenate([edge, least, edge]), scale, np.maximum))
    kept = kept[np.argsort(grams[kept], kind="stable")]
    lags = kept[1:] - kept[:-1]
    seeds = (grams[kept[1:]] == grams[kept[:-1]]) & (lags >= scale) & (lags < 2 * scale)
    places, lags = kept[:-1][seeds], lags[seeds]
    order = np.lexsort((places, lags))
    return places[order], lags[order]


def find_runs(words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as ``start, length, period``, by start. ``words`` holds one number per distinct
    word; texts follow each other, each closed by a number that occurs nowhere else. ``ends``
    gives the places of these closing numbers."""
    found = [(start, n, lag) for lag in range(1, DIRECT) for start, n in _at_lag(words, lag)]
    sizes, places, scale = np.diff(ends, prepend=-1), np.arange(len(words)), DIRECT
    found = [(start, n, lag) for start, n, lag in found if not _is_power(words[start : start + lag])]
    while True:
        long = sizes > TIMES * scale
        if not long.any():
            return sorted(found, key=lambda run: (run[0], run[2]))
        kept = np.repeat(long, sizes)
        words, places, sizes = words[kept], places[kept], sizes[long]
        last, reach = 0, 0
        for at, lag in zip(*(a.tolist() for a in _seeds(words, scale)), strict=True):
            if lag == last and at < reach:
                continue
            back = _agreeing(words[:at][::-1], words[: at + lag][::-1])
            last, reach = lag, at + _agreeing(words[at:], words[at + lag :])
            n = reach - at + back + lag
            if n >= TIMES * lag and not _is_power(words[at : at + lag]):
                found.append((int(places[at - back]), n, lag))
        scale *= 2


def _each(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    known: dict[bytes, int] = {}
    split = [text.split() for text in texts]  # on bytes: at space, tab to carriage return, and nowhere else
    ends = np.cumsum([len(words) + 1 for words in split]) - 1
    numbers = np.empty(int(ends[-1]) + 1, np.int64)
    start = 0
    for i, words in enumerate(split):
        numbers[start : start + len(words)] = [known.setdefault(word, len(known)) for word in words]
        start += len(words) + 1
        numbers[start - 1] = -1 - i
    by_text: dict[int, list[tuple[int, int, int]]] = {}
    runs = find_runs(numbers, ends)
    for (at, n, period), i in zip(runs, np.searchsorted(ends, [r[0] for r in runs]).tolist(), strict=True):
        by_text.setdefault(i, []).append((at - int(ends[i]) + len(split[i]), n, period))
    for i, words in enumerate(split):
        own = by_text.get(i, [])
        if own:
            kept = np.ones(len(words), bool)
            for at, n, period in own:
                kept[at + period : at + n] = False
            words = [words[k] for k in np.flatnonzero(kept).tolist()]
        yield own, b" ".join(words).decode()


def _in_batch(batch: pa.Array) -> pa.Array:
    kind = to_arrow_type(FOUND)
    parts = [pa.array(_each(part.cast(pa.binary()).to_pylist()), kind) for part in slices(batch)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


_in_batch.__annotations__ = {"batch": pa.Array, "return": pa.Array}


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed`` per document: its runs (``start`` as a word number, ``length``
    and ``period`` in words) by start, then period, and its words joined by single spaces, without
    those that repeat a run's first period.

    Words are what space, tab to carriage return separate. A null text counts as empty and has no
    runs. Repeated rows get a row each; an empty table gives an empty result. A task holds some
    megabytes of texts at a time, or one longer text.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    found = docs.select(F.col(doc_id).alias("doc_id"), F.arrow_udf(_in_batch, FOUND)(whole).alias("found"))
    return found.select("doc_id", "found.*")


def digests(found: DataFrame) -> DataFrame:
    """What :func:`periodic_runs` found in fixed-size columns: the number of runs, the one with most
    periods (then the first, then the shortest period), and SHA-256 digests of all runs and of the
    collapsed text."""
    ranked = "struct(r.length / r.period AS most, -r.start AS first, -r.period AS short, r.start, r.length, r.period)"
    best = F.expr(f"array_max(transform(runs, r -> {ranked}))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
