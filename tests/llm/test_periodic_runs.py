"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np

from almacen.llm import periodic_runs
from almacen.llm.queries import repeated_stretches


def _direct(words):
    """Every run, from the definition: the smallest period of each stretch that cannot grow."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(q, len(words) + 1):
            if at == len(words) or words[at] != words[at - q]:
                stretch = words[start:at]
                if len(stretch) >= max(6, 4 * q) and all(stretch[r:] != stretch[:-r] for r in range(1, q)):
                    found.append((start, len(stretch), q))
                start = at - q + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _made_up(chance):
    """Words of a small vocabulary with stretches that repeat, some of them inside others."""
    words = []
    while len(words) < chance.randrange(1, 700):
        unit = [f"w{chance.randrange(chance.choice([1, 2, 50]))}" for _ in range(chance.choice([1, 2, 3, 7, 15, 16, 17, 31, 32, 40, 70]))]
        if chance.random() < 0.3:
            unit = unit * chance.randrange(2, 6) + ["end"]
        long = unit * chance.randrange(1, 7)
        words += long[: len(long) - chance.randrange(len(unit))]
    return words


def _collapsed(words, runs):
    again = {i for start, n, q in runs for i in range(start + q, start + n)}
    return " ".join(w for i, w in enumerate(words) if i not in again)


def test_runs_match_a_direct_search():
    chance = random.Random(5)
    texts = [_made_up(chance) for _ in range(300)]
    found = list(periodic_runs._each([" ".join(t).encode() for t in texts]))
    longest = 0
    for words, (runs, collapsed) in zip(texts, found, strict=True):
        assert runs == _direct(words)
        assert collapsed == _collapsed(words, runs)
        longest = max([longest, *(q for _, _, q in runs)])
    assert longest >= 64


def test_long_runs_in_a_long_text():
    chance = np.random.default_rng(1)
    unit = chance.integers(0, 1000, 5000)
    words = np.concatenate([chance.integers(0, 1000, 7001), np.tile(unit, 5)[:-3], chance.integers(1001, 2000, 100), [-1]])
    (run,) = periodic_runs.find_runs(words, np.array([len(words) - 1]))
    assert run[2] == 5000 and abs(run[0] - 7001) < 3 and 24_997 <= run[1] < 25_003


def test_runs_of_odd_documents(spark, odd_docs, no_docs):
    extra = spark.createDataFrame([(100, "a b " * 4 + "é\x85 é\x85 é\x85 é\x85\né\x85\té\x85"), (101, "x " * 5)], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(odd_docs.select("doc_id", "text").union(extra)).collect()}
    assert len(found) == odd_docs.select("doc_id").distinct().count() + 2
    assert [tuple(r) for r in found[100].runs] == [(0, 8, 2), (8, 6, 1)] and found[100].collapsed == "a b é\x85"
    assert found[101].runs == [] and found[101].collapsed == "x x x x x"
    assert found[20].runs == [] and found[20].collapsed == "" and found[22].collapsed == ""
    assert periodic_runs.periodic_runs(no_docs).count() == 0


def test_digests_name_the_run_with_most_periods(spark):
    import hashlib

    rows = [(1, "a b " * 4 + "c " * 6 + "d " * 6), (2, "no runs here"), (3, None)]
    found = {r.doc_id: r for r in repeated_stretches(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1])[1:6] == (3, 8, 6, 1, 6000)
    assert found[1].runs_sha256 == sha("0,8,2\n8,6,1\n14,6,1\n") and found[1].collapsed_sha256 == sha("a b c d")
    assert tuple(found[2]) == (2, 0, None, None, None, None, sha(""), sha("no runs here"))
    assert found[3].collapsed_sha256 == sha("")
