"""Small document tables that tests build, odd rows included."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int, kept string, shard int, _id string, _hash int, _label int, _labelled int, doc int"

PROSE = "The river kept its course through the old town while people walked along the quiet banks in spring and talked about"


def sentence(i: int, words: int = 60) -> str:
    """Made-up prose that differs from row to row."""
    return " ".join(f"word{(i * 7919 + j * j * 31 + j) % 5003}" for j in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and very long texts, ties, repeated rows and columns named
    like those that operators add."""
    rows = [(i, sentence(i), "en", f"s{i % 3}", None, "x", 1, "k", 9) for i in range(20)]
    rows += [
        (20, None, None, None, None, None, None, None, None),
        (21, "", "en", "s0", 0, "x", 1, "k", 9),
        (22, " \t\n", "en", None, 3, "x", 1, "k", 9),
        (23, sentence(3), "en", "s1", 0, "x", 1, "k", 9),
        (24, sentence(3) + " ", "en", "s1", 0, "x", 1, "k", 9),
        (25, sentence(99, 60_000), "en", "s2", 0, "x", 1, "k", 9),
        (26, "Ünïcode   日本語 𝔘 é ### <b>", "de", "é", 0, "x", 1, "k", 9),
        (27, "same", "en", "s0", 0, "x", 1, "k", 9),
        (27, "same", "en", "s0", 0, "x", 1, "k", 9),
        (None, sentence(50), "en", "s0", 0, "x", 1, "k", 9),
    ]
    return spark.createDataFrame([(*row, "x", 1, 1, 1, 1) for row in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
