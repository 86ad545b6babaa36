"""Quality rules kept as a ledger: measure once, decide as often as needed.

``ledger`` reads every text once and stores, per document, what was measured and one bit per
rule that failed. A policy is a named, versioned set of rules; applying it, comparing versions
and asking what each rule costs only read the ledger's bits.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from almacen.llm.shared import each_text

#: Each rule's name and the condition, over the measurements, under which a text fails it. A
#: rule's place is its bit, so new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "symbols": "n_symbols > 0.3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_upper > word_chars",
}

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper")


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a text passes if it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
PROSE = Policy("prose", 1, tuple(RULES))


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words inside a window of ``width`` words that the text holds more than once."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered, free_from = 0, 0
    for start, window in enumerate(windows):
        if window in often:
            covered += start + width - max(start, free_from)
            free_from = start + width
    return covered


@each_text(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measured(text: str) -> tuple[int, ...]:
    words = text.encode().split()  # on bytes this splits at space, tab to carriage return, and nowhere else
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        0 if text.islower() else len(text.encode()) - len(text.encode().translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    )


def _failed(measured: str) -> Column:
    """The bits of the rules that the struct column ``measured`` fails."""
    bits = " + ".join(f"if({fails}, {1 << i}, 0)" for i, fails in enumerate(RULES.values()))
    return F.expr(re.sub(r"[a-z_]*n_\w+|word_chars", rf"{measured}.\g<0>", bits)).cast("long")


def ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the :data:`MEASURES` of its whole text, and ``failed``,
    with bit i set if it fails the i-th of :data:`RULES`.

    A null text counts as empty, and an empty text fails only for its few words. Repeated rows are
    measured each; an empty table gives an empty ledger.
    """
    measured = docs.select(F.col(doc_id).alias("doc_id"), _measured(text).alias("m"))
    return measured.select("doc_id", "m.*", _failed("m").alias("failed"))


def passing(docs: DataFrame, policy: Policy, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose texts pass ``policy``. A null text
    counts as empty; repeated rows are judged each; an empty table stays empty."""
    measured = docs.select(F.struct("*").alias("doc"), _measured(text).alias("m"))
    return measured.where(passes(policy, _failed("m"))).select("doc.*")


def passes(policy: Policy, failed: Column | None = None) -> Column:
    """Whether the bits ``failed`` (a ledger's column of that name) pass ``policy``."""
    return (F.col("failed") if failed is None else failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of ``policy`` costs, from the ledger alone: the documents that fail it, and
    those that fail nothing else and would pass without it. Returns ``policy, version, rule,
    failed, failed_alone``; zeros for an empty ledger."""
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    bit = {rule: 1 << list(RULES).index(rule) for rule in policy.rules}
    sums = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(b)) != 0, F.col("n"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == b, F.col("n"))), F.lit(0)).alias("failed_alone"),
        )
        for rule, b in bit.items()
    ]
    return patterns.agg(F.array(*sums).alias("rules")).select(
        F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"), F.inline("rules")
    )
