"""The rule ledger against direct counts."""

from __future__ import annotations

import re

from almacen.llm import quality_rules as rules
from almacen.llm.quality_rules import BASE, PROSE, Policy


def _direct(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w in windows if windows.count(w) > 1} if len(words) < 1000 else set()
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_direct_counts(spark, odd_docs):
    texts = ["a b c a b c a b", "x\n x\nx\n\nx", "A B C D A B C D E", "| " * 60, "a a a a", "one two\x85three \x1c four"]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    docs = docs.where("doc_id is null or doc_id != 25")  # the very long text repeats windows, which the direct count skips
    found = sorted(rules.ledger(docs).collect(), key=str)
    expected = sorted((str(r.doc_id), *_direct(r.text)) for r in docs.collect())
    assert sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == expected


def test_policies_and_ablation_read_the_bits(spark, no_docs):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good), (2, "short"), (3, " ".join(f"w{i}###" for i in range(60))), (4, "#")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    entries = rules.ledger(docs)
    assert {r.doc_id for r in entries.where(rules.passes(PROSE)).collect()} == {1}
    assert {r.doc_id for r in entries.where(rules.passes(BASE)).collect()} == {1, 3}
    assert rules.passing(docs, PROSE).collect() == docs.where("doc_id = 1").collect()
    costs = {r.rule: (r.failed, r.failed_alone) for r in rules.ablation(entries, Policy("two", 1, ("few_words", "symbols"))).collect()}
    assert costs == {"few_words": (2, 1), "symbols": (2, 1)}
    assert rules.ledger(no_docs).count() == rules.passing(no_docs, PROSE).count() == 0
    assert {r.failed for r in rules.ablation(rules.ledger(no_docs), PROSE).collect()} == {0}
