"""Ranked search against scores of every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

from almacen.llm import ranked_search
from tests.llm.conftest import sentence


def _terms(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _direct(docs, queries, k):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n_docs, n_all = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    for query_id, text in queries:
        scored = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n_docs // n_all
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(_terms(text)) & set(c)
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        yield from ((query_id, i, doc_id, -s) for i, (s, _, doc_id) in enumerate(sorted(scored)[:k], 1))


def test_search_matches_scores_of_all_documents(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK", 2000)  # several blocks
    more = spark.createDataFrame([(1000 + i, sentence(i % 90, 5 + i % 40)) for i in range(400)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(more)
    queries = [(1, sentence(3)), (2, "WORD12 word12 Ünïcode 日本語"), (3, None), (4, ""), (5, "unheard-of"), (6, sentence(7, 300)), (None, "same")]
    found = ranked_search.search(docs, spark.createDataFrame(queries + [(2, "same")], "item_id int, text string"), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    queries[1] = (2, queries[1][1] + " same")
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, _direct([tuple(r) for r in docs.collect()], queries, 7)))


def test_large_sets_of_queries_take_several_passes(spark, monkeypatch):
    docs = spark.createDataFrame([(i, sentence(i, 30)) for i in range(60)], "doc_id long, text string")
    queries = spark.createDataFrame([(i, sentence(i, 10)) for i in range(20)], "item_id long, text string")
    whole = sorted(ranked_search.search(docs, queries).collect())
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 500)
    assert len(whole) >= 20 and sorted(ranked_search.search(docs, queries).collect()) == whole


def test_search_of_empty_tables(spark, no_docs):
    queries = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert ranked_search.search(no_docs, queries).count() == 0
    assert ranked_search.search(queries.selectExpr("item_id doc_id", "text"), queries.limit(0)).count() == 0
