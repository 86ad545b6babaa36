"""Web addresses judged by stated and learned rules."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from almacen.llm import url_filter
from almacen.llm.queries import STATED_RULES


def test_stated_rules_fit_hosts_below_and_paths_that_start_alike(spark):
    rows = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"),
        "https://www.Example.net/en/1?q=/de/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "https://x.example.com/de/5#a": ("x.example.com", "/de/5", "example.com/de/", "block"),
        "https://b.org/fr/?x": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=http://b.org/fr/": ("a.net", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "://\n/\n": ("\n", "/\n", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u, "clash") for u in rows], "url string, host string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged(urls, STATED_RULES, []).collect()}
    assert found == rows


def test_learned_rules_meet_support_and_confidence(spark):
    # Made-up addresses: only shops' sale pages are unwanted, but for one in ten.
    rows = [
        (f"https://{('shop', 'news')[i % 2]}{i % 7}.example.com/{('sale', 'info', 'x')[i % 3]}/{i}", i % 2 == 0 and i % 3 == 0 and i % 10 != 0)
        for i in range(900)
    ]
    rows = [(u.replace("shop", "shop."), bad) for u, bad in rows]
    labelled = spark.createDataFrame([*rows, *rows[:300], (None, True), ("http://a.example.org/", None)], "url string, unwanted boolean")
    learned = url_filter.learned_rules(labelled, support=0.01, confidence=0.75)
    parts = {u: set(p) for u, p in spark.createDataFrame(rows, "url string, b boolean").select("url", url_filter.parts("url")).collect()}
    held, bad = Counter(), Counter()
    for url, unwanted in dict(rows).items():
        own = sorted(parts[url])
        for n in range(1, len(own) + 1):
            for some in combinations(own, n):
                held[some] += 1
                bad[some] += unwanted
    assert {tuple(r) for r in learned} == {s for s in held if bad[s] >= 20 and bad[s] >= 0.75 * held[s]}
    assert ["/sale", "shop."] in learned
    judged = url_filter.judged(spark.createDataFrame(rows, "url string, b boolean"), {}, learned)
    assert all((r.verdict == "block") == ({"/sale", "shop."} <= parts[r.url]) for r in judged.collect())
    assert url_filter.learned_rules(labelled.limit(0)) == [] == url_filter.learned_rules(labelled.where(~F.col("unwanted")))
