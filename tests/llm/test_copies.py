"""Exact and near copies against direct comparison of all texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash

from almacen.llm import exact_copies, near_copies
from almacen.llm.components import smallest_reachable
from tests.llm.conftest import sentence


def _bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_copies_match_direct_grouping(odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[_bare(r.text)].append((-len(r.text or ""), r.doc_id is None, r.doc_id or 0, r.doc_id))
    found = exact_copies.copy_groups(odd_docs, runs=7, fan_in=2).collect()
    assert len(found) == len(rows)
    by_hash = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    for r in found:
        group = by_hash[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min(group)[3], len(group))
    assert sum(r.kept for r in found) == len(groups)
    assert {r.doc_id: r.keep_id for r in found if r.doc_id in (3, 23, 24)} == dict.fromkeys((3, 23, 24), 24)


def test_one_document_of_equal_texts_stays_with_all_columns(odd_docs, no_docs):
    left = exact_copies.without_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert left.count() == len({_bare(r.text) for r in odd_docs.select("text").collect()})
    assert exact_copies.without_copies(no_docs).count() == exact_copies.copy_groups(no_docs).count() == 0


def _fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(w, 42) for w in windows]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_comparison_of_all_pairs(spark, odd_docs):
    edited = [(1000 + i, sentence(i % 8, 400).replace("word1", "Word2", i % 5)) for i in range(60)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(edited, "doc_id long, text string"))
    rows = docs.collect()
    prints = [_fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r.doc_id for r, h in zip(rows, group, strict=True) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = sorted((r.doc_id or -1, f"{p:016x}", smallest[g] if smallest[g] is not None else -1) for r, p, g in zip(rows, prints, group, strict=True))
    found = near_copies.near_copy_groups(docs).collect()
    assert sorted((r.doc_id if r.doc_id else -1 if r.doc_id is None else -1, r.fingerprint, -1 if r.component_id is None else r.component_id) for r in found) == expected


def test_near_copies_leave_one_of_each_group(odd_docs, no_docs):
    groups = near_copies.near_copy_groups(odd_docs).collect()
    left = near_copies.without_near_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted(r.doc_id for r in groups if r.doc_id is not None and r.doc_id == r.component_id)
    assert near_copies.near_copy_groups(no_docs).count() == near_copies.without_near_copies(no_docs).count() == 0


def test_near_copies_are_dropped_by_row_not_by_identifier(spark):
    edited = sentence(1, 400) + " end"
    assert (_fingerprint(edited) ^ _fingerprint(sentence(1, 400))).bit_count() <= 3
    rows = [(1, sentence(1, 400)), (2, edited), (2, sentence(2, 400)), (None, sentence(3, 400)), (None, sentence(3, 400) + " "), (None, edited)]
    left = near_copies.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text.split()[0]) for r in left} == {(1, sentence(1).split()[0]), (2, sentence(2).split()[0]), (None, sentence(3).split()[0])}
    assert len(left) == 3


def test_tree_shards_meet_every_close_pair():
    chance = np.random.default_rng(1)
    base = chance.integers(0, 2**63, 3000, dtype=np.uint64)
    near = base ^ (np.uint64(1) << chance.integers(0, 63, 3000).astype(np.uint64)) ^ (np.uint64(1) << chance.integers(0, 63, 3000).astype(np.uint64))
    prints = np.concatenate([base, near])
    met = np.zeros(3000, bool)
    trees = near_copies.plant(prints, 60 * len(prints), 3)
    assert all(t.shards > 20 for t in trees)
    for tree in trees:
        home, seen = np.full(len(prints), -1), defaultdict(set)
        for shard, at, lives in tree.visits(prints):
            home[at[lives]] = shard
            seen[shard].update(at.tolist())
        assert (home >= 0).all()
        met |= np.array([i + 3000 in seen[home[i]] for i in range(3000)])
    assert met.all()


def test_blocks_of_a_large_shard_find_the_same_groups(spark, odd_docs, monkeypatch):
    def groups():
        return sorted(near_copies.near_copy_groups(odd_docs).select("fingerprint", "component_id").collect(), key=str)

    whole = groups()
    monkeypatch.setattr(near_copies, "BLOCK", 4)
    assert groups() == whole


def test_long_chains_of_links_are_one_component(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (95, 90), (7, 7)]
    found = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(1, 41), 0) | {100: 90, 95: 90}
