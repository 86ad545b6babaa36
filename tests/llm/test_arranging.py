"""Mixing, packing and sharding: whole results, near their targets."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from almacen.llm import mixing, packing, sharding
from tests.llm.conftest import sentence


def test_targets_stop_at_three_times_a_source():
    found = mixing.targets({"a": 10, "b": 100, "c": 100, None: 0}, {"a": 5, "b": 2, "c": 1, None: 5})
    assert found == {"a": 30, None: 0, "b": pytest.approx(120), "c": pytest.approx(60)}


def test_flow_serves_sources_through_shared_documents():
    patterns = [(["a"], 10), (["a", "b"], 100), (["b"], 10)]
    assert mixing.route(patterns, {"a": 60, "b": 60}) == [10, 100, 10]
    # b can only be served if a's words come from its own documents, used again.
    assert sum(mixing.route([(["a"], 10), (["a", "b"], 30)], {"a": 30, "b": 90})) == 120
    assert mixing.route([(["a"], 10)], {"a": 45}) == [30]


def test_flow_is_cheapest_among_all_flows():
    patterns, quotas = [(["a"], 2), (["a", "b"], 3), (["b", "c"], 2)], {"a": 5, "b": 4, "c": 3}
    cost = lambda used: sum(k // n for (_, n), u in zip(patterns, used) for k in range(u))
    best = None
    for used in itertools.product(*(range(3 * n + 1) for _, n in patterns)):
        if sum(used) == 12 and any(
            used[0] + x == 5 and used[1] - x + y == 4 and used[2] - y == 3 for x in range(used[1] + 1) for y in range(used[2] + 1)
        ):
            best = min(best or 99, cost(used))
    assert cost(mixing.route(patterns, quotas)) == best


def test_mixture_comes_near_its_targets(spark, odd_docs, no_docs):
    rows = [(i, sentence(i, 20 + i % 90), ("big", "mid", None)[min(i % 7, 2)]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mixture(docs).collect()
    assert sorted(found) == sorted(mixing.mixture(docs.repartition(5)).collect())
    taken, goal = Counter(), {}
    for r in found:
        assert r.taken == r.size * r.copies and r.copies <= 3
        taken[r.source_size] += r.taken
        goal[r.source_size] = r.target
    assert len(goal) == 3 and all(abs(taken[k] - goal[k]) <= 25 for k in goal)
    odd = mixing.mixture(odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(r.taken == 0 for r in odd if r.size == 0)
    again = mixing.mixed(odd_docs)
    assert again.columns == odd_docs.columns and again.count() == sum(r.copies for r in odd)
    assert mixing.mixture(no_docs).count() == mixing.mixed(no_docs).count() == 0


def test_rest_of_a_quota_passes_over_long_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "TRIED", 4)
    sizes = [(i, 3_000_000 if i % 400 == 7 else 100 + i % 300) for i in range(3000)]
    units = spark.createDataFrame(sizes, "id long, size long").selectExpr("'a' pattern", "xxhash64(id) u", "size").selectExpr("*", "shiftrightunsigned(u, 48) bucket").cache()
    rows = sorted(units.collect(), key=lambda r: (r.bucket, r.u))
    for rest in (0, 99, 50_000, 500_000, 2_999_999):
        left, expected = rest, set()
        for r in rows:
            if r["size"] <= left and left:
                expected.add(r.u)
                left -= r["size"]
        ranges, single = mixing._first_fitting(units, {"a": rest})
        found = {r.u for r in rows if any(a < r.bucket <= b and r["size"] <= most for a, b, most in ranges["a"])}
        assert found | {u for _, u in single} == expected


def test_a_long_document_does_not_end_the_search_for_fitting_ones(spark):
    early = spark.range(1500).orderBy(F.shiftrightunsigned(F.xxhash64(F.lit(0), "id"), 48)).first().id
    docs = spark.range(1600).selectExpr(
        "id doc_id", f"repeat('w ', CASE WHEN id = {early} THEN 100000 WHEN id < 1500 THEN 40 ELSE 1000 END) text", "if(id < 1500, 'a', 'b') source"
    )
    found = [r for r in mixing.mixture(docs, weights=(1, 4)).collect() if r.doc_id < 1500]
    assert 0 <= found[0].target - sum(r.taken for r in found) < 41


def test_overlapping_sources_are_mixed_by_pattern(spark):
    rows = [(i, sentence(i, 50), [["a"], ["a", "b"], ["b", "a", "a"], None][i % 4]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source array<string>")
    found = mixing.mixture(docs, weights=(1, 1, 1)).collect()
    assert len(found) == 200 and max(r.copies for r in found) <= 3


def test_packing_is_gapless_and_keeps_every_token(odd_docs, no_docs, tokenizer):
    whole = Tokenizer.from_file(tokenizer)
    expected = Counter()
    for r in odd_docs.collect():
        ids = np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.update((r.doc_id, k, 256 * k, ids[256 * k : 256 * k + 256].tobytes()) for k in range(-(-len(ids) // 256)))
    found = packing.packed_documents(odd_docs, tokenizer, capacity=256).collect()
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in found) == expected
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and 4 * r.length == len(r.ids) for r in found)
    held = defaultdict(list)
    for r in found:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        ends = list(itertools.accumulate(n for _, n in sorted(places)))
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.packed_documents(no_docs, tokenizer).count() == 0


def test_ids_of_words_in_many_scripts_match_the_tokenizer(tokenizer):
    chance, whole = random.Random(2), Tokenizer.from_file(tokenizer)
    ids_of = packing._word_ids(open(tokenizer, encoding="utf-8").read())
    # Made-up words: letters with odd lower cases, marks, digits and signs, with and without a stop.
    letters = "aZéßÇİıŞÅΣςΩЖщאبกहि日本한ǅﬁ𝔘😀'-_1٣²\u0301\u200d.,!"
    words = ["İ.", "İ", "ΑΣ.", "é.", "x" * 300 + "."] + ["".join(chance.choices(letters, k=chance.randrange(1, 7))) for _ in range(3000)]
    words += ["".join(chance.choices("abSt019'<|>#*([{-_~\\^`@/:;=%&\x7f\x1c", k=chance.randrange(1, 9))) for _ in range(3000)]
    words += ["<|endoftext|>", "a<|endoftext|>1", "it's", "x1's", "1st", "(a)"]
    words += [w + "." for w in words]
    for word in words:
        assert np.frombuffer(ids_of[word.encode()], "<u4").tolist() == whole.encode(word, add_special_tokens=False).ids, ascii(word)


def test_pieces_are_handed_on_in_small_batches(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "AT_ONCE", 1 << 16)
    texts = [sentence(i, 5_000 if i % 10 == 0 else 50).encode() for i in range(100)]
    given = pa.RecordBatch.from_pydict({"doc_id": range(100), "text": texts})
    found = list(packing.token_pieces(tokenizer, 256)(iter([given])))
    assert len(found) > 10 and all(sum(map(len, b["ids"].to_pylist())) <= 1 << 16 for b in found)
    whole, ids = Tokenizer.from_file(tokenizer), defaultdict(bytes)
    for r in pa.Table.from_batches(found).to_pylist():
        assert r["start"] == 256 * r["piece"] == len(ids[r["doc_id"]]) // 4
        ids[r["doc_id"]] += r["ids"]
    for i, text in enumerate(texts):
        assert np.frombuffer(ids[i], "<u4").tolist() == [*whole.encode(text.decode(), add_special_tokens=False).ids, 0]


def test_few_words_are_remembered_and_common_ones_stay(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 100)
    ids_of = packing._WordIds(open(tokenizer, encoding="utf-8").read())
    encoded, encode = Counter(), ids_of._encoded
    monkeypatch.setattr(ids_of, "_encoded", lambda word: encoded.update([word]) or encode(word))
    for i in range(2000):
        assert ids_of[b"river"] and ids_of[b"%d" % i]
        assert len(ids_of) + len(ids_of.earlier) <= 200
    assert encoded[b"river"] == 1


def test_plan_uses_every_piece_and_few_sequences():
    chance = np.random.default_rng(0)
    for most in (60, 100):
        counts = dict(Counter(chance.integers(1, most + 1, 500).tolist()))
        slots = packing.plan(counts, 100)
        used = Counter()
        for n, start, each, _, _, times in slots:
            assert start == used[n]
            used[n] += each * times
        assert used == counts
        sequences = max(s[3] + s[5] for s in slots)
        assert sequences <= 1.02 * max(sum(n * c for n, c in counts.items()) / 100, sum(c for n, c in counts.items() if n > 50)) + 1


def test_a_smallest_piece_gives_way_to_two_that_fit_better():
    # 60 + 30 leaves 10; 60 + 21 + 19 leaves none.
    assert packing._two_for_one([19, 21, 30, 60], {19: 1, 21: 1, 30: 1, 60: 1}, {60: 1, 30: 1}, 30, 10) in ((19, 21), (21, 19))
    assert packing._two_for_one([20, 30, 60], {20: 1, 30: 1, 60: 1}, {60: 1, 30: 1}, 30, 10) is None


def test_equal_texts_share_a_shard_unless_they_fill_more_than_one(spark):
    rows = [(i, sentence(i // 150 if i < 600 else i, 50)) for i in range(2000)]  # four groups of 150, each over half a shard
    rows += [(i, "copy " * 50) for i in range(2000, 3000)]  # a third of all rows
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found, texts = sharding.sharded(docs, 8).collect(), dict(rows)
    shards = defaultdict(set)
    for r in found:
        shards[texts[r.doc_id]].add(r.shard)
    assert {t for t, s in shards.items() if len(s) > 1} == {"copy " * 50}
    rows_in = Counter(r.shard for r in found)
    assert max(rows_in.values()) < 1.1 * min(rows_in.values())


def test_shards_balance_and_number_their_rows(spark, odd_docs, no_docs):
    rows = [(i, sentence(i if i % 3 else 0, 40 + i % 50 * (i % 3 > 0))) for i in range(3000)]  # a third are copies
    found = sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    texts = dict(rows)
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) and r.size == len(texts[r.doc_id]) + 1 for r in found)
    slots, size = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert len(found) == 3000 and set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) < 1.02 * min(size.values())
    assert sharding.sharded(odd_docs).count() == odd_docs.count() and sharding.sharded(no_docs).count() == 0
