"""Ranked lexical search of a set of queries over all documents.

Documents are read once into counts of the terms that some query uses. They are then scored in
blocks. For each query, a bitmap per term marks the documents that hold it; together the bitmaps
give each document a mask of its matched terms, and documents with equal masks form a group. A
mask bounds its group's scores, since no term weighs more than in the block's best document. Groups
are scored from the highest bound down, until no bound reaches the query's worst kept score. Only
each block's best documents leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from almacen.llm.shared import saved, slices

#: Bytes that become blanks when a text is cut into terms: all ASCII but digits and letters, which
#: become lower case. Bytes of other characters stay as they are.
_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Most bytes of query texts in one pass over the documents, and the term counts in one block.
QUERY_BYTES, BLOCK = 32 << 20, 1 << 22

COUNTS = StructType(
    [StructField("n_terms", LongType()), StructField("terms", ArrayType(IntegerType())), StructField("times", ArrayType(IntegerType()))]
)


def terms(text: str | None) -> list[bytes]:
    """A text's terms in order: runs of digits, letters and characters outside ASCII."""
    return (text or "").encode().translate(_TERMS).split()


def _counted(docs: DataFrame, known: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """``doc_id, n_terms, terms, times``: how many terms a text has, and how often each known one."""

    def count(part: pa.Array) -> pa.Array:
        found = [t.translate(_TERMS).split() for t in part.cast(pa.binary()).to_pylist()]
        sizes = np.array([len(f) for f in found], np.int64)
        width = len(known) + 1
        keys = np.empty(int(sizes.sum()), np.int64)
        start = 0
        for i, words in enumerate(found):
            keys[start : start + len(words)] = np.fromiter(map(known.get, words, repeat(0)), np.int64, len(words)) + i * width
            start += len(words)
        keys, times = np.unique(keys, return_counts=True)
        own, term = np.divmod(keys, width)
        ends = pa.array(np.searchsorted(own[term > 0], np.arange(len(found) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(a[term > 0], pa.int32())) for a in (term - 1, times)]
        return pa.StructArray.from_arrays([pa.array(sizes), *lists], ["n_terms", "terms", "times"])

    def batches(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([count(part) for part in slices(batch)] or [count(batch)])

    batches.__annotations__ = {"batch": pa.Array, "return": pa.Array}
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc_id"), F.arrow_udf(batches, COUNTS)(whole).alias("c")).select("doc_id", "c.*")


class _Block:
    """Term counts of some documents, by document and by term."""

    def __init__(self, table: pa.Table, n_docs: int, n_all: int, n_known: int):
        table = table.combine_chunks()
        self.ids = table["doc_id"]
        size = table["n_terms"].to_numpy()
        lists = table["terms"].combine_chunks()
        held = pc.list_value_length(lists).to_numpy()
        self.ends = np.cumsum(held)
        self.starts = self.ends - held
        self.terms = lists.flatten().to_numpy()
        owner = np.repeat(np.arange(len(size)), held)
        times = table["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        length = 10 + 90 * size * n_docs // max(n_all, 1)
        self.worth = 1_000_000_000 * times // (1000 * times + 8 * length[owner])
        by_term = np.argsort(self.terms, kind="stable")
        self.owners = owner[by_term]
        self.places = np.searchsorted(self.terms[by_term], np.arange(n_known + 1))
        self.most = np.zeros(n_known, np.int64)
        np.maximum.at(self.most, self.terms, self.worth)
        self.by_id = np.empty(len(size), np.int64)
        self.by_id[pc.sort_indices(self.ids).to_numpy()] = np.arange(len(size))

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of ``docs``, which all hold at least one known term."""
        held = self.ends[docs] - self.starts[docs]
        firsts = np.cumsum(held) - held
        at = np.repeat(self.starts[docs] - firsts, held) + np.arange(int(held.sum()))
        return np.add.reduceat(weights[self.terms[at]] * self.worth[at], firsts)

    def groups(self, query: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents by mask of matched terms: all that match, the masks' bounds from the highest
        down, and where each mask's documents end."""
        masks = np.zeros((len(self.starts), len(query) // 64 + 1), np.uint64)
        for i, term in enumerate(query.tolist()):
            masks[self.owners[self.places[term] : self.places[term + 1]], i // 64] |= np.uint64(1 << i % 64)
        docs = np.flatnonzero(masks.any(1))
        order = np.lexsort(masks[docs].T)
        docs, masks = docs[order], masks[docs[order]]
        firsts = np.flatnonzero(np.concatenate([[True], (masks[1:] != masks[:-1]).any(1)])[: len(docs)])
        sizes = np.diff(firsts, append=len(docs))
        bounds = np.zeros(len(firsts), np.int64)
        for i, term in enumerate(query.tolist()):
            bounds += ((masks[firsts, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).astype(np.int64) * (weights[term] * self.most[term])
        best = np.argsort(-bounds, kind="stable")
        ends = np.cumsum(sizes[best])
        at = np.repeat(firsts[best] - (ends - sizes[best]), sizes[best]) + np.arange(len(docs))
        return docs[at], bounds[best], ends

    def best(self, query: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` highest-scoring documents of ``query``, equal scores by identifier."""
        docs, bounds, ends = self.groups(query, weights)
        kept, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        done, step = 0, 16
        while done < len(bounds) and (len(kept) < k or bounds[done] >= scores[-1]):
            end = min(done + step, len(bounds))
            more = docs[ends[done - 1] if done else 0 : ends[end - 1]]
            kept = np.concatenate([kept, more])
            scores = np.concatenate([scores, self.scores(more, weights)])
            order = np.lexsort((self.by_id[kept], -scores))[:k]
            kept, scores = kept[order], scores[order]
            done, step = end, 2 * step
        return kept, scores


def _pass(docs: DataFrame, queries: list[list[bytes]], k: int, doc_id: str, text: str) -> DataFrame:
    """``query, doc_id, score``: the best documents of each block for each of ``queries``."""
    known = {term: i for i, term in enumerate(sorted({t for q in queries for t in q}), 1)}
    counts = saved(_counted(docs, known, doc_id, text))
    n_docs, n_all = counts.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(known), np.int64)
    for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    numbers = [np.unique([known[t] - 1 for t in q]).astype(np.int64) for q in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= BLOCK:
                yield from scored(held)
                held, size = [], 0
        if size:
            yield from scored(held)

    def scored(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, own = _Block(pa.Table.from_batches(held), n_docs, n_all, len(weights)), np.zeros_like(weights)
        for i, query in enumerate(numbers):
            own[query] = weights[query]
            found, scores = block.best(query[weights[query] > 0], own, k)
            own[query] = 0
            columns = [pa.array(np.full(len(found), i, np.int32)), block.ids.take(pa.array(found)).combine_chunks(), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    schema = StructType([StructField("query", IntegerType()), counts.schema["doc_id"], StructField("score", LongType())])
    return counts.mapInArrow(search, schema)


def _top(found: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query: str = "text"
) -> DataFrame:
    """``<query_id>, rank, doc_id, score``: the ``k`` documents that score highest for each query,
    from rank 1, equal scores by identifier; only documents with a score above 0.

    A score sums, over the query's different terms, rarity times frequency: the first falls with the
    share of documents that hold the term, the second rises with its occurrences and falls with the
    document's length. Rows of ``queries`` with the same identifier make one query. Null texts have
    no terms: such queries find nothing, such documents are never found. Repeated documents take a
    rank each; a missing identifier comes last among equals. Empty tables give an empty result.
    Large sets of queries take several passes over the documents, one per ``QUERY_BYTES`` of text.
    """
    asked = queries.select(F.col(query_id).alias("id"), F.col(query).cast("string").alias("text")).where("text != ''")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // QUERY_BYTES) or 1
    found = []
    for i in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).groupBy("id").agg(F.array_sort(F.collect_set("text")).alias("texts"))
        rows = [(r.id, sorted({t for part in r.texts for t in terms(part)})) for r in rows.collect()]
        ids = docs.sparkSession.createDataFrame([(n, key) for n, (key, _) in enumerate(rows)], StructType([StructField("query", IntegerType()), asked.schema["id"]]))
        best = _pass(docs, [words for _, words in rows], k, doc_id, text).where("score > 0")
        # A query's best are chosen in parts first, since every block brings some.
        best = _top(best.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(256))), k, "query", "part")
        found.append(_top(best, k, "query").join(F.broadcast(ids), "query").select(F.col("id").alias(query_id), "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)
