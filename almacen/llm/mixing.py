"""Mixing overlapping sources to target weights.

Documents that belong to the same sources are alike to the mixture, so it is decided on their
sums: a flow carries words from each membership pattern to the quotas of its sources. A document's
first use is cheapest and each repetition dearer, so nothing is repeated while unused text could
do. Which documents are used once more than the others of their pattern follows from a seeded hash.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almacen.llm.shared import n_words, saved

#: How many documents at least are tried one by one where a whole part of the hash range no longer
#: fits. It decides the number of steps, not the result.
TRIED = 256
#: Repeated identifiers that are sent to every task rather than joined by shuffling documents.
MOST_BROADCAST = 1_000_000


def targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], most: int = 3) -> dict[str | None, float]:
    """Each source's share of all words by weight. None gets over ``most`` times its own words; what
    it can't use goes to the others by weight."""
    found: dict[str | None, float] = {}
    left = float(sum(sizes.values()))
    while open_ := [s for s in sizes if s not in found]:
        per_weight = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if weights[s] * per_weight > most * sizes[s]]
        if not full:
            return found | {s: weights[s] * per_weight for s in open_}
        found |= {s: float(most * sizes[s]) for s in full}
        left -= sum(found[s] for s in full)
    return found


def route(patterns: Sequence[tuple[Sequence, int]], quotas: Mapping, most: int = 3) -> list[int]:
    """The words each pattern (its sources, its words) gives in a cheapest flow that fills the
    ``quotas`` as far as can be. A pattern's words cost more each time they are used again."""
    need, used = {s: round(q) for s, q in quotas.items()}, [0] * len(patterns)
    sent: dict[tuple[int, object], int] = {}
    holders: dict[object, list[int]] = {}
    for p, (sources, _) in enumerate(patterns):
        for s in sources:
            holders.setdefault(s, []).append(p)
    for nth in range(1, most + 1):  # costs depend on the use only: exhaust each before the next
        while True:
            back: dict = {}
            queue = deque(p for p, (_, size) in enumerate(patterns) if used[p] < nth * size)
            seen, ends = set(queue), []
            while queue and not ends:
                p = queue.popleft()
                for s in patterns[p][0]:
                    if s in back:
                        continue
                    back[s] = p
                    if need[s] > 0:
                        ends = [s]
                        break
                    for q in holders[s]:  # words that q sends to s could go elsewhere
                        if q not in seen and sent.get((q, s), 0) > 0:
                            seen.add(q)
                            back["from", q] = s
                            queue.append(q)
            if not ends:
                break
            path, s = [], ends[0]
            while True:
                p = back[s]
                path.append((p, s))
                if ("from", p) not in back:
                    break
                s = back["from", p]
            first = path[-1][0]
            undone = [sent[p, back["from", p]] for p, _ in path[:-1]]
            amount = min(need[ends[0]], nth * patterns[first][1] - used[first], *undone)
            for p, s in path:
                sent[p, s] = sent.get((p, s), 0) + amount
                if ("from", p) in back:
                    sent[p, back["from", p]] -= amount
            used[first] += amount
            need[ends[0]] -= amount
    return used


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one pattern's next candidates, in hash order, those that still fit its quota."""
    left, taken = int(rows["left"].iloc[0]), []
    for u, size in rows.sort_values(["bucket", "u"])[["u", "size"]].itertuples(index=False):
        if size <= left:
            taken.append((u, size))
            left -= size
    return pd.DataFrame(taken, columns=["u", "size"]).assign(pattern=rows["pattern"].iloc[0])


def _first_fitting(units: DataFrame, rests: Mapping[str, int]) -> tuple[dict[str, list[tuple[int, int, int]]], list[tuple[str, int]]]:
    """Fill each pattern's rest with its documents in hash order, passing over those that no longer
    fit, until none does. Gives the taken documents per pattern as ranges (after a bucket, up to a
    bucket, up to a size) and others singly by hash."""
    spark = units.sparkSession
    ranges: dict[str, list[tuple[int, int, int]]] = {p: [] for p in rests}
    single: list[tuple[str, int]] = []
    open_ = {p: (-1, left) for p, left in rests.items() if left > 0}
    so_far = Window.partitionBy("pattern").orderBy("bucket")
    while open_:
        state = spark.createDataFrame([(p, *at) for p, at in open_.items()], "pattern string, after long, left long")
        fitting = units.join(F.broadcast(state), "pattern").where("bucket > after and size <= left")
        sums = fitting.groupBy("pattern", "left", "bucket").agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        running = sums.select("pattern", "left", "bucket", F.sum("words").over(so_far).alias("words"), (F.sum("docs").over(so_far)).alias("docs"))
        fits = F.col("words") <= F.col("left")
        before = F.coalesce(F.max(F.when(fits, F.col("docs"))).over(Window.partitionBy("pattern")), F.lit(0))
        steps = (
            running.withColumn("before", before)
            .groupBy("pattern")
            .agg(
                F.max(F.when(fits, F.struct("bucket", "words"))).alias("whole"),
                F.min(F.when(~fits & (F.col("docs") >= F.col("before") + TRIED), F.col("bucket"))).alias("until"),
                F.max("bucket").alias("last"),
            )
            .collect()
        )
        tried = []
        for r in steps:
            after, left = open_[r.pattern]
            inside, words = r.whole or (after, 0)
            if r.whole:
                ranges[r.pattern].append((after, inside, left))
            if left > words and inside < r.last:
                tried.append((r.pattern, inside, r.last if r.until is None else r.until, left - words))
        open_ = {p: (until, left) for p, _, until, left in tried}
        if tried:
            edges = spark.createDataFrame(tried, "pattern string, inside long, until long, left long")
            near = units.join(F.broadcast(edges), "pattern").where("bucket > inside and bucket <= until and size <= left")
            for r in near.groupBy("pattern").applyInPandas(_fill, "pattern string, u long, size long").collect():
                single.append((r.pattern, r.u))
                open_[r.pattern] = (open_[r.pattern][0], open_[r.pattern][1] - r["size"])
        open_ = {p: at for p, at in open_.items() if at[1] > 0}
    return ranges, single


def _copies(
    docs: DataFrame, sources: str, weights: Sequence[float], doc_id: str, text: str, most: int, seed: int, *more: Column
) -> tuple[DataFrame, DataFrame]:
    """Every document with its ``size`` and the ``copies`` the mixture takes, and the sources' sums."""
    listed = F.col(sources) if docs.schema[sources].dataType.typeName() == "array" else F.array(F.col(sources).cast("string"))
    pattern = F.to_json(F.array_sort(F.array_distinct(F.coalesce(listed, F.array(F.lit(None).cast("string"))))))
    sized = [pattern.alias("pattern"), F.col(doc_id).alias("id"), n_words(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("size"), F.xxhash64(F.lit(seed), doc_id).alias("u")]
    rows = saved(docs.select(*sized)).withColumn("bucket", F.shiftrightunsigned("u", 48))
    # Rows that repeat an identifier are taken or left together.
    units = saved(rows.groupBy("pattern", "bucket", "u").agg(F.sum("size").alias("size"), F.count("*").alias("rows")))

    # One row per combination of sources comes here.
    sums = sorted((r[0], r[1]) for r in units.groupBy("pattern").agg(F.sum("size")).collect())
    members = [(json.loads(p) or [None], n) for p, n in sums]
    sizes = {s: 0 for s in sorted({s for m, _ in members for s in m}, key=lambda s: (s is None, s or ""))}
    for m, n in members:
        for s in m:
            sizes[s] += n
    goal = targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(sizes)}, most)
    given = route(members, goal, most)
    spark = docs.sparkSession
    source_sums = spark.createDataFrame([(json.dumps([s], ensure_ascii=False, separators=(",", ":")), n, goal[s]) for s, n in sizes.items()], "pattern string, source_size long, target double")

    # The rest goes to the first documents by hash.
    ranges, single = _first_fitting(units, {p: g % n if n else 0 for (p, n), g in zip(sums, given, strict=True)})
    cuts = spark.createDataFrame(
        [(p, g // n if n else 1, ranges[p]) for (p, n), g in zip(sums, given, strict=True)],
        "pattern string, whole long, ranges array<struct<after: long, inside: long, most: long>>",
    )
    picked = spark.createDataFrame([(*k, True) for k in single], "pattern string, u long, picked boolean")
    repeated = units.where("rows > 1").select("pattern", "u", F.col("size").alias("together"))
    n_repeated = repeated.count()
    chosen = (docs.select(*sized, *more) if more else rows).join(F.broadcast(cuts), "pattern").join(F.broadcast(picked), ["pattern", "u"], "left")
    if n_repeated:
        chosen = chosen.join(F.broadcast(repeated) if n_repeated <= MOST_BROADCAST else repeated, ["pattern", "u"], "left")
    else:
        chosen = chosen.withColumn("together", F.lit(None).cast("long"))
    bucket, together = F.shiftrightunsigned("u", 48), F.coalesce("together", "size")
    in_range = F.exists("ranges", lambda r: (bucket > r["after"]) & (bucket <= r["inside"]) & (together <= r["most"]))
    chosen = chosen.withColumn("copies", F.col("whole") + (in_range | F.coalesce("picked", F.lit(False))).cast("long"))
    return chosen.withColumn("copies", F.least("copies", F.lit(most))), source_sums


def mixture(
    docs: DataFrame, sources: str = "source", weights: Sequence[float] = (5, 2, 1), doc_id: str = "doc_id", text: str = "text", most: int = 3, seed: int = 0
) -> DataFrame:
    """How often the mixture uses each document: ``doc_id, size, copies, taken``, in words, and for
    documents of one source its ``source_size`` and ``target``.

    ``sources`` holds a source or an array of them; null is a source of its own. Sources take
    ``weights`` in turn, in code-point order with null last. No document is used over ``most``
    times. A null text has no words. Rows that repeat an identifier are used alike; an empty table
    gives an empty result.
    """
    rows, sums = _copies(docs, sources, weights, doc_id, text, most, seed)
    return rows.join(F.broadcast(sums), "pattern", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def mixed(
    docs: DataFrame, sources: str = "source", weights: Sequence[float] = (5, 2, 1), doc_id: str = "doc_id", text: str = "text", most: int = 3, seed: int = 0
) -> DataFrame:
    """``docs``, all columns as they are, each row as often as the mixture uses it."""
    rows, _ = _copies(docs, sources, weights, doc_id, text, most, seed, F.struct("*").alias("doc"))
    return rows.withColumn("nth", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
