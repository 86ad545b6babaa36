"""Near copies of texts by SimHash fingerprints, found through vantage-point trees.

A fingerprint condenses a text's word windows into 64 bits, so that texts sharing most windows
differ in few bits. Two fingerprints within ``max_bits`` of each other differ by at most
``max_bits // 2`` in one of their halves. So each half gets a vantage-point tree: a node splits
fingerprints by their Hamming distance to a vantage point, and its leaves are the shards. A
fingerprint lives in one shard and is also looked up in every shard that the triangle inequality
can't rule out, those just across a boundary. Shards compare whole fingerprints, so the links are
exact; they report a spanning tree of what they link rather than every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from almacen.llm.components import join_sets, smallest_reachable
from almacen.llm.shared import each_text, saved

SEED = 42
#: Distinct fingerprints, about, that the trees are laid out on. They only decide where shards
#: begin and end, never what is found.
SAMPLE = 50_000
#: Fingerprints a shard is meant to hold, and the most that are compared in one go.
SHARD, BLOCK = 2_048, 65_536


def fingerprint(width: int = 3) -> Callable[[Column | str], Column]:
    """The SimHash of a text column as a long: bit i is set if it is set in over half of the 64-bit
    hashes of the text's windows of ``width`` words, repeats included. A to Z count as lower case;
    fewer words make one window, and a text without words gives zero."""

    def of(text: str) -> int:
        words = text.encode().lower().split()
        if not words:
            return 0
        ends = np.cumsum([len(w) + 1 for w in words]).tolist()
        line, starts = b" ".join(words), [0, *ends]
        hashes = [xxhash.xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts, ends[width - 1 :] or ends[-1:], strict=False)]
        counts = np.zeros(64, np.int64)
        for at in range(0, len(hashes), 255 * 64):  # a byte holds the count of 255 hashes
            some = np.array(hashes[at : at + 255 * 64], "<u8")
            some = np.pad(some, (0, -len(some) % 255)).view(np.uint8)
            bits = np.unpackbits(some, bitorder="little").reshape(-1, 255, 64)
            counts += bits.sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])

    return each_text(LongType())(of)


@dataclass
class Tree:
    """A vantage-point tree over ``bits`` bits of a fingerprint from bit ``shift`` on, for
    neighbours within ``radius``. Children below zero are shards: -1 - shard."""

    shift: int
    bits: int
    radius: int
    points: list[int] = field(default_factory=list)
    within: list[int] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    shards: int = 0

    def part(self, prints: np.ndarray) -> np.ndarray:
        return (prints >> np.uint64(self.shift)) & np.uint64((1 << self.bits) - 1)

    def grow(self, parts: np.ndarray, most: int, chance: np.random.Generator) -> int:
        """Add a subtree for a sample; split while that saves comparisons and a shard would hold
        over ``most`` of the sample. Returns the child's number."""
        best = (0.95, 0, 0)
        for point in chance.choice(parts, 8) if len(parts) > most else ():
            share = np.cumsum(np.bincount(np.bitwise_count(parts ^ point), minlength=self.bits + 1)) / len(parts)
            for d in range(self.radius, self.bits - self.radius):
                inside, outside = share[d + self.radius], 1 - share[d - self.radius]
                best = min(best, (share[d] * inside + (1 - share[d]) * outside, int(point), d))
        if best[0] == 0.95:
            self.shards += 1
            return -self.shards
        node = len(self.points)
        self.points.append(best[1])
        self.within.append(best[2])
        self.children.append([0, 0])
        near = np.bitwise_count(parts ^ np.uint64(best[1])) <= best[2]
        self.children[node] = [self.grow(parts[near], most, chance), self.grow(parts[~near], most, chance)]
        return node

    def visits(self, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shard that can hold neighbours of some of ``prints``: its number, the places of
        those in ``prints``, and whether they live there."""
        parts = self.part(prints)
        below = [(0 if self.points else -1, np.arange(len(prints)), np.ones(len(prints), bool))]
        while below:
            node, at, lives = below.pop()
            if not len(at):
                continue
            if node < 0:
                yield -1 - node, at, lives
                continue
            d = np.bitwise_count(parts[at] ^ np.uint64(self.points[node])).astype(int)
            near = d <= self.within[node]
            for child, go, own in (
                (self.children[node][0], d <= self.within[node] + self.radius, near),
                (self.children[node][1], d > self.within[node] - self.radius, ~near),
            ):
                below.append((child, at[go], (lives & own)[go]))


def plant(sample: np.ndarray, total: int, max_bits: int) -> list[Tree]:
    """Trees over the two halves of a fingerprint, laid out on a ``sample`` of ``total``."""
    chance = np.random.default_rng(SEED)
    trees = [Tree(shift, 32, max_bits // 2) for shift in (0, 32)]
    for tree in trees:
        tree.grow(tree.part(sample), max(8, SHARD * len(sample) // max(total, 1)), chance)
    return trees


def _spread(trees: list[Tree]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)
            for i, tree in enumerate(trees):
                for shard, at, lives in tree.visits(prints):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), shard * len(trees) + i, np.int32)), pa.array(prints[at].view(np.int64)), pa.array(lives)],
                        names=["shard", "print", "lives"],
                    )

    return spread


def _linked(max_bits: int) -> Callable[[pa.Table], pa.Table]:
    def linked(rows: pa.Table) -> pa.Table:
        """Fingerprints of two blocks of a shard, each with the smallest one it is linked to."""
        prints, lives, block = (rows.column(k).to_numpy() for k in ("print", "lives", "block"))
        order = np.argsort(prints)
        prints, lives, block = prints[order], lives[order], block[order]
        bits, parent, first = prints.view(np.uint64), np.arange(len(prints)), block == block.min()
        sides = [(first & lives, ~first), (~first & lives, first)] if not first.all() else [(lives, first)]
        for own, other in sides:
            own, other = np.flatnonzero(own), np.flatnonzero(other)
            step = max(1, (1 << 17) // max(len(other), 1))
            for at in range(0, len(own), step):
                some = own[at : at + step]
                i, j = np.nonzero(np.bitwise_count(bits[some][:, None] ^ bits[other]) <= max_bits)
                parent = join_sets(parent, some[i], other[j])
        hung = np.flatnonzero(parent != np.arange(len(parent)))
        return pa.table({"a": prints[hung], "b": prints[parent[hung]]})

    return linked


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: links that connect every two of the distinct fingerprints ``print`` that are within
    ``max_bits`` bits of each other, if need be over others that are."""
    total = prints.count()
    picked = F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < (1 << 30) * SAMPLE / max(total, 1)
    sample = np.array([r[0] for r in prints.where(picked).collect()], np.int64).view(np.uint64)
    spread = prints.mapInArrow(_spread(plant(sample, total, max_bits)), "shard int, print long, lives boolean")
    # A shard of any size is compared block by block, each pair of blocks in a group of its own.
    blocks = spread.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    paired = (
        spread.join(blocks, "shard")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("shard", "low", "high", "print", "lives", "block")
    )
    return paired.groupBy("shard", "low", "high").applyInArrow(_linked(max_bits), "a long, b long")


def _smallest(marked: DataFrame, of: Column | str, max_bits: int) -> DataFrame:
    """``print, smallest``: for each fingerprint the smallest ``of`` among all rows it reaches over links."""
    distinct = saved(marked.groupBy("print").agg(F.min(of).alias("first")))
    roots = smallest_reachable(links(distinct.select("print"), max_bits)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("smallest"))
    return rooted.join(groups, "root").select("print", "smallest")


def near_copy_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, max_bits: int = 3
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per document: its SimHash over windows of ``width``
    words as 16 hexadecimal digits, and the smallest identifier among the documents it reaches over
    links of at most ``max_bits`` differing bits, itself included.

    A null text counts as empty; texts without words have fingerprint zero and link like others.
    Missing identifiers are passed over as the smallest. Repeated rows give repeated results, and an
    empty table an empty one.
    """
    marked = saved(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(width)(text).alias("print")))
    found = _smallest(marked, "doc_id", max_bits).withColumnRenamed("smallest", "component_id")
    return marked.join(found, "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs``, all columns as they are, with one document left of each group of near copies: the
    one with the smallest identifier, those without one last. Rows that repeat both identifier and
    text are one document, which stays or goes as a whole. A null text counts as empty; an empty table
    stays empty."""
    of_text = F.xxhash64(F.col(text))
    marked = saved(docs.select(F.col(doc_id).alias("_id"), of_text.alias("_hash"), fingerprint(width)(text).alias("print")))
    document = F.struct(F.col("_id").isNull().alias("unnamed"), "_id", "print", "_hash")
    found = marked.join(_smallest(marked, document, max_bits), "print").where(~document.eqNullSafe(F.col("smallest")))
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("id"), of_text.alias("hash"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash"))
    return rows.join(found.select("_id", "_hash"), same, "left_anti").select("doc.*")
