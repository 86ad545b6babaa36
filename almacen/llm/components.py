"""Connected components: of arrays inside one task, and of a table of links of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.llm.shared import saved


def join_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a[i]`` and ``b[i]`` for every i. ``parent`` gives each member's set by
    its smallest member, and so does the result."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent = up


def _nearest(links: DataFrame) -> DataFrame:
    """For each ``a`` the smallest ``b`` it links to, or itself if that is smaller."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round of hanging nodes under smaller ones: every larger neighbour of a node goes to the
    smallest node around it, then each node's smaller neighbours do. Components stay the same and
    become flatter."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    flat = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    lower = flat.join(_nearest(flat), "a")
    return lower.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")).select("l.*").where("a != b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``) but the smallest of its
    component, which is ``root``. The number of rounds grows with the logarithm of the longest
    chain; each ends in the shared checkpoint folder."""

    def mark(rows: DataFrame) -> tuple:
        return rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = saved(links.where("a != b").distinct())
    before, now = None, mark(links)
    while now != before:
        links = saved(_towards_smallest(links))
        before, now = now, mark(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
