"""Sharding a corpus so that shards balance in bytes, tokens and rows at once.

Equal texts stay together unless they would fill more than a whole shard. Groups are placed as vectors
(bytes, tokens, rows): the largest first, each on the shard whose free room points most in the
group's own direction. Small groups travel in bundles, so the number of vectors to place is fixed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.llm.shared import n_words, numbered, saved

#: Bundles that small groups are hashed into, and the parts of a shard: a group above one part is placed
#: on its own, one above all parts of a shard is split into such parts.
BUNDLES, PARTS = 8_192, 64


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``sizes``, a vector per unit: largest first, each where its dot
    product with the room left is highest."""
    share = sizes / np.maximum(sizes.sum(0) / shards, 1)
    room, chosen = np.ones((shards, sizes.shape[1])), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-share.max(1), kind="stable"):
        chosen[i] = np.argmax(room @ share[i])
        room[chosen[i]] -= share[i]
    return chosen


def sharded(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, size, n_tokens, text_crc32, shard, slot`` per document: its bytes in UTF-8 with a
    separator, its words, and its place, gapless from 0 in each shard.

    A null text counts as empty, and empty texts are equal. Repeated rows get a place each; an
    empty table gives an empty result.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = saved(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(whole) + 1).cast("long").alias("size"),
            n_words(whole).alias("n_tokens"),
            F.crc32(whole.cast("binary")).alias("text_crc32"),
            F.xxhash64(whole).alias("same"),
        )
    )
    sums = [F.sum("size").alias("bytes"), F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    most = [max((x or 0) / shards / PARTS, 1) for x in total]
    # At most 3 * shards * PARTS groups can be this large.
    over = F.greatest(*(F.col(k) / m for k, m in zip(("bytes", "tokens", "rows"), most, strict=True)))
    large = rows.groupBy("same").agg(*sums).select("same", F.ceil(over).cast("int").alias("parts")).where("parts > 1")
    large = large.select("same", F.when(F.col("parts") > PARTS, F.col("parts")).otherwise(1).alias("split"))
    unit = F.when(F.col("split").isNull(), F.struct(F.pmod("same", F.lit(BUNDLES)).alias("a"), F.lit(-1).alias("b"))).otherwise(
        F.struct(F.col("same").alias("a"), F.pmod(F.xxhash64("doc_id", "text_crc32"), F.col("split")).cast("int").alias("b"))
    )
    grouped = rows.join(F.broadcast(large), "same", "left").withColumn("unit", unit)
    units = grouped.groupBy("unit").agg(*sums).orderBy("unit").collect()
    chosen = place(np.array([u[1:] for u in units], float).reshape(-1, 3), shards).tolist()
    where = docs.sparkSession.createDataFrame(
        [(u.unit.a, u.unit.b, s) for u, s in zip(units, chosen, strict=True)], "a long, b int, shard int"
    )
    put = grouped.select("*", "unit.*").join(F.broadcast(where), ["a", "b"])
    return numbered(put.select("doc_id", "size", "n_tokens", "text_crc32", "shard"), "shard", ["doc_id", "text_crc32"], "slot")
