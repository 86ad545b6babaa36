"""Exact copies of texts, found by merging sorted runs of digests up a tree.

Each document gets a run by a hash of its identifier. A run holds one row per distinct digest,
sorted by digest, with the document that would stay and the number of copies. Runs then meet in
rounds, as in a binomial tree: each round merges ``fan_in`` neighbouring runs into one, keeping
the best document of each digest, until a single run is left. Its verdicts go back down the
same way: to the runs that hold the digest, and from there to their documents. So no task ever
sees more than one run's share of a text that makes up much of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almacen.llm.shared import BLANKS, saved


def _digests(docs: DataFrame, doc_id: str, text: str, runs: int, *more: Column) -> DataFrame:
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    bare = F.regexp_replace(whole, f"[{BLANKS}]+", "")
    return docs.select(
        F.col(doc_id).alias("id"),
        F.pmod(F.xxhash64(doc_id), F.lit(runs)).cast("int").alias("run"),
        F.unhex(F.sha2(bare, 256)).alias("digest"),
        F.length(whole).alias("n_chars"),
        *more,
    )


def _verdicts(rows: DataFrame, leaves: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """``rows`` with the document that stays for their text, the number of copies, and whether the
    row is the one that stays. ``leaves`` are the same rows, as the tree reads them."""
    best = F.min(F.struct((-F.col("n_chars")).alias("fewer"), F.col("id").isNull().alias("unnamed"), "id"))
    leaf = leaves.groupBy("run", "digest").agg(best.alias("best"), F.count("*").alias("copies"))
    merged, width = leaf, runs
    while width > 1:
        width = -(-width // fan_in)
        parent = F.floor(F.col("run") / fan_in).cast("int").alias("run")
        merged = merged.groupBy(parent, "digest").agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
    # Most texts have no copy; only the others' verdicts travel down.
    repeated = merged.where("copies > 1").select("digest", F.struct("best.id", "copies").alias("group"))
    down = leaf.select("run", "digest").join(repeated, "digest")
    same_row = Window.partitionBy("run", "digest", "id").orderBy(F.desc("n_chars"))
    keep_id = F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("group.id"))
    return (
        rows.withColumn("nth", F.row_number().over(same_row))
        .join(down, ["run", "digest"], "left")
        .withColumn("keep_id", keep_id)
        .withColumn("group_size", F.coalesce("group.copies", F.lit(1)).cast("long"))
        .withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1))
    )


def copy_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", runs: int = 256, fan_in: int = 16
) -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal when they are identical without their blanks (space, tab to carriage
    return); equality is decided on the SHA-256 of what remains. Of equal texts the one with most
    characters stays, then the one with the smallest identifier.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, n_chars``. A null text counts as
    empty, and all empty texts are equal. A missing identifier comes after all others. Of rows
    that repeat an identifier and its text only one is kept. An empty table gives an empty result.
    """
    rows = saved(_digests(docs, doc_id, text, runs))
    return _verdicts(rows, rows, runs, fan_in).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"), "n_chars"
    )


def without_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", runs: int = 256, fan_in: int = 16
) -> DataFrame:
    """``docs``, all columns as they are, with one document left of each group of equal texts.
    Nulls and repeated rows count as in :func:`copy_groups`; an empty table stays empty."""
    rows = _digests(docs, doc_id, text, runs, F.struct("*").alias("doc"))
    return _verdicts(rows, saved(_digests(docs, doc_id, text, runs)), runs, fan_in).where("kept").select("doc.*")
