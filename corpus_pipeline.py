"""From raw documents to packed training sequences.

Each stage reads all documents that the one before it kept and writes its own as Parquet in a shared
folder. A run that is given the folder of one that stopped goes on after its last finished stage.

Null texts count as empty, which the quality rules reject. Repeated rows are exact copies, of which one
stays. No documents give no packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from almacen.llm import exact_copies, mixing, near_copies, packing, quality_rules
from almacen.llm.queries import word_tokenizer
from almacen.sources.writers import checkpoint_base, table_exists


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules for prose."""
    return quality_rules.passing(docs, quality_rules.PROSE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: windows of three words, three bits at most."""
    return near_copies.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture of sources uses them."""
    return mixing.mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces, their ids included, with their places in sequences of 2048 tokens."""
    return packing.packed_documents(docs, word_tokenizer())


STAGES = [
    ("quality rules", drop_poor_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str, into: str | None = None) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet`` and return the packed pieces. Every stage's
    result stays in ``into``, by default a new folder below the session's checkpoint folder; stages
    that it already holds are not repeated."""
    base = checkpoint_base(spark) or spark.conf.get("spark.sql.warehouse.dir")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    into = into or f"{base}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{into}/{name.replace(' ', '-')}"
        if not table_exists(spark, path):
            stage(spark, docs, folder).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
