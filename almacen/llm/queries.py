"""Each corpus operator applied to the whole of its table: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.llm import (
    exact_copies,
    html_text,
    mixing,
    near_copies,
    packing,
    periodic_runs,
    quality_model,
    quality_rules,
    ranked_search,
    sharding,
    token_counts,
    toxicity,
    url_filter,
)

#: Hosts and paths whose pages are blocked or allowed whatever the learned rules say.
STATED_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def word_tokenizer() -> str:
    """Path of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies.near_copy_groups(_read(spark, folder, "documents"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_copies.copy_groups(_read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of all documents with the verdicts of the base and the prose policy."""
    entries = quality_rules.ledger(_read(spark, folder, "documents"))
    return entries.select(
        "*",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.PROSE).alias("kept"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mixture of all sources weighing 5, 2 and 1 in turn."""
    return mixing.mixture(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048."""
    return packing.packed_documents(_read(spark, folder, "documents"), word_tokenizer(), ids=False)


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    placed = sharding.sharded(_read(spark, folder, "documents"))
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    return toxicity.severity(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labelled ones outside a quarter held out by hash."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = quality_model.quality(_read(spark, folder, "documents"), _read(spark, folder, "labels"), held_out)
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.token_counts(_read(spark, folder, "documents"), pieces)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.page_texts(_read(spark, folder, "pages"), "page_id", "html", "url")


def passage_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark passage best."""
    return ranked_search.search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document, as counts and digests."""
    return periodic_runs.digests(periodic_runs.periodic_runs(docs))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address judged by stated rules, then by rules learned from labelled documents: an
    address ends in the number of the document that its page shows, and documents labelled toxic or
    of low quality are unwanted. Labels of 200,000 documents at most are used, the first by hash."""
    pages = _read(spark, folder, "pages")
    labels = _read(spark, folder, "labels").orderBy(F.xxhash64("doc_id"), "doc_id").limit(200_000)
    unwanted = labels.select(F.col("doc_id").cast("string").alias("shown"), F.expr("toxic = 1 or quality = 0").alias("unwanted"))
    shown = F.regexp_extract(url_filter.path("url"), r"/(\d+)[^/]*/?$", 1)
    known = pages.select("url", shown.alias("shown")).join(F.broadcast(unwanted), "shown")
    return url_filter.judged(pages.select("page_id", "url"), STATED_RULES, url_filter.learned_rules(known)).drop("url")
