"""Labelled texts to fit a model on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled(docs: DataFrame, labels: DataFrame, label: str, features: Column, most: int, doc_id: str = "doc_id") -> pa.Table:
    """``features`` and ``label`` of ``most`` labelled documents at most, the first by a hash of the
    identifier, so that reruns agree. Rows without a label are left out."""
    marked = labels.where(F.col(label).isNotNull()).groupBy(doc_id).agg(F.max(label).alias("label"))
    chosen = marked.orderBy(F.xxhash64(doc_id), doc_id).limit(most)
    key, value = ("_" * (max(map(len, docs.columns)) + n) for n in (1, 2))  # longer than any name in docs
    chosen = chosen.select(F.col(doc_id).alias(key), F.col("label").alias(value))
    found = docs.join(F.broadcast(chosen), F.col(doc_id) == F.col(key))
    return found.select(F.col(key).alias("doc_id"), features.alias("features"), F.col(value).alias("label")).toArrow().sort_by("doc_id")
