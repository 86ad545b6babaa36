"""Replayed lines leave every table as if their prices had been readable from the start."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from almacen.jobs.incremental import replace_months
from almacen.jobs.refresh import warehouse_full_refresh

PRICE = "TRY_CAST(replace(replace(trim(unit_price), '.', ''), ',', '.') AS DECIMAL(8,3))"
DUE = f"coalesce(regexp_full_match(trim(unit_price), '[+-]?[0-9]{{1,3}}(\\.[0-9]{{3}})+,[0-9]+') AND {PRICE} IS NOT NULL AND order_qty IS NOT NULL, false)"


def test_rebuilt_months_are_not_scattered_over_files(spark, scratch):
    path = f"{scratch}/months-{uuid.uuid4().hex}"
    rows = spark.range(0, 600, 1, 6).select("id", (F.col("id") % 5 + 1).cast("int").alias("month"))  # each task has rows of every month
    assert replace_months(rows, path, ["month"], F.col("month")) == {1, 2, 3, 4, 5}
    stored = spark.read.parquet(path)
    assert len(stored.inputFiles()) == 5
    assert sorted(r.id for r in stored.collect()) == list(range(600))
