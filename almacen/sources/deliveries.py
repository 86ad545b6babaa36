"""Telling the files of a delivery apart, wherever a landing folder holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_marks(rows: DataFrame) -> DataFrame:
    """What each file of the raw extract ``rows`` is known by: its name, its number of rows and a digest
    of them. ``path`` says where it lies now; a copy in another folder has the same marks."""
    values = F.xxhash64(*rows.columns).cast("decimal(20,0)")
    files = rows.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file"), values.alias("value"))
    return files.groupBy("path", "file").agg(F.count("*").alias("rows"), F.sum("value").alias("digest"))


def without_files(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """The raw extract ``rows`` without the files that have one of ``marks``.

    Only files named like a marked one are read to compare them. File names are collected, rows are not.
    """
    names = [r.file for r in marks.select("file").distinct().collect()]
    alike = file_marks(rows.where(F.col("_metadata.file_name").isin(names)))
    paths = [r.path for r in alike.join(marks, ["file", "rows", "digest"], "left_semi").collect()]
    return rows.where(~F.col("_metadata.file_path").isin(paths)) if paths else rows
