"""Row-shaping operators shared by the cleaning and dimension jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.sources.literals import literal_rows


def project_rename(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Keep, order and rename columns: ``{old: new}`` in output order."""
    return df.select([F.col(old).alias(new) for old, new in columns.items()])


def derive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append computed columns (or replace same-named ones) in one projection."""
    return df.withColumns(dict(columns))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by name; unknown names are ignored."""
    return df.drop(*names)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column with a default of the column's own type."""
    fills = {}
    for name, value in defaults.items():
        dtype = df.schema[name].dataType
        fills[name] = F.coalesce(F.col(name), F.lit(value).cast(dtype))
    return df.withColumns(fills)


def repair_orphans(
    df: DataFrame, matched: Column | str, replacements: Mapping[str, object]
) -> DataFrame:
    """After a left join, rewrite columns of rows whose ``matched`` marker is null.

    Sends rows whose key found no partner to an unknown member, e.g. ``{"category_id": -2,
    "subcategory_name": "SubCategoria No Encontrada"}``.
    """
    marker = F.col(matched) if isinstance(matched, str) else matched
    repaired = {}
    for name, value in replacements.items():
        dtype = df.schema[name].dataType
        repaired[name] = F.when(marker.isNull(), F.lit(value).cast(dtype)).otherwise(F.col(name))
    return df.withColumns(repaired)


def unmatched_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose key equals the key of no ``parent`` row (null keys included).

    A parent row counts as present whatever its other columns hold. Parent keys lose their
    repeats before the shuffle, so a key that many parent rows hold reaches one task once.
    """
    parent_key = parent_key or key
    keys = parent.select(F.col(parent_key).alias("__parent_key")).distinct()
    return child.join(keys, F.col(key) == F.col("__parent_key"), "left_anti")


def add_unknown_members(
    spark: SparkSession, df: DataFrame, members: Sequence[Sequence[object]]
) -> DataFrame:
    """Append literal member rows (e.g. ``-1`` not informed, ``-2`` not found) typed like
    ``df``, by column position, without removing duplicates."""
    return df.unionByName(literal_rows(spark, members, df.schema))


def query_tables(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames bound to the names used in ``sql`` as ``{name}``."""
    return spark.sql(sql, **tables)
