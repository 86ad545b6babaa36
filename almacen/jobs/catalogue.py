"""Keeping what earlier catalogues said about each product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almacen.jobs.warehouse import SILVER
from almacen.plans import bronze, changes, silver
from almacen.sources.writers import finish_rewrite, kept, path_exists, rewrite_partitions, table_path


def take_catalogue(spark: SparkSession, products: DataFrame, subcategories: DataFrame, categories: DataFrame, day: str, root: str) -> DataFrame:
    """Add the product dimension of a catalogue delivered on ``day`` (raw rows) to the history below
    ``root``, and return the history.

    Deliveries are taken in the order of their days. One that is not later than the last change is in
    the history already, so taking it again changes nothing. The table is partitioned by
    ``valid_from``, and only periods that begin or end on ``day`` have their partitions rewritten; a
    run that stopped in between is completed by the next.
    """
    dimension = silver.dim_product(bronze.bronze_product(products), bronze.bronze_subcategory(subcategories), bronze.bronze_category(categories))
    schema = T.StructType([*dimension.schema.fields, T.StructField("valid_to", T.DateType()), T.StructField("valid_from", T.DateType())])
    path = table_path(root, SILVER, "dim_product_history")
    finish_rewrite(spark, path, ["valid_from"])

    def stored() -> DataFrame:
        rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
        return rows.select(*dimension.columns, "valid_from", "valid_to")

    at = F.lit(day).cast("date")
    if stored().where((F.col("valid_from") >= at) | (F.col("valid_to") >= at)).limit(1).count():
        return stored()
    history = kept(changes.with_delivery(stored(), dimension, day))
    touched = history.where((F.col("valid_from") == at) | (F.col("valid_to") == at)).select("valid_from").distinct()
    days = [r.valid_from for r in touched.collect()]  # at most one per delivery
    if days:
        rewrite_partitions(history.where(F.col("valid_from").isin(days)), path, ["valid_from"])
    return stored()
