"""Erasing persons on request from every stored table, while their sales stay counted.

Requests are kept in the warehouse, and whatever reads raw extracts leaves these persons out, so
no later refresh or load brings them back. Stored tables are mended where they name such persons:
bronze tables in the loads that hold them, marts with customer names in the months of their sales.
The customer dimension comes last. Until it is replaced, it still tells which customers are
affected, so a run that stopped is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.jobs.incremental import rebuild_mart_months
from almacen.jobs.warehouse import BRONZE, GOLD, REQUESTS, SILVER, Warehouse
from almacen.plans import erasure, silver
from almacen.sources.writers import finish_rewrite, kept, rewrite_partitions

# Marts that show customers' names.
NAMED_MARTS = ("sales_by_customer_month", "sales_by_customer_category_month")


def _record(wh: Warehouse, persons: DataFrame) -> DataFrame:
    """Add ``persons`` to the kept requests; all requests."""
    new = persons.select(F.col("person_id").cast("long")).where("person_id > 0").distinct()
    if wh.erased_persons is not None:
        new = new.join(wh.erased_persons, "person_id", "left_anti")
    path = wh.path(REQUESTS, "erased_persons")
    new.write.mode("append").parquet(path)
    return wh.spark.read.parquet(path)


def _mend_bronze(wh: Warehouse, table: str, erased: DataFrame) -> None:
    """Rewrite the loads of a bronze table that name persons in ``erased``."""
    path = wh.path(BRONZE, table)
    finish_rewrite(wh.spark, path, ["load_id"])
    schema = getattr(wh, table).schema.add("load_id", "string")
    rows = wh.spark.read.schema(schema).parquet(path)
    loads = [r.load_id for r in rows.join(erased, "person_id", "left_semi").select("load_id").distinct().collect()]
    if not loads:
        return
    touched = rows.where(F.col("load_id").isin(loads))
    if table == "bronze_person":
        mended = touched.join(erased, "person_id", "left_anti").select(rows.columns)
        left = {r.load_id for r in mended.select("load_id").distinct().collect()}
    else:
        mended, left = erasure.forget(touched, erased, "person_id", -1), set(loads)
    rewrite_partitions(mended, path, ["load_id"])
    for load in set(loads) - left:  # replacing partitions by their new rows cannot empty one
        mended.where(F.lit(False)).drop("load_id").write.mode("overwrite").parquet(f"{path}/load_id={load}")


def erase_persons(spark: SparkSession, raw_dir: str, persons: DataFrame, root: str | None = None, fmt: str | None = None) -> DataFrame:
    """Erase ``persons`` (column ``person_id``) from the warehouse built from ``raw_dir``; their
    customers become those of no known person. Returns the stored marketing mart. Running it again
    changes nothing; a key that names nobody is kept as a request too."""
    wh = Warehouse(spark, raw_dir, fmt, root=root, stored_layers=(BRONZE, SILVER))
    erased = _record(wh, persons)
    for table in ("bronze_person", "bronze_customer"):
        _mend_bronze(wh, table, erased)
    mended = Warehouse(spark, raw_dir, fmt, root=root, stored_layers=(BRONZE, SILVER))
    dimension = silver.dim_customer(mended.bronze_customer, mended.bronze_person)
    affected = kept(dimension.exceptAll(wh.dim_customer).select("customer_id").distinct())
    fact = spark.read.parquet(wh.path(SILVER, "fact_sales")).where(F.col("order_month").isNotNull())
    months = sorted(r.order_month for r in fact.join(affected, "customer_id", "left_semi").select("order_month").distinct().collect())
    rebuild_mart_months(mended, months, NAMED_MARTS, {"dim_customer": dimension})
    if affected.limit(1).count():
        mended.publish(dimension, SILVER, "dim_customer")
    return mended.read(GOLD, "sales_by_customer_category_month")
