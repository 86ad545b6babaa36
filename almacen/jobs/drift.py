"""Months whose mart revenue changed between two full refreshes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.jobs.refresh import warehouse_full_refresh
from almacen.jobs.warehouse import CHECKS, GOLD, MARTS, Warehouse
from almacen.sources.writers import table_exists

KEPT = "mart_month_totals"


def _month_totals(wh: Warehouse) -> DataFrame:
    """Each stored mart's revenue by month. The marts are small beside the fact, and the totals name
    neither customers nor products."""
    totals = [
        wh.spark.read.parquet(wh.path(GOLD, mart)).groupBy("year", "month").agg(F.sum("revenue").alias("revenue")).withColumn("table_name", F.lit(mart))
        for mart in MARTS
    ]
    return reduce(DataFrame.unionByName, totals).select("table_name", "year", "month", "revenue")


def _waiting(wh: Warehouse) -> bool:
    """Whether totals of an earlier refresh are kept and not yet compared."""
    path = wh.path(CHECKS, KEPT)
    return table_exists(wh.spark, path) and "revenue" in wh.spark.read.parquet(path).columns


def refresh_and_compare(spark: SparkSession, raw_dir: str, root: str | None = None, fmt: str | None = None) -> DataFrame:
    """Rebuild the warehouse and return the months whose revenue in a mart differs from before, one
    row per mart and month: ``earlier_revenue``, ``later_revenue`` (null without any) and ``change``.

    The totals of the marts before the refresh are kept until they have been compared, so a run that
    stopped in between is repeated against the same totals.
    """
    wh = Warehouse(spark, raw_dir, fmt, root=root)
    if not _waiting(wh):
        wh.publish(_month_totals(wh), CHECKS, KEPT)
    warehouse_full_refresh(spark, raw_dir, fmt=fmt, root=root)
    earlier = wh.read(CHECKS, KEPT).withColumnRenamed("revenue", "earlier_revenue")
    later = _month_totals(wh).withColumnRenamed("revenue", "later_revenue")
    both = earlier.join(later, ["table_name", "year", "month"], "full").where(~F.col("earlier_revenue").eqNullSafe(F.col("later_revenue")))
    money = {c: F.col(c).cast("decimal(38,3)") for c in ("earlier_revenue", "later_revenue")}
    none = F.lit(0).cast("decimal(38,3)")
    change = (F.coalesce("later_revenue", none) - F.coalesce("earlier_revenue", none)).cast("decimal(38,3)")
    found = wh.publish(both.withColumns(money).withColumn("change", change), CHECKS, "mart_month_drift")
    wh.publish(spark.range(0).toDF("compared"), CHECKS, KEPT)
    return found
