"""Bringing quarantined order lines back once their prices can be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almacen.functions.columns import decimal_comma
from almacen.jobs.incremental import affected_months, rebuild_fact_months, rebuild_mart_months
from almacen.jobs.warehouse import BRONZE, CHECKS, SILVER, Warehouse
from almacen.plans import bronze
from almacen.sources.writers import finish_rewrite, kept, rewrite_partitions

# A price with thousands separators and a decimal comma, such as 1.234,56.
GROUPED_PRICE = r"^\s*[+-]?[0-9]{1,3}(\.[0-9]{3})+,[0-9]+\s*$"

# What tells bronze lines without a price apart.
_LINE = ("order_id", "order_line_id", "quantity", "product_id", "unit_discount", "modified_date")


def _numbered(lines: DataFrame, name: str) -> DataFrame:
    """Number the rows that are equal in all of ``_LINE`` from 1."""
    return lines.withColumn(name, F.row_number().over(Window.partitionBy(*_LINE).orderBy("unit_price")))


def _mend_lines(wh: Warehouse, replayed: DataFrame, staying: DataFrame) -> None:
    """Give stored bronze lines the prices of ``replayed``. As many equal lines as ``staying`` holds
    keep none, so a second run finds nothing left to fill."""
    path = wh.path(BRONZE, "bronze_order_line")
    finish_rewrite(wh.spark, path, ["load_id"])
    rows = wh.spark.read.schema(wh.bronze_order_line.schema.add("load_id", "string")).parquet(path)
    same = [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in _LINE]  # lines may lack a discount
    stays = staying.groupBy(*_LINE).agg(F.count("*").alias("unpriced"))
    prices = _numbered(replayed, "nth").select(*[F.col(c).alias(f"new_{c}") for c in (*_LINE, "unit_price", "line_total", "nth")])
    prices = prices.join(stays, same, "left").withColumn("new_nth", F.col("new_nth") + F.coalesce("unpriced", F.lit(0))).drop(*_LINE, "unpriced")
    empty = _numbered(rows.where("unit_price IS NULL"), "nth")
    filled = kept(empty.join(prices, [*same, F.col("nth") == F.col("new_nth")], "left"))
    loads = [r.load_id for r in filled.where("new_nth IS NOT NULL").select("load_id").distinct().collect()]
    if loads:
        values = {c: F.coalesce(f"new_{c}", c) for c in ("unit_price", "line_total")}
        mended = rows.where("unit_price IS NOT NULL").unionByName(filled.withColumns(values).select(rows.columns))
        rewrite_partitions(mended.where(F.col("load_id").isin(loads)), path, ["load_id"])


def replay_quarantined_lines(spark: SparkSession, raw_dir: str, root: str | None = None, fmt: str | None = None) -> DataFrame:
    """Take lines whose price has thousands separators out of the quarantine table into the stored
    bronze lines, the fact and the marts; the replayed lines with price and total.

    Lines without a quantity and prices of 100,000 or more stay in quarantine. The loads that hold
    replayed lines are rewritten, and the fact and marts in the months of their orders. The quarantine
    comes last, so a run that stopped is finished by running it again. A full refresh reads the raw
    prices again; after it, quarantine and replay are due again too.
    """
    wh = Warehouse(spark, raw_dir, fmt, root=root, stored_layers=(BRONZE, SILVER))
    quarantined = kept(wh.read(CHECKS, "order_line_quarantine"))
    readable = F.translate("unit_price", ".", "")
    due = F.coalesce(
        (F.col("reason") == "price_unreadable") & F.col("unit_price").rlike(GROUPED_PRICE) & decimal_comma(readable).isNotNull() & F.col("order_qty").isNotNull(),
        F.lit(False),
    )
    replayed = kept(bronze.bronze_order_line(quarantined.where(due).withColumn("unit_price", readable)))
    _mend_lines(wh, replayed, bronze.bronze_order_line(quarantined.where(~due)))

    mended = Warehouse(spark, raw_dir, fmt, root=root, stored_layers=(BRONZE, SILVER))
    headers = mended.bronze_order_header
    months, no_date = affected_months(headers, headers, [replayed])
    if months or no_date:
        rebuild_fact_months(mended, mended.bronze_order_line, headers, months, no_date)
        rebuild_mart_months(mended, months)
        wh.publish(quarantined.where(~due), CHECKS, "order_line_quarantine")
    return replayed.select(F.col("order_id").alias("sales_order_id"), F.col("order_line_id").alias("sales_order_detail_id"), "unit_price", "line_total")
