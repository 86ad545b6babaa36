"""Undoing a wrong delivery of order rows, as if it had never been loaded.

The delivery's files are kept in the warehouse as withdrawn, and whatever reads raw extracts leaves
them out, so no later refresh or load brings them back. Then the fact and the marts are rebuilt in the
months of the touched orders. The bronze tables come last. Until its load is gone from there, it still
tells which orders are touched, so a run that stopped is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.jobs.incremental import ORDER_TABLES, affected_months, loads, rebuild_fact_months, rebuild_mart_months
from almacen.jobs.refresh import stored_totals
from almacen.jobs.warehouse import BRONZE, BRONZE_TABLES, ORDER_EXTRACTS, REQUESTS, SILVER, Warehouse
from almacen.sources.deliveries import file_marks
from almacen.sources.readers import raw_path, read_raw
from almacen.sources.writers import empty_partition, path_exists


def _record(wh: Warehouse, arrivals_dir: str) -> None:
    """Keep what the files of the delivery are known by."""
    for extract in ORDER_EXTRACTS:
        if path_exists(wh.spark, raw_path(arrivals_dir, extract, wh.fmt)):
            marks = file_marks(read_raw(wh.spark, arrivals_dir, extract, wh.fmt)).drop("path").withColumn("extract", F.lit(extract))
            if wh.withdrawn_files is not None:
                marks = marks.join(wh.withdrawn_files, marks.columns, "left_anti")
            marks.write.mode("append").parquet(wh.path(REQUESTS, "withdrawn_files"))


def withdraw_delivery(
    spark: SparkSession, raw_dir: str, arrivals_dir: str, load_id: str, root: str | None = None, fmt: str | None = None
) -> DataFrame:
    """Withdraw the order rows in ``arrivals_dir``, which were loaded as ``load_id`` into the warehouse
    built from ``raw_dir``. Returns the rows and revenue of every stored table afterwards.

    Running it again changes nothing. Other extracts of the same load stop the run before it changes
    anything. Rows that a full refresh or a stream has loaded from these files do not belong to
    ``load_id``; the next full refresh leaves them out.
    """
    wh = Warehouse(spark, raw_dir, fmt, root=root, stored_layers=(BRONZE, SILVER))
    others = [extract for extract in BRONZE_TABLES if extract not in ORDER_EXTRACTS and path_exists(spark, raw_path(arrivals_dir, extract, wh.fmt))]
    if others:
        raise ValueError(f"only order rows can be withdrawn, but {arrivals_dir} also holds {others}")
    _record(wh, arrivals_dir)
    withdrawn = [loads(wh, table, "=", load_id) for table in ORDER_TABLES]
    lines, headers = (loads(wh, table, "!=", load_id) for table in ORDER_TABLES)
    months, no_date = affected_months(wh.bronze_order_header, headers, withdrawn)
    if months or no_date:
        rebuild_fact_months(wh, lines, headers, months, no_date)
        rebuild_mart_months(wh, months)
        for table, rows in zip(ORDER_TABLES, withdrawn, strict=True):
            empty_partition(rows, wh.path(BRONZE, table), {"load_id": load_id})
    return stored_totals(Warehouse(spark, raw_dir, fmt, root=root))
