"""A withdrawn delivery leaves every table as if it had never been loaded."""

from __future__ import annotations

import uuid
from pathlib import Path
from shutil import copy

import pytest
from pyspark.sql import functions as F

from almacen.jobs import withdrawal
from almacen.jobs.incremental import rebuild_fact_months, refresh_after_arrivals
from almacen.jobs.refresh import LAYER_JOBS, warehouse_full_refresh
from almacen.jobs.warehouse import Warehouse
from almacen.plans.expected import expected_sql
from almacen.plans.history import modified_at
from almacen.sources.schemas import RAW_TABLES
from tests.conftest import as_bag, duck

ORDERS = ("order_lines", "order_headers")


def _deliver(spark, raw_dir, into):
    """Three deliveries: rows changed before June 2023, in June, and later. The first holds all other tables."""
    for table in RAW_TABLES:
        rows = spark.read.parquet(f"{raw_dir}/{table}.parquet")
        if table not in ORDERS:
            rows.write.parquet(f"{into}/first/{table}.parquet")
            continue
        month = F.date_format(modified_at() if table == "order_headers" else "modified_date", "yyyy-MM")
        part = F.when(month == "2023-06", "june").when(month > "2023-06", "later").otherwise("first")
        for load in ("first", "june", "later"):
            rows.where(part == load).write.parquet(f"{into}/{load}/{table}.parquet")


def _same_tables(spark, con, wh):
    for layer, names in LAYER_JOBS.items():
        for name in names:
            expected = con.execute(expected_sql(name)).fetchall()
            columns = [d[0] for d in con.description]
            assert as_bag(wh.read(layer, name).select(*columns).collect()) == as_bag(expected), name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_withdrawn_rows_leave_every_table_and_stay_away(spark, data_root, scratch, monkeypatch, folder):
    raw_dir, root = f"{data_root}/{folder}", f"{scratch}/withdrawn-{uuid.uuid4().hex}"
    _deliver(spark, raw_dir, root)
    first = f"{root}/first"
    warehouse_full_refresh(spark, first, root=root)
    for load in ("june", "later"):
        refresh_after_arrivals(spark, first, f"{root}/{load}", load, root)
    loaded = Warehouse(spark, first, root=root).read("silver", "fact_sales").count()
    with monkeypatch.context() as broken:  # a run that stops after it has changed the fact
        broken.setattr(withdrawal, "rebuild_mart_months", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            withdrawal.withdraw_delivery(spark, first, f"{root}/june", "june", root)
    totals = as_bag(withdrawal.withdraw_delivery(spark, first, f"{root}/june", "june", root).collect())
    con = duck(raw_dir)
    for table in ORDERS:
        files = [f"{root}/{load}/{table}.parquet/*.parquet" for load in ("first", "later")]
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet({files})")
    wh = Warehouse(spark, first, root=root)
    assert wh.read("silver", "fact_sales").count() < loaded
    _same_tables(spark, con, wh)
    if folder == "odd":
        return
    assert as_bag(withdrawal.withdraw_delivery(spark, first, f"{root}/june", "june", root).collect()) == totals
    refresh_after_arrivals(spark, first, f"{root}/june", "june-again", root)
    _same_tables(spark, con, wh)


def test_months_that_only_the_delivery_filled_become_empty(spark, small_dir, scratch):
    root = f"{scratch}/withdrawn-{uuid.uuid4().hex}"
    for table in RAW_TABLES:
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        wrong = F.col("sales_order_id") % 2 == 0 if table in ORDERS else F.lit(False)
        if table == "order_headers":  # all even orders fall in a month of their own
            rows = rows.withColumn("order_date", F.when(wrong, F.lit("2031-05-04 00:00:00.000")).otherwise(F.col("order_date")))
        rows.where(~wrong).write.parquet(f"{root}/landing/{table}.parquet")
        if table in ORDERS:
            rows.where(wrong).write.parquet(f"{root}/wrong: 2/{table}.parquet")
    before = as_bag(warehouse_full_refresh(spark, f"{root}/landing", root=root).collect())
    refresh_after_arrivals(spark, f"{root}/landing", f"{root}/wrong: 2", "wrong: 2", root)
    mart = Warehouse(spark, f"{root}/landing", root=root).read("gold", "sales_by_territory_month")
    assert mart.where("year = 2031").count() > 0
    left = withdrawal.withdraw_delivery(spark, f"{root}/landing", f"{root}/wrong: 2", "wrong: 2", root)
    assert as_bag(left.select("job", "layer", "rows").collect()) == before
    for load in ("landing", "wrong: 2"):  # a landing folder that now holds the withdrawn files as well
        for table in RAW_TABLES if load == "landing" else ORDERS:
            _copy_files(f"{root}/{load}/{table}.parquet", f"{root}/all/{table}.parquet")
    assert as_bag(warehouse_full_refresh(spark, f"{root}/all", root=root).collect()) == before


def test_rebuilt_months_without_lines_become_empty(spark, small_dir, scratch):
    wh = Warehouse(spark, small_dir, root=f"{scratch}/emptied-{uuid.uuid4().hex}")
    wh.publish(wh.fact_sales, "silver", "fact_sales")
    fact = spark.read.parquet(wh.path("silver", "fact_sales"))
    before = {r.order_month: r["count"] for r in fact.groupBy("order_month").count().collect()}
    month = max(m for m in before if m)
    rebuild_fact_months(wh, wh.bronze_order_line.where("order_id IS NULL AND order_id IS NOT NULL"), wh.bronze_order_header, [month], True)
    after = spark.read.parquet(wh.path("silver", "fact_sales")).groupBy("order_month").count().collect()
    assert {r.order_month: r["count"] for r in after} == {m: n for m, n in before.items() if m not in (month, None)}


def _copy_files(source, into):
    Path(into).mkdir(parents=True, exist_ok=True)
    for file in Path(source).glob("part-*.parquet"):
        copy(file, into)
