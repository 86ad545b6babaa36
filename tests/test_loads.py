"""Raw files: each belongs to one load, and each is checked before it is cleaned."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from almacen.jobs import reports, tables
from almacen.jobs.warehouse import Warehouse
from almacen.plans import forecast, marts
from almacen.sources.schemas import RAW_TABLES
from almacen.streaming.jobs import ingest_bronze_order_lines


@pytest.fixture
def landing(spark, small_dir, scratch):
    """A landing folder of small tables, each in two files."""
    into = f"{scratch}/landing-{uuid.uuid4().hex}"
    for table in RAW_TABLES:
        spark.read.parquet(f"{small_dir}/{table}.parquet").limit(200).repartition(2).write.parquet(f"{into}/{table}.parquet")
    return into


def test_a_file_read_by_a_full_load_is_not_streamed_again(spark, landing):
    folder, root = f"{landing}/order_lines.parquet", Warehouse(spark, landing).root
    stored = lambda: spark.read.parquet(f"{root}/bronze/bronze_order_line").count()
    more = spark.read.parquet(folder).limit(30)
    ingest_bronze_order_lines(spark, folder, root).awaitTermination()
    assert stored() == 200
    more.coalesce(1).write.mode("append").parquet(folder)
    tables.bronze_order_line(spark, landing)
    assert stored() == 230
    ingest_bronze_order_lines(spark, folder, root).awaitTermination()
    assert stored() == 230
    more.coalesce(1).write.mode("append").parquet(folder)
    ingest_bronze_order_lines(spark, folder, root).awaitTermination()
    assert stored() == 260


def test_one_odd_file_shows_in_the_schema_check_and_stops_cleaning(spark, landing):
    products = spark.read.parquet(f"{landing}/products.parquet").limit(5)
    products.drop("color").withColumn("weight", F.lit("1")).coalesce(1).write.mode("append").parquet(f"{landing}/products.parquet")
    bad = {(r.table_name, r.column_name): r.found_type for r in reports.raw_schema_check(spark, landing).where("not ok").collect()}
    assert bad == {("products", "color"): "missing, string", ("products", "weight"): "decimal(8,2), string"}
    with pytest.raises(ValueError, match="color"):
        tables.bronze_product(spark, landing)
    assert tables.bronze_category(spark, landing).count() == 8


def test_pivot_keeps_category_names_apart(spark):
    rows = [("a", n, 2024, "Enero", 1, i) for i, n in enumerate(["Ropa", "ROPA", "a`b", "x.y", None], 1)]
    sales = spark.createDataFrame(rows, "full_name string, category_name string, year int, month_name string, month int, revenue int")
    pivot = marts.customer_category_pivot(sales, ["Ropa", "ROPA", "a`b", "x.y"])
    assert pivot.columns[4:] == ["Ropa", "ROPA", "a`b", "x.y", "category_unknown"]
    assert [int(v) for v in pivot.collect()[0][4:]] == [1, 2, 3, 4, 5]


def test_forecast_is_near_and_blind_to_its_own_year(spark, data_root):
    monthly = reports.sales_by_category_month(spark, f"{data_root}/sf0.01").cache()
    found = {(r.category_name, r.month): r for r in forecast.sales_forecast_by_category(monthly).collect()}
    last = {r.category_name: float(r.s) for r in monthly.where("year = 2023").groupBy("category_name").agg(F.sum("revenue").alias("s")).collect()}
    assert len(found) == 12 * monthly.where("year < 2024").select("category_name").distinct().count()
    error = lambda guess: sum(abs(guess(r) - float(r.actual_revenue or 0)) for r in found.values())
    assert error(lambda r: r.forecast) <= 1.25 * error(lambda r: last.get(r.category_name, 0) / 12)
    blind = forecast.sales_forecast_by_category(monthly.where("year < 2024")).collect()
    assert {(r.category_name, r.month): round(r.forecast, 6) for r in blind} == {k: round(r.forecast, 6) for k, r in found.items()}
    assert forecast.sales_forecast_by_category(monthly.limit(0)).count() == 0
