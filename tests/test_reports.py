"""Reports against rows written out by hand."""

from __future__ import annotations

import tempfile

import pytest

from almacen.jobs import refresh
from almacen.jobs.warehouse import GOLD, Warehouse
from almacen.operators.conform import unmatched_rows
from almacen.plans import marts


def test_pivot_has_a_column_for_every_category(spark):
    names = [f"category {i}" for i in range(201)]
    sales = spark.createDataFrame(
        [("Ana", n, 2020, "Enero", 1, i) for i, n in enumerate(names)] + [("Ana", None, 2020, "Enero", 1, 7)],
        "full_name string, category_name string, year int, month_name string, month int, revenue int",
    )
    (row,) = marts.customer_category_pivot(sales, names).collect()
    assert [int(row[n]) for n in names] == list(range(201)) and row["category_unknown"] == 7


def test_orders_without_a_customer_belong_to_no_cohort(spark):
    orders = spark.createDataFrame(
        [(1, 2020, 1, 10), (1, 2020, 3, 5), (2, 2020, 1, 1), (-1, 2019, 5, 100), (-1, 2020, 1, 50)],
        "customer_id long, year int, month int, line_total int",
    )
    found = {tuple(r)[:6] + (int(r.revenue),) for r in marts.customer_first_order_cohorts(orders).collect()}
    assert found == {
        (2020, 1, 2020, 1, 0, 2, 11),
        (2020, 1, 2020, 3, 2, 1, 5),
        (None, None, 2019, 5, None, None, 100),
        (None, None, 2020, 1, None, None, 50),
    }


def test_shares_are_of_the_whole_month(spark):
    lines = spark.createDataFrame([(1, 2020, 1, 60), (2, 2020, 1, 20), (99, 2020, 1, 20)], "product_id long, year int, month int, line_total int")
    products = spark.createDataFrame([(1, " h", "U"), (2, "L", None)], "product_id long, class string, style string")
    found = {(r.product_class, r["style"]): r["share"] for r in marts.product_class_style_mix(lines, products).collect()}
    assert found == {("H", "U"): pytest.approx(0.6), ("L", None): pytest.approx(0.2)}


def test_distinct_products_count_each_once(spark):
    lines = spark.createDataFrame([(1, 2020, 5), (1, 2020, 5), (1, 2020, 6), (1, 2021, 5), (2, 2020, 5)], "customer_id long, year int, product_id long")
    found = {tuple(r) for r in marts.approx_distinct_products_by_customer_year(lines).collect()}
    assert found == {(1, 2020, 2.0), (1, 2021, 1.0), (2, 2020, 1.0)}


def test_parent_keys_lose_repeats_before_the_anti_join(spark, capsys):
    child = spark.createDataFrame([(1,), (2,)], "k long")
    unmatched_rows(child, spark.createDataFrame([(1,)] * 9, "k long"), "k").explain()
    plan = capsys.readouterr().out
    assert "HashAggregate(keys=[__parent_key" in plan and plan.index("LeftAnti") < plan.index("HashAggregate")


def test_a_mart_without_sales_is_an_empty_table(spark, small_dir):
    wh = Warehouse(spark, small_dir, root=tempfile.mkdtemp(prefix="empty-mart-"))
    mart = wh.publish(wh.sales_by_territory_month.limit(0), GOLD, "sales_by_territory_month")
    assert mart.count() == 0 and mart.columns == wh.sales_by_territory_month.columns


def test_cleaning_stops_on_one_changed_file_among_many(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="drift-")
    for table in ("product_categories", "product_subcategories", "products", "persons", "customer_accounts", "order_headers", "order_lines"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    lines.withColumnRenamed("unit_price", "price").limit(5).coalesce(1).write.mode("append").parquet(f"{folder}/order_lines.parquet")
    with pytest.raises(ValueError, match="price"):
        refresh.bronze_layer_refresh(spark, folder)
