"""Plan shape: built-in expressions only, no pair explosion, pruned scans, broadcast calendar."""

from __future__ import annotations

import re

import pytest

from almacen.jobs.warehouse import Warehouse
from almacen.plans import history, marts

SLOW_OR_QUADRATIC = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    ["fact_sales", "sales_by_territory_month", "sales_by_customer_month", "sales_by_product_month",
     "sales_by_subcategory_month", "sales_by_customer_category_month", "conformed_fact_sales"],
)
def test_no_python_or_cartesian(spark, small_dir, capsys, name):
    plan = _plan(getattr(Warehouse(spark, small_dir), name), capsys)
    for node in SLOW_OR_QUADRATIC:
        assert node not in plan


def test_calendar_is_broadcast_and_scans_are_pruned(spark, small_dir, capsys):
    plan = _plan(Warehouse(spark, small_dir).sales_by_territory_month, capsys)
    assert "BroadcastExchange" in plan
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    line_scan = next(s for s in schemas if "unit_price" in s)
    assert "rowguid" not in line_scan and "carrier_tracking_number" not in line_scan
    header_scan = next(s for s in schemas if "order_date" in s)
    assert "comment" not in header_scan and "purchase_order_number" not in header_scan


def test_top_k_limits_before_the_shuffle(spark, small_dir, capsys):
    plan = _plan(marts.top_products_by_month(Warehouse(spark, small_dir).counted_fact), capsys)
    assert "WindowGroupLimit" in plan


def test_marts_aggregate_partially_before_shuffling(spark, small_dir, capsys):
    plan = _plan(Warehouse(spark, small_dir).sales_by_territory_month, capsys)
    assert len(re.findall(r"HashAggregate", plan)) >= 2


def test_marketing_mart_plans_agree(spark, small_dir):
    from almacen.plans import gold
    from tests.conftest import as_bag

    wh = Warehouse(spark, small_dir)
    args = (wh.fact_sales, wh.dim_date, wh.dim_product, wh.dim_customer)
    broadcast = gold.sales_by_customer_category_month(*args, broadcast_products=True)
    summed_first = gold.sales_by_customer_category_month(*args, broadcast_products=False)
    assert as_bag(broadcast.collect()) == as_bag(summed_first.collect())
    assert wh.products_fit_broadcast


def test_history_folds_versions_without_unused_columns(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    rows = history.fact_sales_history(wh.raw("order_lines"), wh.raw("order_headers"))
    spark.conf.set("spark.sql.debug.maxToStringFields", 200)
    folds = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "max_by(" in line]
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert folds and not any(column in line for line in folds for column in ("rowguid", "carrier_tracking_number", "comment"))
