"""Bronze and silver builders on small hand-made rows, odd rows included."""

from __future__ import annotations

from decimal import Decimal

import pytest

from almacen.plans import bronze, gold, silver
from almacen.functions.dates import dim_date
from almacen.sources.schemas import (
    CUSTOMER_ACCOUNTS,
    ORDER_HEADERS,
    ORDER_LINES,
    PERSONS,
    PRODUCT_CATEGORIES,
    PRODUCT_SUBCATEGORIES,
    PRODUCTS,
)


def _raw(spark, schema, rows):
    """Rows given by the fields they set; every other field is null."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


@pytest.fixture
def hierarchy(spark):
    categories = bronze.bronze_category(_raw(spark, PRODUCT_CATEGORIES, [
        {"product_category_id": "1", "name": "Cycles"},
        {"product_category_id": " 2 ", "name": "Parts"},
    ]))
    subcategories = bronze.bronze_subcategory(_raw(spark, PRODUCT_SUBCATEGORIES, [
        {"product_subcategory_id": "10", "product_category_id": "1", "name": "Road"},
        {"product_subcategory_id": "11", "product_category_id": None, "name": "Loose "},
        {"product_subcategory_id": "12", "product_category_id": "77", "name": "Orphan"},
    ]))
    products = bronze.bronze_product(_raw(spark, PRODUCTS, [
        {"product_id": 1, "name": "A", "product_subcategory_id": "10", "make_flag": "1", "color": "ROJO"},
        {"product_id": 2, "name": "B", "product_subcategory_id": None, "make_flag": "true"},
        {"product_id": 3, "name": "C", "product_subcategory_id": "9999", "make_flag": "01"},
        {"product_id": 4, "name": "D", "product_subcategory_id": " 11", "make_flag": "1.0"},
        {"product_id": 5, "name": "E", "product_subcategory_id": "12"},
    ]))
    return categories, subcategories, products


def test_members_are_appended(hierarchy):
    categories, subcategories, products = hierarchy
    assert sorted(categories.collect()) == sorted([(1, "Cycles"), (2, "Parts"), (-1, "Categoria No Informada"),
                                                   (-2, "Categoria No Encontrada")])
    assert (-1, -1, "SubCategoria No Informada") in subcategories.collect()
    by_id = {r.product_id: r for r in products.collect()}
    assert by_id[-1].product_name == "Producto No Informado "
    assert by_id[-2].subcategory_id == -2 and by_id[-2].list_price == Decimal("0.00")
    assert by_id[1].in_production and not by_id[2].in_production and by_id[3].in_production
    assert not by_id[4].in_production and by_id[4].subcategory_id == 11
    assert by_id[1].color == "Red" and by_id[2].color == "Sin Color" and by_id[2].size == "Sin Tamaño"


def test_dim_product_repairs_subcategories_only(hierarchy):
    categories, subcategories, products = hierarchy
    dim = {r.product_id: (r.subcategory_name, r.category_name)
           for r in silver.dim_product(products, subcategories, categories).collect()}
    assert dim[1] == ("Road", "Cycles")
    assert dim[2] == ("SubCategoria No Informada", "Categoria No Informada")
    assert dim[3] == ("SubCategoria No Encontrada", "Categoria No Encontrada")
    assert dim[4] == ("Loose ", "Categoria No Informada")
    assert dim[5] == ("Orphan", None)
    repaired = {r.product_id: r.category_name
                for r in silver.dim_product_full_repair(products, subcategories, categories).collect()}
    assert repaired[5] == "Categoria No Encontrada" and repaired[1] == "Cycles"


def test_dim_customer(spark):
    persons = bronze.bronze_person(_raw(spark, PERSONS, [
        {"business_entity_id": 7, "person_type": "IN", "first_name": "Ana", "last_name": "Ruiz"},
    ]))
    customers = bronze.bronze_customer(_raw(spark, CUSTOMER_ACCOUNTS, [
        {"customer_id": 100, "person_id": "7", "territory_id": 3},
        {"customer_id": 101, "person_id": "NULL"},
        {"customer_id": 102, "person_id": "555", "territory_id": 1},
        {"customer_id": 103, "person_id": "7.0", "territory_id": 2},
        {"customer_id": 100, "person_id": "7", "territory_id": 3},
    ]))
    dim = silver.dim_customer(customers, persons).collect()
    by_id = {}
    for r in dim:
        by_id.setdefault(r.customer_id, []).append(r)
    assert len(by_id[100]) == 2 and by_id[100][0].full_name == " Ana  Ruiz"
    assert by_id[101][0].full_name == "Persona No Informada" and by_id[101][0].territory_id == -1
    assert by_id[102][0].full_name is None and by_id[102][0].person_id is None
    assert by_id[103][0].person_id == -1
    assert by_id[-2][0].full_name == "Persona No Encontrada"


def test_fact_keeps_headerless_lines_and_marts_drop_them(spark):
    headers = bronze.bronze_order_header(_raw(spark, ORDER_HEADERS, [
        {"sales_order_id": 1, "order_date": "2020-03-01 10:00:00.000", "status": 5, "territory_id": 4,
         "customer_id": 9, "ship_method_id": 1},
        {"sales_order_id": 2, "order_date": "1999-12-31 10:00:00.000", "status": 5, "ship_method_id": 1},
        {"sales_order_id": 3, "order_date": "N/D", "status": 5, "ship_method_id": 1},
    ]))
    lines = bronze.bronze_order_line(_raw(spark, ORDER_LINES, [
        {"sales_order_id": 1, "sales_order_detail_id": 1, "order_qty": 2, "unit_price": "10,5"},
        {"sales_order_id": 1, "sales_order_detail_id": 2, "order_qty": 1, "unit_price": "n/a"},
        {"sales_order_id": 2, "sales_order_detail_id": 3, "order_qty": 1, "unit_price": "1,0"},
        {"sales_order_id": 3, "sales_order_detail_id": 4, "order_qty": 1, "unit_price": "1,0"},
        {"sales_order_id": 8, "sales_order_detail_id": 5, "order_qty": 1, "unit_price": "1,0"},
    ]))
    fact = silver.fact_sales(lines, headers)
    rows = {r.order_line_id: r for r in fact.collect()}
    assert len(rows) == 5 and rows[5].status is None and rows[5].customer_id is None
    assert rows[1].customer_id == 9 and rows[3].order_date_key == 19991231 and rows[4].order_date_key is None
    mart = gold.sales_by_territory_month(fact, dim_date(spark)).collect()
    assert [(r.territory_id, r.year, r.month_name, r.revenue) for r in mart] == [(4, 2020, "Marzo", Decimal("21.000"))]
