"""Runnable jobs for the sixteen warehouse tables and the two repaired variants.

Each job takes a session and a landing folder of raw extracts, builds its table, replaces it under
the warehouse root and returns the written table. Bronze jobs check their extract's schema and clean
its rows. The others read the stored bronze tables, later loads included, if all of them are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almacen.jobs.refresh import check_raw_schemas
from almacen.jobs.warehouse import BRONZE, BRONZE_TABLES, GOLD, SILVER, Warehouse
from almacen.sources.writers import table_exists


def _publish(spark: SparkSession, raw_dir: str, name: str, layer: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    if layer == BRONZE:
        check_raw_schemas(spark, raw_dir, tables=[raw for raw, table in BRONZE_TABLES.items() if table == name])
    elif all(table_exists(spark, wh.path(BRONZE, table)) for table in BRONZE_TABLES.values()):
        wh = Warehouse(spark, raw_dir, stored_layers=(BRONZE,))
    return wh.publish(getattr(wh, name), layer, name)


def bronze_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw categories to bronze, with the -1 and -2 members."""
    return _publish(spark, raw_dir, "bronze_category", BRONZE)


def bronze_subcategory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw subcategories to bronze; missing category keys become -1."""
    return _publish(spark, raw_dir, "bronze_subcategory", BRONZE)


def bronze_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw products to bronze: defaults, colour recoding, production flag, members."""
    return _publish(spark, raw_dir, "bronze_product", BRONZE)


def bronze_person(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw persons to key, type and display name, with members."""
    return _publish(spark, raw_dir, "bronze_person", BRONZE)


def bronze_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw customer accounts to three keys, malformed keys to -1, with members."""
    return _publish(spark, raw_dir, "bronze_customer", BRONZE)


def bronze_order_header(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw order headers with date keys; missing customer and territory to -1."""
    return _publish(spark, raw_dir, "bronze_order_header", BRONZE)


def bronze_order_line(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw order lines with parsed prices and gross line totals."""
    return _publish(spark, raw_dir, "bronze_order_line", BRONZE)


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension: customers with their person's type and name."""
    return _publish(spark, raw_dir, "dim_customer", SILVER)


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product dimension with subcategory and category names."""
    return _publish(spark, raw_dir, "dim_product", SILVER)


def dim_product_full_repair(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product dimension that also files unknown categories under 'No Encontrada'."""
    return _publish(spark, raw_dir, "dim_product_full_repair", SILVER)


def fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order-line fact with each line's header fields."""
    return _publish(spark, raw_dir, "fact_sales", SILVER)


def conformed_fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact with unknown customer and product keys sent to the -2 member."""
    return _publish(spark, raw_dir, "conformed_fact_sales", SILVER)


def sales_by_territory_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold: monthly revenue by the order's territory."""
    return _publish(spark, raw_dir, "sales_by_territory_month", GOLD)


def sales_by_customer_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold: monthly revenue per customer, shown by name."""
    return _publish(spark, raw_dir, "sales_by_customer_month", GOLD)


def sales_by_product_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold: monthly revenue per product, with its hierarchy names."""
    return _publish(spark, raw_dir, "sales_by_product_month", GOLD)


def sales_by_subcategory_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold: monthly revenue by category and subcategory name."""
    return _publish(spark, raw_dir, "sales_by_subcategory_month", GOLD)


def sales_by_customer_category_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold: monthly revenue by customer name and category name (marketing mart)."""
    return _publish(spark, raw_dir, "sales_by_customer_category_month", GOLD)
