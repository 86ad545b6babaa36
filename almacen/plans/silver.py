"""Bronze to silver: the customer and product dimensions and the order-line fact.

The calendar dimension is generated (``almacen.functions.dates.dim_date``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.functions.columns import decimal_comma
from almacen.operators.conform import repair_orphans
from almacen.operators.joins import (
    join_customer_person,
    join_lines_headers,
    join_product_category,
    join_product_subcategory,
    key_found,
)

SUBCATEGORY_NOT_FOUND = "SubCategoria No Encontrada"
CATEGORY_NOT_FOUND = "Categoria No Encontrada"

DIM_PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "list_price",
    "size",
    "weight",
    "product_class",
    "style",
    "color",
    "in_production",
    "subcategory_name",
    "category_name",
)

FACT_COLUMNS = (
    "order_id",
    "order_line_id",
    "quantity",
    "product_id",
    "unit_price",
    "line_total",
    "unit_discount",
    "status",
    "customer_id",
    "territory_id",
    "ship_method_id",
    "order_date_key",
    "due_date_key",
    "ship_date_key",
)


def dim_customer(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """Each bronze customer row with its person's type and display name. A person key that
    names no person gives nulls (orphans are not repaired)."""
    return join_customer_person(customers, persons)


def _flatten_products(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    first = join_product_subcategory(products.drop("category_id"), subcategories)
    repaired = repair_orphans(
        first, "__sub_matched", {"category_id": -2, "subcategory_name": SUBCATEGORY_NOT_FOUND}
    )
    return join_product_category(repaired, categories)


def dim_product(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with subcategory and category names. A subcategory key naming no subcategory
    is filed under 'SubCategoria No Encontrada' and category -2; a category key naming no
    category leaves the category name null."""
    flat = _flatten_products(products, subcategories, categories)
    return flat.select(*DIM_PRODUCT_COLUMNS)


def dim_product_full_repair(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """As :func:`dim_product`, but a category key naming no category gives
    'Categoria No Encontrada', so no product has a null category name."""
    flat = _flatten_products(products, subcategories, categories)
    flat = repair_orphans(flat, "__cat_matched", {"category_name": CATEGORY_NOT_FOUND})
    return flat.select(*DIM_PRODUCT_COLUMNS)


def fact_sales(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per order line and header row of its order; headerless lines keep null header
    columns. The line's modified date is dropped."""
    return join_lines_headers(lines.drop("modified_date"), headers).select(*FACT_COLUMNS)


def _send_unknown_to_member(
    df: DataFrame, key: str, parent: DataFrame, flag: str, broadcast_parent: bool = False
) -> DataFrame:
    """Replace ``df[key]`` by -2 where it names no ``parent`` row; null stays null."""
    flagged = key_found(df, key, parent, key, flag, broadcast_parent)
    fixed = F.when(F.col(key).isNotNull() & ~F.col(flag), F.lit(-2).cast("bigint")).otherwise(F.col(key))
    return flagged.withColumn(key, fixed).drop(flag)


def conformed_fact_sales(
    lines: DataFrame,
    headers: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    broadcast_products: bool = False,
) -> DataFrame:
    """The fact with customer and product keys that name no dimension row sent to the -2
    member, so marts joining those dimensions keep the revenue. Null keys (headerless
    lines) stay null.

    Products are checked on the lines and customers on the headers, before the two meet, so
    no check runs on the (larger) joined fact. ``broadcast_products`` (the caller checked the
    catalogue is small) keeps the best-selling product out of a skewed join partition.
    """
    lines = _send_unknown_to_member(lines, "product_id", products, "__product_found", broadcast_products)
    headers = _send_unknown_to_member(headers, "customer_id", customers, "__customer_found")
    return fact_sales(lines, headers)


# Order-grain fact: the header columns of the fact with each order's lines already summed.
ORDER_FACT_COLUMNS = (
    "order_id",
    "line_total",
    "lines",
    "net_amount",
    "status",
    "customer_id",
    "territory_id",
    "ship_method_id",
    "order_date_key",
    "due_date_key",
    "ship_date_key",
)


def net_amount(line_total: str = "line_total", discount: str = "unit_discount"):
    """A line's amount net of its per-unit discount (read like the price; missing or
    unreadable counts as no discount)."""
    rate = F.coalesce(decimal_comma(discount, 8, 3), F.lit(0).cast("decimal(8,3)"))
    return F.col(line_total) * (F.lit(1) - rate)


def order_totals(lines: DataFrame) -> DataFrame:
    """Each order's gross total, line count and net total.

    Lines of one order sit close together in the extract, so the partial aggregation before
    the shuffle folds most of them away, and the result is already partitioned by order id
    for the join with the headers.
    """
    return lines.groupBy("order_id").agg(
        F.sum("line_total").alias("line_total"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(net_amount()).alias("net_amount"),
    )


def order_fact(totals: DataFrame, headers: DataFrame) -> DataFrame:
    """Order totals with every header row of their order; summing any measure over this
    equals summing it over the line-grain fact, for groupings by header columns."""
    return totals.join(headers, "order_id", "left").select(*ORDER_FACT_COLUMNS)


def order_fact_from_lines(fact: DataFrame) -> DataFrame:
    """The line-grain fact in the order-fact shape (one line per row)."""
    return fact.select(
        "order_id",
        "line_total",
        F.lit(1).cast("bigint").alias("lines"),
        net_amount().alias("net_amount"),
        *ORDER_FACT_COLUMNS[4:],
    )
