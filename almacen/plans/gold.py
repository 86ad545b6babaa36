"""Silver to gold: the five monthly revenue marts.

Every mart counts the fact rows whose order date is a day of the calendar, so null and
out-of-range dates (and with them headerless lines) drop out. Revenue is gross (the discount is
never applied) and exact: ``decimal(38,3)``.

Sums are taken by key before dimension labels are joined, which shrinks the fact to one row
per key and month before any shuffle of the join, and keeps namesakes apart where the grain is
the key (customer and product marts) while merging them where the grain is the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almacen.operators.aggregates import MONTH_GRAIN, monthly_sum, monthly_sum_multi, reaggregate
from almacen.operators.joins import join_calendar, join_customer_labels, join_product_labels

REVENUE = T.DecimalType(38, 3)


def revenue(c: Column | str = "revenue") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(REVENUE).alias("revenue")


def counted_fact(
    fact: DataFrame,
    calendar: DataFrame,
    columns: tuple[str, ...] = MONTH_GRAIN,
    calendar_days: int | None = None,
) -> DataFrame:
    """Fact rows whose order date is a calendar day, with the calendar's attributes.

    ``calendar_days`` (the calendar's row count, known from its date range) lets the join
    broadcast the calendar only while it is small.
    """
    return join_calendar(fact, calendar, "order_date_key", columns, calendar_days)


def sales_by_territory_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly gross revenue by the order's territory (-1 when it was missing)."""
    totals = monthly_sum(counted_fact(fact, calendar), "territory_id")
    return totals.select("territory_id", *MONTH_GRAIN, revenue())


def sales_by_customer_month(fact: DataFrame, calendar: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly gross revenue per customer key, shown by the customer's display name; one row
    per matching customer dimension row, none for unknown customers."""
    totals = monthly_sum(counted_fact(fact, calendar), "customer_id")
    labelled = join_customer_labels(totals, customers)
    return labelled.select(*MONTH_GRAIN, revenue(), "full_name")


def sales_by_product_month(fact: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly gross revenue per product key, shown with product, subcategory and category
    names; unknown products drop out."""
    totals = monthly_sum(counted_fact(fact, calendar), "product_id")
    labelled = join_product_labels(totals, products)
    return labelled.select(
        *MONTH_GRAIN, revenue(), "product_name", "subcategory_name", "category_name"
    )


def sales_by_subcategory_month(product_month: DataFrame) -> DataFrame:
    """The product mart summed again by category and subcategory name (names compared
    exactly, null names one group); no subtotal rows."""
    totals = reaggregate(product_month, ["category_name", "subcategory_name", *MONTH_GRAIN])
    return totals.select("category_name", "subcategory_name", *MONTH_GRAIN, revenue())


def sales_by_customer_category_month(
    fact: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    broadcast_products: bool = False,
) -> DataFrame:
    """Marketing mart: monthly gross revenue by customer display name and category name.

    Sums per product, customer and month are paired with every product and customer
    dimension row of their keys (unknown keys vanish, repeated rows repeat) and summed per
    name, category and month. Exact decimal addition lets the plan choose its grouping:

    * with ``broadcast_products`` (the caller checked the product dimension is small), each
      line looks up its category in a broadcast map and lines are summed straight to
      customer x category x month, a much smaller grain, with a single shuffle;
    * otherwise lines are first summed per product, customer and month, and only those sums
      are joined to the products and folded to customer x category.
    """
    counted = counted_fact(fact, calendar)
    categories = products.select("product_id", "category_name")
    if broadcast_products:
        with_category = counted.join(F.broadcast(categories), "product_id", "inner")
        by_customer_category = monthly_sum_multi(with_category, ["customer_id", "category_name"])
    else:
        by_product_customer = monthly_sum_multi(counted, ["product_id", "customer_id"])
        with_category = by_product_customer.join(categories, "product_id", "inner")
        by_customer_category = reaggregate(with_category, ["customer_id", "category_name", *MONTH_GRAIN])
    names = customers.select("customer_id", "full_name")
    with_name = by_customer_category.join(names, "customer_id", "inner")
    totals = reaggregate(with_name, ["full_name", "category_name", *MONTH_GRAIN])
    return totals.select("full_name", "category_name", *MONTH_GRAIN, revenue())
