"""The warehouse's equi-joins.

The generated calendar is broadcast: its size is fixed by its date range. Other sides are
broadcast only when the caller has checked their size (the product catalogue, counted before
line-level lookups); everything else grows with the business and is left to the planner,
which broadcasts a side that measures small and otherwise sort-merge joins, splitting skewed
partitions such as the ``-1`` key's at run time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A calendar of up to this many days is always small enough to send to every executor.
_CALENDAR_BROADCAST_DAYS = 400_000


def _calendar_side(calendar: DataFrame, days: int | None) -> DataFrame:
    if days is None or days <= _CALENDAR_BROADCAST_DAYS:
        return F.broadcast(calendar)
    return calendar


def join_customer_person(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """Customers with their person's type and display name; an unmatched customer keeps
    nulls. ``person_id`` in the result is the matched person's key."""
    p = persons.select(
        F.col("person_id").alias("__person_key"), "person_type", "full_name"
    )
    joined = customers.join(p, customers["person_id"] == p["__person_key"], "left")
    return joined.select(
        "customer_id",
        "territory_id",
        "person_type",
        "full_name",
        F.col("__person_key").alias("person_id"),
    )


def join_lines_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each order line with every header row of its order; headerless lines keep null header
    fields and lineless headers are omitted."""
    return lines.join(headers, "order_id", "left")


def join_product_subcategory(products: DataFrame, subcategories: DataFrame) -> DataFrame:
    """First hop of the product hierarchy; ``__sub_matched`` marks a found subcategory."""
    sub = subcategories.select(
        F.col("subcategory_id").alias("__sub_key"),
        F.col("category_id"),
        F.col("subcategory_name"),
        F.lit(True).alias("__sub_matched"),
    )
    return products.join(sub, products["subcategory_id"] == sub["__sub_key"], "left").drop(
        "__sub_key"
    )


def join_product_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Second hop of the product hierarchy; ``__cat_matched`` marks a found category."""
    cat = categories.select(
        F.col("category_id").alias("__cat_key"),
        F.col("category_name"),
        F.lit(True).alias("__cat_matched"),
    )
    return products.join(cat, products["category_id"] == cat["__cat_key"], "left").drop(
        "__cat_key"
    )


def calendar_days(start: str, end: str) -> int:
    return (date.fromisoformat(end) - date.fromisoformat(start)).days + 1


def join_calendar(
    fact: DataFrame,
    calendar: DataFrame,
    key: str = "order_date_key",
    columns: tuple[str, ...] = ("year", "month_name", "month"),
    days: int | None = None,
) -> DataFrame:
    """Add calendar attributes by the fact's date key. The inner join also drops rows whose
    key is null or outside the calendar."""
    cal = calendar.select(F.col("date_key").alias("__date_key"), *columns)
    cal = _calendar_side(cal, days)
    return fact.join(cal, fact[key] == cal["__date_key"], "inner").drop("__date_key")


def join_customer_labels(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Replace an aggregate's customer key by the customer's display name, one row per
    matching dimension row; unknown keys drop out."""
    names = customers.select("customer_id", "full_name")
    return totals.join(names, "customer_id", "inner").drop("customer_id")


def join_product_labels(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Replace an aggregate's product key by product, subcategory and category names, one row
    per matching dimension row; unknown keys drop out."""
    names = products.select("product_id", "product_name", "subcategory_name", "category_name")
    return totals.join(names, "product_id", "inner").drop("product_id")


def key_found(
    df: DataFrame, key: str, parent: DataFrame, parent_key: str, flag: str, broadcast_parent: bool = False
) -> DataFrame:
    """Add boolean ``flag``: true when ``df[key]`` equals some ``parent[parent_key]``.

    The parent's keys are de-duplicated first (partial aggregation before the shuffle), so
    the join cannot multiply rows. ``broadcast_parent`` sends the keys to every executor;
    pass it only when the parent is known to be small.
    """
    keys = (
        parent.select(F.col(parent_key).alias("__found_key"))
        .where(F.col("__found_key").isNotNull())
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    if broadcast_parent:
        keys = F.broadcast(keys)
    joined = df.join(keys, df[key] == keys["__found_key"], "left").drop("__found_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
