"""Further revenue reports over the counted fact.

``counted`` is the fact restricted to calendar days with the calendar's ``year``, ``month``,
``month_name``, ``quarter``, ``day_of_week`` and ``day_name`` (see
:func:`almacen.plans.gold.counted_fact`). Reports that group by header columns only take
``orders``, the same rows at order grain (:func:`almacen.plans.silver.order_fact`): measures
``line_total``, ``lines`` and ``net_amount`` are per-order sums, so line counts are summed. Reports that pair sales with a dimension sum by the
dimension key first, so the join sees one row per key and period instead of every line, and
a hot key (the best-selling product, the ``-1`` customer) is folded map-side before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almacen.operators.aggregates import top_k
from almacen.plans.gold import REVENUE, revenue

YEAR_MONTH = ("year", "month")
# The customer key of orders that name no customer.
NO_CUSTOMER = -1


def _sum_revenue(df: DataFrame, keys: list[str] | tuple[str, ...], measure: str = "line_total") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(measure).alias("revenue"))


def _via_dimension(
    counted: DataFrame, key: str, dimension: DataFrame, label: str, grain: tuple[str, ...] = YEAR_MONTH
) -> DataFrame:
    """Sum per dimension key and period, pair with every dimension row of the key (unknown
    keys drop out, repeated rows repeat), then sum per label and period."""
    per_key = _sum_revenue(counted, [key, *grain])
    labels = dimension.select(key, label)
    paired = per_key.join(labels, key, "inner")
    return _sum_revenue(paired, [label, *grain], "revenue")


def sales_by_category_month(subcategory_month: DataFrame) -> DataFrame:
    """The subcategory mart summed per category name and month."""
    totals = _sum_revenue(subcategory_month, ["category_name", "year", "month_name", "month"], "revenue")
    return totals.select("category_name", "year", "month_name", "month", revenue())


def sales_by_territory_year(counted: DataFrame) -> DataFrame:
    """Yearly gross revenue by the order's territory."""
    return _sum_revenue(counted, ["territory_id", "year"]).select("territory_id", "year", revenue())


def sales_by_quarter(orders: DataFrame) -> DataFrame:
    """Quarterly gross revenue and line count over all territories."""
    totals = orders.groupBy("year", "quarter").agg(
        F.sum("lines").alias("lines"), F.sum("line_total").alias("revenue")
    )
    return totals.select("year", "quarter", "lines", revenue())


def sales_by_weekday(orders: DataFrame) -> DataFrame:
    """Gross revenue and lines by year and day of week (Sunday = 1) with the Spanish name."""
    totals = orders.groupBy("year", "day_of_week", "day_name").agg(
        F.sum("lines").alias("lines"), F.sum("line_total").alias("revenue")
    )
    return totals.select("year", "day_of_week", "day_name", "lines", revenue())


def sales_by_color_month(counted: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly gross revenue by the bronze product's recoded colour."""
    totals = _via_dimension(counted, "product_id", products, "color")
    return totals.select("color", "year", "month", revenue())


def sales_by_person_type_month(counted: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly gross revenue by the buyer's person type (customer dimension)."""
    totals = _via_dimension(counted, "customer_id", customers, "person_type")
    return totals.select("person_type", "year", "month", revenue())


def sales_by_customer_territory_month(counted: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly gross revenue by the customer's territory instead of the order's."""
    per_customer = _sum_revenue(counted, ["customer_id", *YEAR_MONTH])
    territories = customers.select("customer_id", F.col("territory_id").alias("customer_territory_id"))
    paired = per_customer.join(territories, "customer_id", "inner")
    totals = _sum_revenue(paired, ["customer_territory_id", *YEAR_MONTH], "revenue")
    return totals.select(F.col("customer_territory_id").alias("territory_id"), "year", "month", revenue())


def sales_by_ship_method_month(counted: DataFrame) -> DataFrame:
    """Monthly gross revenue and distinct order count by shipping method."""
    totals = counted.groupBy("ship_method_id", *YEAR_MONTH).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("line_total").alias("revenue")
    )
    return totals.select("ship_method_id", "year", "month", "orders", revenue())


def sales_by_status_month(orders: DataFrame) -> DataFrame:
    """Monthly gross revenue and lines by order status (1 in process ... 6 cancelled)."""
    totals = orders.groupBy("status", *YEAR_MONTH).agg(
        F.sum("lines").alias("lines"), F.sum("line_total").alias("revenue")
    )
    return totals.select("status", "year", "month", "lines", revenue())


def net_sales_by_territory_month(orders: DataFrame) -> DataFrame:
    """Monthly revenue by territory, gross and net of the per-unit discount.

    The discount text is read like the price (``'0,10'`` is 0.10); missing or unreadable
    counts as 0 (see :func:`almacen.plans.silver.net_amount`). Net amounts are summed exactly
    and rounded half up to 3 places at the end.
    """
    totals = orders.groupBy("territory_id", *YEAR_MONTH).agg(
        F.sum("line_total").alias("gross_revenue"), F.sum("net_amount").alias("net_revenue")
    )
    return totals.select(
        "territory_id",
        "year",
        "month",
        F.col("gross_revenue").cast(REVENUE).alias("gross_revenue"),
        F.round("net_revenue", 3).cast(REVENUE).alias("net_revenue"),
    )


def units_sold_by_product_month(counted: DataFrame) -> DataFrame:
    """Monthly units and lines per product key as in the fact (-1 and unknown keys kept)."""
    return counted.groupBy("product_id", *YEAR_MONTH).agg(
        F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines")
    )


def orders_by_territory_month(orders: DataFrame) -> DataFrame:
    """Monthly orders, lines, revenue and average order value by the order's territory."""
    totals = orders.groupBy("territory_id", *YEAR_MONTH).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("line_total").alias("revenue"),
    )
    return totals.select(
        "territory_id",
        "year",
        "month",
        "orders",
        "lines",
        revenue(),
        (F.col("revenue").cast("double") / F.col("orders")).alias("average_order_value"),
    )


# Relative standard deviations of the distinct-count sketches: tight enough that every group
# lands within 5% of the exact count.
CUSTOMER_SKETCH_RSD = 0.01


def approx_distinct_customers_by_territory_month(counted: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per territory and month (HyperLogLog++ sketches,
    merged across partitions)."""
    return counted.groupBy("territory_id", *YEAR_MONTH).agg(
        F.approx_count_distinct("customer_id", CUSTOMER_SKETCH_RSD).cast("double").alias("customers")
    )


def approx_distinct_products_by_customer_year(counted: DataFrame) -> DataFrame:
    """Distinct products each customer key bought per year.

    A customer buys few products, so their keys take less room than a sketch would, and the
    count is exact; repeats fold before the shuffle.
    """
    bought = counted.select("customer_id", "year", "product_id").distinct()
    return bought.groupBy("customer_id", "year").agg(F.count("product_id").cast("double").alias("products"))


# Rank accuracy of the quantile sketch: relative rank error about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_line_total_quantiles_by_category(
    counted: DataFrame, products: DataFrame, broadcast_products: bool = False
) -> DataFrame:
    """Approximate median and 90th percentile of line totals per category name and year.

    Quantile sketches merge across partitions, so a category's lines are never gathered in
    one task. With ``broadcast_products`` (the caller checked the product dimension is
    small) each line looks up its category in a broadcast map, so the best-selling product
    never lands in one skewed join partition.
    """
    lines = counted.where(F.col("line_total").isNotNull()).select("product_id", "year", "line_total")
    categories = products.select("product_id", "category_name")
    if broadcast_products:
        categories = F.broadcast(categories)
    paired = lines.join(categories, "product_id", "inner")
    q = F.percentile_approx(F.col("line_total").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    stats = paired.groupBy("category_name", "year").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("__q")
    )
    return stats.select(
        "category_name",
        "year",
        "lines",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
    )


def top_products_by_month(counted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest gross revenue per month; ties by product key."""
    totals = _sum_revenue(counted, ["product_id", *YEAR_MONTH]).where(F.col("revenue").isNotNull())
    ranked = top_k(totals, YEAR_MONTH, [F.col("revenue").desc(), F.col("product_id").asc()], k)
    return ranked.select("year", "month", "rank", "product_id", revenue())


def top_customers_by_month(counted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer keys with the highest gross revenue per month; ties by key."""
    totals = _sum_revenue(counted, ["customer_id", *YEAR_MONTH]).where(F.col("revenue").isNotNull())
    ranked = top_k(totals, YEAR_MONTH, [F.col("revenue").desc(), F.col("customer_id").asc()], k)
    return ranked.select("year", "month", "rank", "customer_id", revenue())


def _month_index(year: str = "year", month: str = "month"):
    return F.col(year) * 12 + F.col(month) - 1


def territory_month_over_month(territory_month: DataFrame) -> DataFrame:
    """Each territory month beside the calendar month before it and the change.

    A territory's history is a few rows per month, so a window per territory ordered by a
    month index finds exactly the previous calendar month (not merely the previous row).
    """
    idx = territory_month.withColumn("__m", _month_index())
    w = Window.partitionBy("territory_id").orderBy("__m").rangeBetween(-1, -1)
    with_prev = idx.withColumn("previous_revenue", F.max("revenue").over(w))
    return with_prev.select(
        "territory_id",
        "year",
        "month",
        F.col("revenue").cast(REVENUE).alias("revenue"),
        F.col("previous_revenue").cast(REVENUE).alias("previous_revenue"),
        (F.col("revenue") - F.col("previous_revenue")).cast(REVENUE).alias("change"),
    )


def territory_year_to_date(territory_month: DataFrame) -> DataFrame:
    """Running year-to-date revenue per territory by month (at most twelve rows a window)."""
    w = (
        Window.partitionBy("territory_id", "year")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return territory_month.select(
        "territory_id",
        "year",
        "month",
        F.col("revenue").cast(REVENUE).alias("revenue"),
        F.sum("revenue").over(w).cast(REVENUE).alias("ytd_revenue"),
    )


def customer_category_pivot(customer_category_month: DataFrame, category_names: list[str]) -> DataFrame:
    """Marketing view: one row per customer name and month, one revenue column per category.

    ``category_names`` are the revenue columns (the category dimension's names, compared exactly);
    naming them avoids an extra job to discover them. Sales whose category name is null land in the
    ``category_unknown`` column.
    """
    labelled = customer_category_month.withColumn(
        "__category", F.coalesce(F.col("category_name"), F.lit("category_unknown"))
    )
    values = dict.fromkeys([*category_names, "category_unknown"])
    sums = [F.sum(F.when(F.col("__category") == F.lit(v), F.col("revenue"))).cast(REVENUE).alias(v) for v in values]
    return labelled.groupBy("full_name", "year", "month_name", "month").agg(*sums)


def customer_first_order_cohorts(orders: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first counted order, with how many of them
    bought and what they spent in each month since.

    Orders are first summed per customer and month, so the cohort lookup and the final
    grouping see one row per customer and month, never raw lines. Orders without a customer
    (key -1) belong to no cohort: their revenue stands in rows without a cohort or a number
    of customers.
    """
    monthly = orders.groupBy("customer_id", *YEAR_MONTH).agg(F.sum("line_total").alias("revenue"))
    month_index = F.col("year") * 12 + F.col("month") - 1
    known = F.col("customer_id") != NO_CUSTOMER
    first = monthly.groupBy("customer_id").agg(F.min(F.when(known, month_index)).alias("__first"))
    paired = monthly.join(first, "customer_id", "inner")
    cohorts = paired.groupBy(
        (F.floor(F.col("__first") / 12)).cast("int").alias("cohort_year"),
        (F.col("__first") % 12 + 1).cast("int").alias("cohort_month"),
        *YEAR_MONTH,
    ).agg(F.count("__first").alias("__customers"), F.sum("revenue").alias("revenue"))
    return cohorts.select(
        "cohort_year",
        "cohort_month",
        "year",
        "month",
        (F.col("year") * 12 + F.col("month") - 1 - (F.col("cohort_year") * 12 + F.col("cohort_month") - 1))
        .cast("int")
        .alias("months_since_first"),
        F.when(F.col("cohort_year").isNotNull(), F.col("__customers")).alias("customers"),
        revenue(),
    )


def sales_by_product_line_month(counted: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Monthly gross revenue by the catalogue's product line, trimmed and upper-cased (the
    export pads and mixes case); products without a line form the null group, and lines
    whose product is missing or unknown (no catalogue row) drop out."""
    lines = raw_products.select(
        "product_id", F.upper(F.trim(F.col("product_line"))).alias("product_line")
    )
    totals = _via_dimension(counted, "product_id", lines, "product_line")
    return totals.select("product_line", "year", "month", revenue())


def product_class_style_mix(counted: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Monthly gross revenue by the catalogue's class and style (trimmed and upper-cased;
    missing ones form the null group) with each group's share of the month's whole revenue,
    products outside the catalogue included.

    Lines are summed per product and month before the catalogue lookup, and the months'
    totals come from the same sums.
    """
    attributes = raw_products.select(
        "product_id",
        F.upper(F.trim(F.col("class"))).alias("product_class"),
        F.upper(F.trim(F.col("style"))).alias("style"),
    )
    per_product = _sum_revenue(counted, ["product_id", *YEAR_MONTH])
    paired = per_product.join(attributes, "product_id", "inner")
    totals = _sum_revenue(paired, ["product_class", "style", *YEAR_MONTH], "revenue")
    months = _sum_revenue(per_product, YEAR_MONTH, "revenue").withColumnRenamed("revenue", "__month")
    return totals.join(months, [*YEAR_MONTH]).select(
        "product_class",
        "style",
        "year",
        "month",
        revenue(),
        F.try_divide(F.col("revenue").cast("double"), F.col("__month").cast("double")).alias("share"),
    )
