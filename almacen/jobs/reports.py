"""Runnable reports: revenue analyses, data-quality checks and version handling.

Each takes a session and a landing folder of raw extracts and returns its result as a lazy
DataFrame; the few whose purpose includes a stored table (quarantine, current state) also
replace that table and return it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from almacen.jobs.warehouse import CHECKS, GOLD, MARTS, SILVER, Warehouse
from almacen.operators.versions import merge_latest, read_current
from almacen.plans import changes, customers, forecast, history, marts, quality
from almacen.sources.readers import found_types
from almacen.sources.schemas import RAW_SCHEMAS
from almacen.sources.writers import table_exists

CURRENT = "current"


# -- revenue reports ----------------------------------------------------------------------


def sales_by_category_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly gross revenue by category name."""
    return marts.sales_by_category_month(Warehouse(spark, raw_dir).sales_by_subcategory_month)


def sales_by_territory_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly gross revenue by the order's territory."""
    return marts.sales_by_territory_year(Warehouse(spark, raw_dir).counted_orders)


def sales_by_quarter(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarterly gross revenue and lines over all territories."""
    return marts.sales_by_quarter(Warehouse(spark, raw_dir).counted_orders)


def sales_by_weekday(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gross revenue by year and day of week of the order date."""
    return marts.sales_by_weekday(Warehouse(spark, raw_dir).counted_orders)


def sales_by_color_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly gross revenue by the product's cleaned colour."""
    wh = Warehouse(spark, raw_dir)
    return marts.sales_by_color_month(wh.counted_fact, wh.bronze_product)


def sales_by_person_type_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly gross revenue by the buyer's person type."""
    wh = Warehouse(spark, raw_dir)
    return marts.sales_by_person_type_month(wh.counted_orders, wh.dim_customer)


def sales_by_customer_territory_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly gross revenue by the customer's own territory."""
    wh = Warehouse(spark, raw_dir)
    return marts.sales_by_customer_territory_month(wh.counted_orders, wh.bronze_customer)


def sales_by_ship_method_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly gross revenue and order count by shipping method."""
    return marts.sales_by_ship_method_month(Warehouse(spark, raw_dir).counted_orders)


def sales_by_status_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly gross revenue by order status."""
    return marts.sales_by_status_month(Warehouse(spark, raw_dir).counted_orders)


def net_sales_by_territory_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue by territory, gross and net of the carried discount."""
    return marts.net_sales_by_territory_month(Warehouse(spark, raw_dir).counted_orders)


def units_sold_by_product_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly units and lines per product key."""
    return marts.units_sold_by_product_month(Warehouse(spark, raw_dir).counted_fact)


def orders_by_territory_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly orders, lines, revenue and average order value by territory."""
    return marts.orders_by_territory_month(Warehouse(spark, raw_dir).counted_orders)


def approx_distinct_customers_by_territory_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct buying customers per territory and month."""
    return marts.approx_distinct_customers_by_territory_month(Warehouse(spark, raw_dir).counted_orders)


def approx_distinct_products_by_customer_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct products per customer key and year."""
    return marts.approx_distinct_products_by_customer_year(Warehouse(spark, raw_dir).counted_fact)


def approx_line_total_quantiles_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line totals per category and year."""
    wh = Warehouse(spark, raw_dir)
    return marts.approx_line_total_quantiles_by_category(
        wh.counted_fact, wh.dim_product, broadcast_products=wh.products_fit_broadcast
    )


def top_products_by_month(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """The ten best-selling products of each month."""
    return marts.top_products_by_month(Warehouse(spark, raw_dir).counted_fact, k)


def top_customers_by_month(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """The ten customer keys with the most revenue in each month."""
    return marts.top_customers_by_month(Warehouse(spark, raw_dir).counted_orders, k)


def territory_month_over_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each territory month beside the previous calendar month."""
    return marts.territory_month_over_month(Warehouse(spark, raw_dir).sales_by_territory_month)


def territory_year_to_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running year-to-date revenue per territory."""
    return marts.territory_year_to_date(Warehouse(spark, raw_dir).sales_by_territory_month)


def customer_category_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer name x month rows with one revenue column per category.

    The pivot columns are the names of the category table, which is a fixed, small
    catalogue list, so collecting them is bounded.
    """
    wh = Warehouse(spark, raw_dir)
    names = [r[0] for r in wh.bronze_category.select("category_name").distinct().collect() if r[0] is not None]
    return marts.customer_category_pivot(wh.sales_by_customer_category_month, sorted(names))


def customer_first_order_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Buying customers and revenue per first-order cohort and month."""
    return marts.customer_first_order_cohorts(Warehouse(spark, raw_dir).counted_orders)


def sales_by_product_line_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly gross revenue by the catalogue's product line."""
    wh = Warehouse(spark, raw_dir)
    return marts.sales_by_product_line_month(wh.counted_fact, wh.raw("products"))


def product_class_style_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue and share by the catalogue's cleaned class and style."""
    wh = Warehouse(spark, raw_dir)
    return marts.product_class_style_mix(wh.counted_fact, wh.raw("products"))


# -- data quality -------------------------------------------------------------------------


def headerless_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines whose order has no header."""
    wh = Warehouse(spark, raw_dir)
    return quality.headerless_order_lines(wh.bronze_order_line, wh.raw("order_headers"))


def headers_without_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders with a header and no lines."""
    wh = Warehouse(spark, raw_dir)
    return quality.headers_without_lines(wh.raw("order_headers"), wh.raw("order_lines"))


def unknown_product_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines whose product key names no product."""
    wh = Warehouse(spark, raw_dir)
    return quality.unknown_product_lines(wh.bronze_order_line, wh.bronze_product)


def unknown_customer_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order headers whose customer key names no customer."""
    wh = Warehouse(spark, raw_dir)
    return quality.unknown_customer_orders(wh.bronze_order_header, wh.bronze_customer)


def unknown_person_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers whose person key names no person."""
    wh = Warehouse(spark, raw_dir)
    return quality.unknown_person_customers(wh.bronze_customer, wh.bronze_person)


def orphan_subcategory_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Subcategories pointing at a category that does not exist."""
    wh = Warehouse(spark, raw_dir)
    return quality.orphan_subcategory_categories(wh.bronze_subcategory, wh.bronze_category)


def unknown_subcategory_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products whose subcategory key names no subcategory."""
    wh = Warehouse(spark, raw_dir)
    return quality.unknown_subcategory_products(wh.bronze_product, wh.bronze_subcategory)


def dimension_key_tables(wh: Warehouse) -> dict[str, tuple[DataFrame, str]]:
    return {
        "bronze_category": (wh.bronze_category, "category_id"),
        "bronze_subcategory": (wh.bronze_subcategory, "subcategory_id"),
        "bronze_product": (wh.bronze_product, "product_id"),
        "bronze_person": (wh.bronze_person, "person_id"),
        "bronze_customer": (wh.bronze_customer, "customer_id"),
    }


def duplicate_dimension_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keys repeated within the five bronze dimension tables."""
    return quality.duplicate_dimension_keys(dimension_key_tables(Warehouse(spark, raw_dir)))


def repeated_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw order-line rows exported more than once."""
    return quality.repeated_order_lines(Warehouse(spark, raw_dir).raw("order_lines"))


def raw_parse_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing and unreadable values of the parsed raw text fields."""
    wh = Warehouse(spark, raw_dir)
    return quality.raw_parse_failures({t: wh.raw(t) for t in RAW_SCHEMAS})


def raw_schema_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw extract columns and types against the declared schemas."""
    return quality.raw_schema_check(spark, RAW_SCHEMAS, found_types(spark, raw_dir, list(RAW_SCHEMAS)))


def order_line_quarantine(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Raw order lines without a computable total, written to the quarantine table. The table also
    keeps what a replay of the lines needs."""
    wh = Warehouse(spark, raw_dir, root=root)
    replay = ("product_id", "unit_price_discount", "modified_date")
    return wh.publish(quality.order_line_quarantine(wh.raw("order_lines"), replay), CHECKS, "order_line_quarantine").drop(*replay)


def order_date_issues(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order headers that fall out of every mart because of their order date."""
    return quality.order_date_issues(Warehouse(spark, raw_dir).raw("order_headers"))


def late_order_lines(spark: SparkSession, raw_dir: str, days: int = 30) -> DataFrame:
    """Order lines modified more than 30 days after their order date."""
    wh = Warehouse(spark, raw_dir)
    return quality.late_order_lines(wh.raw("order_lines"), wh.raw("order_headers"), days)


def revenue_loss_by_reason(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact revenue split by the reason it is missing from the marts."""
    wh = Warehouse(spark, raw_dir)
    return quality.revenue_loss_by_reason(
        wh.bronze_order_line,
        wh.bronze_order_header,
        wh.bronze_customer,
        wh.bronze_product,
        broadcast_products=wh.products_fit_broadcast,
    )


def customers_without_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers who appear on no order line."""
    wh = Warehouse(spark, raw_dir)
    return quality.customers_without_sales(wh.dim_customer, wh.bronze_order_header, wh.bronze_order_line)


def products_never_sold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalogue products on no order line."""
    wh = Warehouse(spark, raw_dir)
    return quality.products_never_sold(wh.bronze_product, wh.bronze_order_line)


def price_realization_by_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Average selling price against catalogue price per product."""
    wh = Warehouse(spark, raw_dir)
    return quality.price_realization_by_product(wh.bronze_product, wh.bronze_order_line)


def territory_mismatch_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders booked to a territory other than their customer's."""
    wh = Warehouse(spark, raw_dir)
    return quality.territory_mismatch_orders(wh.bronze_order_header, wh.bronze_customer)


def mart_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts and revenue totals of the fact and the five marts as they are stored, so that a stale
    or damaged mart shows. A table that is not stored yet is built for the comparison."""
    wh = Warehouse(spark, raw_dir)

    def table(layer: str, name: str) -> DataFrame:
        build = partial(getattr, wh, name)
        return wh.read(layer, name, build) if table_exists(spark, wh.path(layer, name)) else build()

    marts = {mart: (table(GOLD, mart), "revenue") for mart in MARTS}
    return quality.table_totals({"fact_sales": (table(SILVER, "fact_sales"), "line_total"), **marts})


# -- versions -----------------------------------------------------------------------------


def dedup_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw order lines without exact repeats."""
    return history.dedup_order_lines(Warehouse(spark, raw_dir).raw("order_lines"))


def order_line_latest_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the order-line extract into the current-lines table (one row per line id, the
    newest version winning, so an older version never replaces a newer one) and return it."""
    wh = Warehouse(spark, raw_dir)
    target = wh.path(CURRENT, "order_lines")
    merge_latest(
        wh.raw("order_lines"), target, ["sales_order_detail_id"], history.line_version_order(), "sales_order_detail_id"
    )
    return read_current(spark, target)


def order_header_latest_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the order-header extract into the current-headers table (one row per order, the
    newest version winning) and return it."""
    wh = Warehouse(spark, raw_dir)
    target = wh.path(CURRENT, "order_headers")
    merge_latest(wh.raw("order_headers"), target, ["sales_order_id"], history.header_version_order(), "sales_order_id")
    return read_current(spark, target)


def fact_sales_current_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The order-line fact built from the latest version of each line and order only."""
    wh = Warehouse(spark, raw_dir)
    return history.fact_sales_current_versions(wh.raw("order_lines"), wh.raw("order_headers"))


def shipping_delay_by_method_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days from order to shipment per shipping method and month."""
    current = history.order_header_latest_versions(Warehouse(spark, raw_dir).raw("order_headers"))
    return history.shipping_delay_by_method_month(current)


def overdue_orders(spark: SparkSession, raw_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Orders shipped late or unshipped past their due date."""
    current = history.order_header_latest_versions(Warehouse(spark, raw_dir).raw("order_headers"))
    return history.overdue_orders(current, as_of)


def fact_sales_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write what the fact said about each order line at any past moment, and return it."""
    wh = Warehouse(spark, raw_dir)
    return wh.publish(history.fact_sales_history(wh.raw("order_lines"), wh.raw("order_headers")), SILVER, "fact_sales_history")


def order_backlog_by_month_end(spark: SparkSession, raw_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Orders not yet shipped at each month's end, by territory."""
    wh = Warehouse(spark, raw_dir)
    return history.order_backlog_by_month_end(wh.raw("order_lines"), wh.raw("order_headers"), as_of)


# -- customers and products for marketing ---------------------------------------------------


def customer_rfm_scores(spark: SparkSession, raw_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and revenue scores of every buying customer."""
    wh = Warehouse(spark, raw_dir)
    return customers.customer_rfm_scores(wh.raw("order_lines"), wh.raw("order_headers"), wh.raw("customer_accounts"), as_of)


def customer_repurchase_chance(spark: SparkSession, raw_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    """The chance that each customer orders again within six months."""
    wh = Warehouse(spark, raw_dir)
    return customers.customer_repurchase_chance(wh.raw("order_headers"), wh.raw("customer_accounts"), as_of)


def product_companions(spark: SparkSession, raw_dir: str, k: int = 5) -> DataFrame:
    """The products most often bought together with each product."""
    wh = Warehouse(spark, raw_dir)
    return customers.product_companions(wh.raw("order_lines"), wh.raw("products"), k)


def person_survey_answers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Answers of the survey text kept with each person."""
    return customers.person_survey_answers(Warehouse(spark, raw_dir).raw("persons"))


def sales_forecast_by_category(spark: SparkSession, raw_dir: str, year: int = 2024) -> DataFrame:
    """Expected monthly revenue of each category in ``year``, beside the actual one."""
    return forecast.sales_forecast_by_category(sales_by_category_month(spark, raw_dir), year)


def revenue_change_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What each category's yearly revenue change comes from: units, prices or the range."""
    return changes.revenue_change_drivers(fact_sales_current_versions(spark, raw_dir), Warehouse(spark, raw_dir).dim_product)
