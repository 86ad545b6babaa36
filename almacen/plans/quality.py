"""Data-quality reports: orphan keys, repeated rows, unreadable fields and revenue losses.

Existence tests are anti joins (never a null-status test, which misreads a header whose status
is null); counts are aggregations with map-side combining, so a hot key never reaches one task
as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almacen.functions.columns import decimal_comma, lenient_date, lenient_int, date_key
from almacen.functions.dates import CALENDAR_END, CALENDAR_START, in_calendar
from almacen.operators.conform import unmatched_rows
from almacen.operators.joins import key_found
from almacen.plans.gold import REVENUE
from almacen.sources.literals import literal_rows

MEMBER_KEYS = (-1, -2)


def headerless_order_lines(lines: DataFrame, raw_headers: DataFrame) -> DataFrame:
    """Bronze order lines whose order has no header row at all."""
    return unmatched_rows(lines, raw_headers, "order_id", "sales_order_id")


def headers_without_lines(raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Orders with a header but no lines, with the number of header rows of each."""
    counts = raw_headers.groupBy(F.col("sales_order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("header_rows")
    )
    return unmatched_rows(counts, raw_lines, "order_id", "sales_order_id")


def unknown_product_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Bronze lines whose product key names no bronze product (members included)."""
    return unmatched_rows(lines, products, "product_id").select(
        "order_id", "order_line_id", "product_id", "line_total"
    )


def unknown_customer_orders(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Bronze headers whose customer key names no bronze customer (members included)."""
    return unmatched_rows(headers, customers, "customer_id").select(
        "order_id", "customer_id", "order_date_key"
    )


def unknown_person_customers(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct customer and person keys whose person key names no bronze person."""
    pairs = customers.select("customer_id", "person_id").distinct()
    return unmatched_rows(pairs, persons, "person_id")


def orphan_subcategory_categories(subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Bronze subcategories whose category key names no bronze category."""
    return unmatched_rows(subcategories, categories, "category_id").select(
        "subcategory_id", "category_id", "subcategory_name"
    )


def unknown_subcategory_products(products: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Bronze products whose subcategory key names no bronze subcategory."""
    return unmatched_rows(products, subcategories, "subcategory_id").select(
        "product_id", "subcategory_id"
    )


def duplicate_dimension_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys held by more than one row, per dimension table (members included, null keys
    not listed). ``tables`` maps a table name to the table and its key column."""
    parts = [
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("bigint").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(name).alias("table_name"), "key_value", "copies")
        for name, (df, key) in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def assert_no_rows(df: DataFrame, what: str) -> None:
    """Fail the run when a check returns any row."""
    offending = df.limit(5).collect()
    if offending:
        raise ValueError(f"{what}: {len(offending)}+ offending rows, e.g. {offending[0]}")


def repeated_order_lines(raw_lines: DataFrame) -> DataFrame:
    """Raw order-line rows that occur more than once, identical in every column (nulls
    equal); corrections that differ anywhere are not repeats."""
    counts = raw_lines.groupBy(*raw_lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1).select(
        "sales_order_id", "sales_order_detail_id", "modified_date", "copies"
    )


def _field_counts(df: DataFrame, table: str, fields: dict[str, Column]) -> DataFrame:
    """Rows, nulls and parse failures of several fields of one table in one scan."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, parsed in fields.items():
        raw = F.col(name)
        aggs.append(F.count_if(raw.isNull()).alias(f"{name}__nulls"))
        aggs.append(F.count_if(raw.isNotNull() & parsed.isNull()).alias(f"{name}__failures"))
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.col("rows").alias("rows"),
            F.col(f"{name}__nulls").alias("nulls"),
            F.col(f"{name}__failures").alias("failures"),
        )
        for name in fields
    ]
    return counts.select(F.inline(F.array(*rows)))


def raw_parse_failures(raw: dict[str, DataFrame]) -> DataFrame:
    """Missing and unreadable values of the seven raw text fields the cleaning jobs parse."""
    parts = [
        _field_counts(raw["products"], "products", {"product_subcategory_id": lenient_int("product_subcategory_id")}),
        _field_counts(
            raw["product_subcategories"],
            "product_subcategories",
            {"product_category_id": lenient_int("product_category_id")},
        ),
        _field_counts(raw["customer_accounts"], "customer_accounts", {"person_id": lenient_int("person_id")}),
        _field_counts(
            raw["order_headers"],
            "order_headers",
            {c: lenient_date(c) for c in ("order_date", "due_date", "ship_date")},
        ),
        _field_counts(raw["order_lines"], "order_lines", {"unit_price": decimal_comma("unit_price", 8, 3)}),
    ]
    return reduce(DataFrame.unionByName, parts)


SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("ok", T.BooleanType()),
    ]
)


def raw_schema_check(
    spark: SparkSession, declared: dict[str, T.StructType], found: dict[str, dict[str, str]]
) -> DataFrame:
    """Compare each raw extract's columns and types with its declared schema.

    One row per declared column and per undeclared column found; ``ok`` when both types are
    present and equal. ``found`` gives each table's types by column.
    """
    rows = []
    for table, got in found.items():
        want = {f.name: f.dataType.simpleString() for f in declared[table].fields}
        for name, dtype in want.items():
            rows.append((table, name, dtype, got.get(name), got.get(name) == dtype))
        for name, dtype in got.items():
            if name not in want:
                rows.append((table, name, None, dtype, False))
    return literal_rows(spark, rows, SCHEMA_CHECK_SCHEMA)


def order_line_quarantine(raw_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw order lines that cannot yield a line total, with the first reason that applies and the
    columns named in ``keep``."""
    text = F.col("unit_price")
    dotted = F.trim(F.translate(text, ",", "."))
    readable = dotted.try_cast(T.DecimalType(38, 0)).isNotNull()
    price = decimal_comma(text, 8, 3)
    reason = (
        F.when(text.isNull(), F.lit("price_missing"))
        .when(~readable, F.lit("price_unreadable"))
        .when(price.isNull(), F.lit("price_too_large"))
        .when(F.col("order_qty").isNull(), F.lit("quantity_missing"))
    )
    return (
        raw_lines.select("sales_order_id", "sales_order_detail_id", "unit_price", "order_qty", reason.alias("reason"), *keep)
        .where(F.col("reason").isNotNull())
    )


def order_date_issues(
    raw_headers: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """Order headers whose order date falls outside the calendar, with the reason."""
    text = F.col("order_date")
    key = date_key(lenient_date(text))
    lo, hi = int(start.replace("-", "")), int(end.replace("-", ""))
    reason = (
        F.when(text.isNull(), F.lit("missing"))
        .when(key.isNull(), F.lit("unreadable"))
        .when(key < lo, F.lit("before_calendar"))
        .when(key > hi, F.lit("after_calendar"))
    )
    return raw_headers.select(
        F.col("sales_order_id").alias("order_id"),
        text.alias("order_date"),
        key.alias("order_date_key"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def order_dates(raw_headers: DataFrame) -> DataFrame:
    """Each order's earliest readable order date over its header rows."""
    return (
        raw_headers.select("sales_order_id", lenient_date("order_date").alias("order_date"))
        .where(F.col("order_date").isNotNull())
        .groupBy("sales_order_id")
        .agg(F.min("order_date").alias("order_date"))
    )


def late_order_lines(raw_lines: DataFrame, raw_headers: DataFrame, days: int = 30) -> DataFrame:
    """Raw order lines modified more than ``days`` days after their order's date."""
    dates = order_dates(raw_headers)
    joined = raw_lines.select("sales_order_id", "sales_order_detail_id", "modified_date").join(
        dates, "sales_order_id", "inner"
    )
    late = F.datediff(F.to_date("modified_date"), F.col("order_date"))
    return (
        joined.select("sales_order_id", "sales_order_detail_id", "order_date", "modified_date", late.alias("days_late"))
        .where(F.col("days_late") > days)
    )


def revenue_loss_by_reason(
    lines: DataFrame,
    headers: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    broadcast_products: bool = False,
) -> DataFrame:
    """Fact lines and revenue per reason they are missing from the marts ('counted' when
    they are not). Products are checked on the lines and customers on the headers before
    the fact join; ``broadcast_products`` when the catalogue is known to be small."""
    lines = key_found(lines, "product_id", products, "product_id", "__product_found", broadcast_products)
    headers = key_found(headers, "customer_id", customers, "customer_id", "__customer_found")
    fact = lines.join(headers, "order_id", "left")
    key = F.col("order_date_key")
    # Bronze headers always carry a customer key (-1 when missing), so a null one means the
    # line found no header.
    reason = (
        F.when(F.col("line_total").isNull(), F.lit("no_amount"))
        .when(F.col("customer_id").isNull(), F.lit("no_header"))
        .when(key.isNull(), F.lit("order_date_missing"))
        .when(~in_calendar(key, start, end), F.lit("order_date_out_of_calendar"))
        .when(~F.col("__product_found"), F.lit("unknown_product"))
        .when(~F.col("__customer_found"), F.lit("unknown_customer"))
        .otherwise(F.lit("counted"))
    )
    return (
        fact.groupBy(reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("revenue"))
        .select("reason", "lines", F.col("revenue").cast(REVENUE).alias("revenue"))
    )


def customers_without_sales(customers: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers of the dimension (members excluded) on no fact row.

    A customer is on the fact exactly when one of its order headers has a line, so only the
    lines' distinct order ids (folded map-side) meet the headers; no line-level fact is built.
    """
    ordered = lines.select("order_id").distinct()
    buyers = headers.join(ordered, "order_id", "left_semi").select("customer_id")
    named = customers.where(~F.col("customer_id").isin(*MEMBER_KEYS)).select("customer_id", "full_name").distinct()
    return unmatched_rows(named, buyers, "customer_id")


def products_never_sold(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalogue products (members excluded) on no order line."""
    catalogue = products.where(~F.col("product_id").isin(*MEMBER_KEYS)).select("product_id", "product_name")
    return unmatched_rows(catalogue, lines, "product_id")


def price_realization_by_product(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Each catalogue product's average selling price against its list price."""
    sold = (
        lines.where(F.col("unit_price").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("unit_price").alias("__price_sum"))
    )
    catalogue = products.where(
        ~F.col("product_id").isin(*MEMBER_KEYS) & (F.col("list_price") > 0)
    ).select("product_id", "list_price")
    joined = catalogue.join(sold, "product_id", "inner")
    average = F.col("__price_sum").cast("double") / F.col("lines")
    return joined.select(
        "product_id",
        "list_price",
        "lines",
        average.alias("average_price"),
        (average / F.col("list_price").cast("double")).alias("ratio"),
    )


def territory_mismatch_orders(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Bronze orders booked to a territory other than their bronze customer's."""
    cust = customers.select("customer_id", F.col("territory_id").alias("customer_territory_id"))
    joined = headers.select("order_id", "customer_id", F.col("territory_id").alias("order_territory_id")).join(
        cust, "customer_id", "inner"
    )
    return joined.where(F.col("order_territory_id") != F.col("customer_territory_id")).select(
        "order_id", "customer_id", "order_territory_id", "customer_territory_id"
    )


def table_totals(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Row count and measure total of each table: ``{name: (table, measure column)}``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.sum(measure).cast(REVENUE).alias("revenue")).select(
            F.lit(name).alias("table_name"), "rows", "revenue"
        )
        for name, (df, measure) in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
