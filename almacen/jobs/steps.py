"""Single warehouse steps applied to the raw extracts, one per reusable operator.

Each job shows what one operator does to the data, the way the warehouse applies it: the
parsing functions on the fields they parse, the conforming operators on the tables they
conform, the joins and sums on the rows they combine. They are the quickest way to inspect a
step in isolation when a table downstream looks wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.functions import columns, dates
from almacen.jobs.warehouse import Warehouse
from almacen.operators import aggregates, conform, joins
from almacen.plans.bronze import NO_CLASS, NO_COLOR, NO_SIZE, NO_STYLE
from almacen.plans.silver import SUBCATEGORY_NOT_FOUND

# Free-text fields of the order headers that no job reads.
UNUSED_HEADER_FIELDS = ("purchase_order_number", "comment")


def project_rename(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The subcategory extract's three used fields under their warehouse names, as text."""
    raw = Warehouse(spark, raw_dir).raw("product_subcategories")
    return conform.project_rename(
        raw,
        {
            "product_subcategory_id": "subcategory_id",
            "product_category_id": "category_id",
            "name": "subcategory_name",
        },
    )


def derive_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw order lines with the parsed price and the gross line total appended."""
    raw = Warehouse(spark, raw_dir).raw("order_lines")
    price = columns.decimal_comma("unit_price", 8, 3)
    return conform.derive_columns(
        raw, {"parsed_unit_price": price, "line_total": columns.line_total(price, F.col("order_qty"))}
    )


def drop_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw order headers without the free-text fields no job reads."""
    return conform.drop_columns(Warehouse(spark, raw_dir).raw("order_headers"), UNUSED_HEADER_FIELDS)


def fill_defaults(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product attributes with the catalogue's defaults for missing values."""
    raw = Warehouse(spark, raw_dir).raw("products").select(
        "product_id", "size", "weight", "class", "style", "color"
    )
    return conform.fill_defaults(
        raw,
        {"size": NO_SIZE, "weight": 0, "class": NO_CLASS, "style": NO_STYLE, "color": NO_COLOR},
    )


def repair_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each bronze product's subcategory after the first hierarchy join, with products whose
    subcategory key names nothing sent to the 'No Encontrada' member (category -2)."""
    wh = Warehouse(spark, raw_dir)
    hop = joins.join_product_subcategory(wh.bronze_product.drop("category_id"), wh.bronze_subcategory)
    repaired = conform.repair_orphans(
        hop, "__sub_matched", {"category_id": -2, "subcategory_name": SUBCATEGORY_NOT_FOUND}
    )
    return repaired.select("product_id", "subcategory_id", "subcategory_name", "category_id")


def query_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bronze order lines and the header rows they meet, per order month, in Spark SQL over
    the named bronze frames."""
    wh = Warehouse(spark, raw_dir)
    return conform.query_tables(
        spark,
        """
        SELECT CAST(h.order_date_key / 100 AS INT) AS order_month,
               count(*) AS lines,
               count(DISTINCT l.order_id) AS orders
        FROM {lines} l JOIN {headers} h ON l.order_id = h.order_id
        GROUP BY CAST(h.order_date_key / 100 AS INT)
        """,
        lines=wh.bronze_order_line,
        headers=wh.bronze_order_header,
    )


def join_product_subcategory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bronze products with their subcategory's name and category key (null when none)."""
    wh = Warehouse(spark, raw_dir)
    hop = joins.join_product_subcategory(wh.bronze_product, wh.bronze_subcategory)
    return hop.select("product_id", "subcategory_id", "category_id", "subcategory_name")


def join_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact lines whose order date is a calendar day, with year and month."""
    wh = Warehouse(spark, raw_dir)
    counted = joins.join_calendar(wh.fact_sales, wh.dim_date, days=wh.calendar_days)
    return counted.select("order_id", "order_line_id", "line_total", "year", "month_name", "month")


def monthly_sum_multi(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gross revenue per product, customer and month: the finest grain of the marts."""
    wh = Warehouse(spark, raw_dir)
    sums = aggregates.monthly_sum_multi(wh.counted_fact, ["product_id", "customer_id"])
    return sums.select("product_id", "customer_id", "year", "month_name", "month", F.col("revenue").cast("decimal(38,3)"))


def lenient_int(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer accounts' person key text beside the integer it reads as (null when it does
    not read as a whole integer)."""
    raw = Warehouse(spark, raw_dir).raw("customer_accounts")
    return raw.select("customer_id", "person_id", columns.lenient_int("person_id").alias("person_key"))


def lenient_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order headers' order date text beside the calendar date it reads as."""
    raw = Warehouse(spark, raw_dir).raw("order_headers")
    return raw.select("sales_order_id", "order_date", columns.lenient_date("order_date").alias("order_day"))


def decimal_comma(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines' decimal-comma price text beside the exact decimal it reads as."""
    raw = Warehouse(spark, raw_dir).raw("order_lines")
    return raw.select(
        "sales_order_detail_id", "unit_price", columns.decimal_comma("unit_price", 8, 3).alias("price")
    )


def line_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines' parsed price, quantity and gross line total."""
    raw = Warehouse(spark, raw_dir).raw("order_lines")
    price = columns.decimal_comma("unit_price", 8, 3)
    return raw.select(
        "sales_order_detail_id",
        price.alias("price"),
        "order_qty",
        columns.line_total(price, F.col("order_qty")).alias("line_total"),
    )


def date_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order headers' order, due and ship dates as yyyymmdd keys."""
    raw = Warehouse(spark, raw_dir).raw("order_headers")
    return raw.select(
        "sales_order_id",
        *[columns.date_key(columns.lenient_date(c)).alias(f"{c}_key") for c in ("order_date", "due_date", "ship_date")],
    )


def display_name(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Persons' name parts beside the display name built from them."""
    raw = Warehouse(spark, raw_dir).raw("persons")
    return raw.select(
        "business_entity_id",
        "title",
        "first_name",
        "middle_name",
        "last_name",
        columns.display_name("title", "first_name", "middle_name", "last_name").alias("full_name"),
    )


def recode_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products' colour text beside its recoded value (Spanish colours to English)."""
    raw = Warehouse(spark, raw_dir).raw("products")
    return raw.select("product_id", "color", columns.recode_values(F.col("color")).alias("recoded_color"))


def flag_to_boolean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products' make flag text beside the production flag it gives."""
    raw = Warehouse(spark, raw_dir).raw("products")
    return raw.select("product_id", "make_flag", columns.flag_to_boolean("make_flag").alias("in_production"))


def date_parts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar attributes of each readable order date: year, month and its Spanish name,
    day of week (Sunday = 1) and its name, day of month and year, ISO week, quarter and the
    month-end flag."""
    raw = Warehouse(spark, raw_dir).raw("order_headers")
    dated = raw.select("sales_order_id", columns.lenient_date("order_date").alias("order_day")).where(
        F.col("order_day").isNotNull()
    )
    parts = dates.date_parts("order_day")
    return dated.select(
        "sales_order_id",
        "order_day",
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        dates.month_name("order_day").alias("month_name"),
        parts["day_of_week"].alias("day_of_week"),
        dates.day_name("order_day").alias("day_name"),
        parts["day_of_month"].alias("day_of_month"),
        parts["day_of_year"].alias("day_of_year"),
        parts["iso_week"].alias("iso_week"),
        parts["quarter"].alias("quarter"),
        dates.month_end_flag("order_day").alias("is_month_end"),
    )

