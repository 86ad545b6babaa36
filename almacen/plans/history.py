"""Versions of orders and order lines: exact repeats, current state, shipping timeliness.

The export repeats rows and re-sends changed rows with a later ``modified_date``. These
builders pick the current version per key and report on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almacen.functions.columns import lenient_date
from almacen.plans import bronze, silver
from almacen.functions.dates import CALENDAR_END, CALENDAR_START
from almacen.operators.versions import distinct_rows, latest_versions

# Lowest timestamp, used to rank unreadable modification times below every readable one.
_OLDEST = "0001-01-01 00:00:00"

# The raw columns that the fact and the choice of the newest version need.
FACT_LINE_COLUMNS = ("sales_order_id", "sales_order_detail_id", "order_qty", "product_id", "unit_price", "unit_price_discount", "modified_date")
FACT_HEADER_COLUMNS = (
    "sales_order_id",
    "revision_number",
    "order_date",
    "due_date",
    "ship_date",
    "status",
    "customer_id",
    "territory_id",
    "ship_method_id",
    "modified_date",
)


def modified_at() -> Column:
    """A raw header's modification time, null when its text does not read as one."""
    return F.try_to_timestamp(F.col("modified_date"), F.lit("yyyy-MM-dd HH:mm:ss.SSS"))


# Order statuses that never ship: rejected and cancelled.
NEVER_SHIPPED_STATUSES = (4, 6)


def dedup_order_lines(raw_lines: DataFrame) -> DataFrame:
    """Raw order lines without exact repeats; corrections (changed values) are kept."""
    return distinct_rows(raw_lines)


def line_version_order() -> list:
    """Version order of order-line rows: the latest modification wins."""
    return [F.col("modified_date")]


def order_line_latest_versions(raw_lines: DataFrame) -> DataFrame:
    """One row per order-line id: the row with the latest ``modified_date``."""
    return latest_versions(raw_lines, ["sales_order_detail_id"], line_version_order())


def header_version_order() -> list:
    """Version order of header rows: readable modification time (unreadable text is older
    than any readable one), then revision number."""
    ts = modified_at()
    return [
        ts.isNotNull(),
        F.coalesce(ts, F.to_timestamp(F.lit(_OLDEST))),
        F.coalesce(F.col("revision_number"), F.lit(-(2**31))),
    ]


def order_header_latest_versions(raw_headers: DataFrame) -> DataFrame:
    """One row per order: the latest header version by modification time, then revision."""
    return latest_versions(raw_headers, ["sales_order_id"], header_version_order())


def shipping_delay_by_method_month(
    current_headers: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """Days from order to shipment per shipping method and order month (current versions,
    both dates readable, order date in the calendar)."""
    order_date = lenient_date("order_date")
    ship_date = lenient_date("ship_date")
    dated = current_headers.select(
        "ship_method_id", order_date.alias("order_date"), ship_date.alias("ship_date")
    ).where(
        F.col("order_date").isNotNull()
        & F.col("ship_date").isNotNull()
        & F.col("order_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    )
    delay = F.datediff("ship_date", "order_date")
    return dated.groupBy(
        "ship_method_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(delay).alias("average_days"),
        F.max(delay).alias("max_days"),
    )


def overdue_orders(current_headers: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Current orders shipped after their due date, or unshipped with the due date before
    ``as_of``; rejected and cancelled orders and unreadable due dates are skipped."""
    due = lenient_date("due_date")
    ship = lenient_date("ship_date")
    cutoff = F.to_date(F.lit(as_of))
    dated = current_headers.select(
        F.col("sales_order_id").alias("order_id"), "status", due.alias("due_date"), ship.alias("ship_date")
    ).where(F.col("due_date").isNotNull() & ~F.col("status").isin(*NEVER_SHIPPED_STATUSES))
    late = (F.col("ship_date") > F.col("due_date")) | (
        F.col("ship_date").isNull() & (F.col("due_date") < cutoff)
    )
    days = F.datediff(F.coalesce(F.col("ship_date"), cutoff), F.col("due_date"))
    return dated.where(late).select("order_id", "status", "due_date", "ship_date", days.alias("days_overdue"))


def fact_sales_current_versions(raw_lines: DataFrame, raw_headers: DataFrame) -> DataFrame:
    """The order-line fact over current versions only: the latest version of each line,
    cleaned, with the latest version of its order's header; one row per line id."""
    lines = bronze.bronze_order_line(order_line_latest_versions(raw_lines))
    headers = bronze.bronze_order_header(order_header_latest_versions(raw_headers))
    return silver.fact_sales(lines, headers)


def _header_periods(raw_headers: DataFrame) -> DataFrame:
    """Cleaned header versions with the period in which each was the latest known one. An order
    whose first header has a modification time gets a period without header values before it."""
    oldest = F.lit(_OLDEST).cast("timestamp_ntz")
    known_from = F.coalesce(modified_at().cast("timestamp_ntz"), oldest).alias("known_from")
    dated = raw_headers.select(*FACT_HEADER_COLUMNS, known_from, F.xxhash64(*raw_headers.columns).alias("row_hash")).drop("modified_date")
    revision = F.coalesce(F.col("revision_number"), F.lit(-(2**31)))
    versions = latest_versions(dated, ["sales_order_id", "known_from"], [revision, F.col("row_hash")])
    cleaned = bronze.bronze_order_header(versions, keep=["known_from"])
    by_order = Window.partitionBy("order_id").orderBy("known_from")
    values = [c for c in cleaned.columns if c not in ("order_id", "known_from")]
    known = F.struct(*values, F.col("known_from").alias("header_from"), F.lead("known_from").over(by_order).alias("header_to"))
    nothing = [F.lit(None).cast(cleaned.schema[c].dataType).alias(c) for c in values]
    before = F.struct(*nothing, oldest.alias("header_from"), F.col("known_from").alias("header_to"))
    first = (F.row_number().over(by_order) == 1) & (F.col("known_from") > oldest)
    periods = cleaned.select("order_id", F.when(first, F.array(before, known)).otherwise(F.array(known)).alias("periods"))
    return periods.select("order_id", F.inline("periods"))


def fact_sales_history(raw_lines: DataFrame, raw_headers: DataFrame) -> DataFrame:
    """What the fact over current versions said about each order line at any past moment.

    One row per line and longest period without a change in its fact values: from ``valid_from``
    up to, but without, ``valid_to`` (null in the last one). A row counts as known from its
    modification time on, a header without a readable one always. Versions are folded first; then
    a line's periods meet those of its order's header where they overlap, and neighbouring
    periods with equal values become one.
    """
    oldest = F.lit(_OLDEST).cast("timestamp_ntz")
    known_from = F.coalesce(F.col("modified_date").cast("timestamp_ntz"), oldest).alias("known_from")
    dated = raw_lines.select(*FACT_LINE_COLUMNS, known_from, F.xxhash64(*raw_lines.columns).alias("row_hash"))
    versions = latest_versions(dated, ["sales_order_detail_id", "known_from"], [F.col("row_hash")])
    by_line = Window.partitionBy("order_line_id").orderBy("known_from")
    lines = bronze.bronze_order_line(versions, keep=["known_from"]).drop("modified_date")
    lines = lines.withColumn("known_to", F.lead("known_from").over(by_line)).withColumnRenamed("order_id", "line_order")
    overlap = (
        (F.col("line_order") == F.col("order_id"))
        & (F.col("known_to").isNull() | (F.col("header_from") < F.col("known_to")))
        & (F.col("header_to").isNull() | (F.col("header_to") > F.col("known_from")))
    )
    met = lines.join(_header_periods(raw_headers), overlap, "left").drop("order_id").withColumnRenamed("line_order", "order_id")
    facts = met.select(*silver.FACT_COLUMNS, F.greatest("known_from", "header_from").alias("valid_from"))
    in_time = Window.partitionBy("order_line_id").orderBy("valid_from")
    values = F.struct(*silver.FACT_COLUMNS)
    changed = facts.withColumn("same", F.coalesce(values.eqNullSafe(F.lag(values).over(in_time)), F.lit(False))).where("not same")
    return changed.drop("same").withColumn("valid_to", F.lead("valid_from").over(in_time))


def order_backlog_by_month_end(raw_lines: DataFrame, raw_headers: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Orders placed but not shipped at the end of each month before ``as_of``, by territory: how
    many, the value of their lines and the earliest order date. Rejected and cancelled orders, and
    those without an order date since 2000, are left out.

    Orders are first counted by the months in which they were placed and shipped. Only these
    counts, whose number depends on the calendar and not on the orders, are spread over the month
    ends between.
    """
    lines = bronze.bronze_order_line(order_line_latest_versions(raw_lines))
    totals = lines.groupBy("order_id").agg(F.sum("line_total").alias("revenue"))
    headers = bronze.bronze_order_header(order_header_latest_versions(raw_headers))
    year, month, day = (int(part) for part in as_of.split("-"))
    counted = F.col("order_date_key").between(20000101, 10000 * year + 100 * month + day - 1)
    closed = F.coalesce(F.col("status").isin(*NEVER_SHIPPED_STATUSES), F.lit(False))

    def month_of(key: str) -> Column:
        return (F.floor(F.col(key) / 10000) * 12 + F.floor(F.col(key) / 100) % 100 - 1).cast("int")

    this_month = year * 12 + month - 1
    spans = (
        headers.where(counted & ~closed)
        .join(totals, "order_id", "left")
        .groupBy(
            "territory_id",
            month_of("order_date_key").alias("placed"),
            F.least(F.coalesce(month_of("ship_date_key"), F.lit(this_month)), F.lit(this_month)).alias("shipped"),
        )
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"), F.min("order_date_key").alias("oldest"))
        .where("placed < shipped")
    )
    ends = spans.withColumn("at", F.explode(F.sequence("placed", F.col("shipped") - 1)))
    return (
        ends.groupBy("territory_id", "at")
        .agg(F.sum("orders").alias("open_orders"), F.sum("revenue").cast("decimal(38,3)").alias("open_revenue"), F.min("oldest").alias("oldest"))
        .select(
            "territory_id",
            F.floor(F.col("at") / 12).cast("int").alias("year"),
            (F.col("at") % 12 + 1).cast("int").alias("month"),
            "open_orders",
            "open_revenue",
            F.to_date(F.col("oldest").cast("string"), "yyyyMMdd").alias("oldest_order_date"),
        )
    )
