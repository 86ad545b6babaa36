"""Lazy access to one landing folder of raw extracts and every table built from it.

A :class:`Warehouse` reads each raw extract with its declared schema and composes the plan
builders on demand, so a job only scans the extracts its result needs. Nothing runs until a
job writes or collects. Written tables go under :func:`almacen.sources.writers.warehouse_root`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from almacen.functions.dates import CALENDAR_END, CALENDAR_START, dim_date
from almacen.operators.joins import calendar_days
from almacen.plans import bronze, erasure, gold, silver
from almacen.sources.deliveries import without_files
from almacen.sources.readers import landing_format, read_raw, read_table
from almacen.sources.writers import record_files, table_exists, table_path, warehouse_root, write_table

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
CHECKS = "checks"
# Standing requests that every refresh obeys.
REQUESTS = "requests"

# Raw extracts and the bronze tables cleaned from them.
BRONZE_TABLES = {
    "product_categories": "bronze_category",
    "product_subcategories": "bronze_subcategory",
    "products": "bronze_product",
    "persons": "bronze_person",
    "customer_accounts": "bronze_customer",
    "order_headers": "bronze_order_header",
    "order_lines": "bronze_order_line",
}
# The extracts whose deliveries can be withdrawn.
ORDER_EXTRACTS = ("order_lines", "order_headers")
# The load of a full refresh, which replaces all loads before it.
FULL_LOAD = "full"

MARTS = (
    "sales_by_territory_month",
    "sales_by_customer_month",
    "sales_by_product_month",
    "sales_by_subcategory_month",
    "sales_by_customer_category_month",
)

# Storage layout: bronze tables by the load that brought the rows, so a load can be repeated; the
# fact by order month (``yyyymm`` of its order date, null without one) and the marts by year and
# month, so a refresh can replace just the months it touches and readers prune by month.
PARTITIONING: dict[str, tuple[str, ...]] = {
    **{table: ("load_id",) for table in BRONZE_TABLES.values()},
    "fact_sales": ("order_month",),
    **{m: ("year", "month") for m in MARTS},
}
# Product dimensions up to this many rows (a few tens of MB of product id and category name)
# are broadcast for line-level category lookups; larger ones are joined after summing.
PRODUCT_BROADCAST_ROWS = 1_000_000

# Columns that exist only to partition storage.
STORAGE_ONLY = ("order_month", "load_id")


def with_order_month(fact: DataFrame) -> DataFrame:
    """Add the fact's storage partition: ``yyyymm`` of the order date key."""
    return fact.withColumn("order_month", (F.col("order_date_key") / 100).cast("int"))


class Warehouse:
    """Raw extracts in ``raw_dir`` (in format ``fmt``, or the session's) and the tables built from
    them. ``root`` overrides the session's warehouse location; layers in ``stored_layers`` are
    read from their written tables; ``overrides`` replaces named tables outright."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        fmt: str | None = None,
        root: str | None = None,
        calendar_start: str = CALENDAR_START,
        calendar_end: str = CALENDAR_END,
        stored_layers: tuple[str, ...] = (),
        overrides: dict[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.stored_layers = frozenset(stored_layers)
        self.overrides = dict(overrides or {})
        self.raw_dir = raw_dir
        self.fmt = landing_format(spark, fmt)
        self._root = root
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    # -- locations -----------------------------------------------------------------------

    @cached_property
    def root(self) -> str:
        return self._root or warehouse_root(self.spark, self.raw_dir)

    def path(self, layer: str, name: str) -> str:
        return table_path(self.root, layer, name)

    def read(self, layer: str, name: str, like: Callable[[], DataFrame] | None = None) -> DataFrame:
        """A written table, without its storage-only partition columns. A partitioned table
        without rows has no files that tell its columns; they are then those of ``like``."""
        try:
            table = read_table(self.spark, self.root, layer, name)
        except AnalysisException as error:
            if like is None or error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            table = self.spark.read.schema(like().schema).parquet(self.path(layer, name))
        return table.drop(*[c for c in STORAGE_ONLY if c in table.columns])

    def publish(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace table ``layer/name`` with ``df`` (laid out as :data:`PARTITIONING` says)
        and return the written table with the columns of ``df`` in their order."""
        return self.publish_counted(df, layer, name)[0]

    def publish_counted(self, df: DataFrame, layer: str, name: str) -> tuple[DataFrame, int]:
        """As :meth:`publish`, also returning the number of rows written, measured while
        writing (no second scan of the table)."""
        columns = df.columns
        partition_by = PARTITIONING.get(name, ())
        if "order_month" in partition_by:
            df = with_order_month(df)
        if "load_id" in partition_by:
            record_files(df, self.root, name)
            df = df.withColumn("load_id", F.lit(FULL_LOAD))
        written = Observation(f"rows_{layer}_{name}")
        write_table(df.observe(written, F.count(F.lit(1)).alias("rows")), self.root, layer, name, partition_by)
        return self.read(layer, name, lambda: df).select(*columns), int(written.get["rows"])

    def _table(self, layer: str, name: str, build) -> DataFrame:
        """A given override, the written table when ``layer`` is read from storage, else the
        table built from its inputs."""
        if name in self.overrides:
            return self.overrides[name]
        if layer in self.stored_layers:
            return self.read(layer, name, build)
        return build()

    # -- raw -----------------------------------------------------------------------------

    def raw(self, table: str, raw_dir: str | None = None) -> DataFrame:
        """A raw extract of the landing folder (or of ``raw_dir``), without erased persons and
        withdrawn files."""
        rows = read_raw(self.spark, raw_dir or self.raw_dir, table, self.fmt)
        if table in ORDER_EXTRACTS and self.withdrawn_files is not None:
            rows = without_files(rows, self.withdrawn_files.where(F.col("extract") == table))
        return erasure.leave_out(table, rows, self.erased_persons) if table in erasure.PERSON_TABLES else rows

    @cached_property
    def erased_persons(self) -> DataFrame | None:
        """Keys of the persons to be left out of every table, if any were ever asked for."""
        path = self.path(REQUESTS, "erased_persons")
        return self.spark.read.parquet(path) if table_exists(self.spark, path) else None

    @cached_property
    def withdrawn_files(self) -> DataFrame | None:
        """What the files of withdrawn deliveries are known by, if any were ever withdrawn."""
        path = self.path(REQUESTS, "withdrawn_files")
        return self.spark.read.parquet(path) if table_exists(self.spark, path) else None

    # -- bronze --------------------------------------------------------------------------

    @cached_property
    def bronze_category(self) -> DataFrame:
        return self._table(BRONZE, "bronze_category", lambda: bronze.bronze_category(self.raw("product_categories")))

    @cached_property
    def bronze_subcategory(self) -> DataFrame:
        return self._table(BRONZE, "bronze_subcategory", lambda: bronze.bronze_subcategory(self.raw("product_subcategories")))

    @cached_property
    def bronze_product(self) -> DataFrame:
        return self._table(BRONZE, "bronze_product", lambda: bronze.bronze_product(self.raw("products")))

    @cached_property
    def bronze_person(self) -> DataFrame:
        return self._table(BRONZE, "bronze_person", lambda: bronze.bronze_person(self.raw("persons")))

    @cached_property
    def bronze_customer(self) -> DataFrame:
        return self._table(BRONZE, "bronze_customer", lambda: bronze.bronze_customer(self.raw("customer_accounts")))

    @cached_property
    def bronze_order_header(self) -> DataFrame:
        return self._table(BRONZE, "bronze_order_header", lambda: bronze.bronze_order_header(self.raw("order_headers")))

    @cached_property
    def bronze_order_line(self) -> DataFrame:
        return self._table(BRONZE, "bronze_order_line", lambda: bronze.bronze_order_line(self.raw("order_lines")))

    # -- silver --------------------------------------------------------------------------

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._table(
            SILVER, "dim_date", lambda: dim_date(self.spark, self.calendar_start, self.calendar_end)
        )

    @property
    def calendar_days(self) -> int:
        return calendar_days(self.calendar_start, self.calendar_end)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._table(
            SILVER, "dim_customer", lambda: silver.dim_customer(self.bronze_customer, self.bronze_person)
        )

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._table(
            SILVER,
            "dim_product",
            lambda: silver.dim_product(self.bronze_product, self.bronze_subcategory, self.bronze_category),
        )

    @cached_property
    def dim_product_full_repair(self) -> DataFrame:
        return silver.dim_product_full_repair(
            self.bronze_product, self.bronze_subcategory, self.bronze_category
        )

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._table(
            SILVER, "fact_sales", lambda: silver.fact_sales(self.bronze_order_line, self.bronze_order_header)
        )

    @cached_property
    def conformed_fact_sales(self) -> DataFrame:
        return silver.conformed_fact_sales(
            self.bronze_order_line,
            self.bronze_order_header,
            self.bronze_customer,
            self.bronze_product,
            broadcast_products=self.products_fit_broadcast,
        )

    @cached_property
    def order_fact(self) -> DataFrame:
        """The fact at order grain for reports that group by header columns only.

        Built from bronze, lines are summed per order before the header join; over a stored
        (or given) fact, each line is its own row.
        """
        if "fact_sales" in self.overrides or SILVER in self.stored_layers:
            return silver.order_fact_from_lines(self.fact_sales)
        return silver.order_fact(silver.order_totals(self.bronze_order_line), self.bronze_order_header)

    # -- gold ----------------------------------------------------------------------------

    @cached_property
    def counted_orders(self) -> DataFrame:
        """Order-grain fact rows whose order date is a calendar day, with all calendar
        attributes."""
        return gold.counted_fact(
            self.order_fact,
            self.dim_date,
            ("year", "month_name", "month", "quarter", "day_of_week", "day_name"),
            self.calendar_days,
        )

    @cached_property
    def counted_fact(self) -> DataFrame:
        """Fact rows whose order date is a calendar day, with all calendar attributes."""
        return gold.counted_fact(
            self.fact_sales,
            self.dim_date,
            ("year", "month_name", "month", "quarter", "day_of_week", "day_name"),
            self.calendar_days,
        )

    @cached_property
    def sales_by_territory_month(self) -> DataFrame:
        return gold.sales_by_territory_month(self.order_fact, self.dim_date)

    @cached_property
    def sales_by_customer_month(self) -> DataFrame:
        return gold.sales_by_customer_month(self.order_fact, self.dim_date, self.dim_customer)

    @cached_property
    def sales_by_product_month(self) -> DataFrame:
        return gold.sales_by_product_month(self.fact_sales, self.dim_date, self.dim_product)

    @cached_property
    def sales_by_subcategory_month(self) -> DataFrame:
        """Summed from the product mart (the written one once a refresh has published it)."""
        return gold.sales_by_subcategory_month(self.sales_by_product_month)

    @cached_property
    def products_fit_broadcast(self) -> bool:
        """Whether the product dimension is small enough to send to every executor, by its
        row count (one small job over the catalogue)."""
        return self.dim_product.limit(PRODUCT_BROADCAST_ROWS + 1).count() <= PRODUCT_BROADCAST_ROWS

    @cached_property
    def sales_by_customer_category_month(self) -> DataFrame:
        return gold.sales_by_customer_category_month(
            self.fact_sales,
            self.dim_date,
            self.dim_product,
            self.dim_customer,
            broadcast_products=self.products_fit_broadcast,
        )
