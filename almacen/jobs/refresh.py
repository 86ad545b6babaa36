"""Layer refreshes and the full warehouse rebuild.

Jobs run in dependency order: bronze from the raw extracts, silver from the written bronze
tables, gold from the written silver tables. Every table is replaced through Spark's file
committer, which publishes a table's files only when its write job succeeds, so a stop part
way leaves earlier tables complete and a rerun replaces every table again.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almacen.jobs.warehouse import BRONZE, GOLD, SILVER, Warehouse
from almacen.plans import quality
from almacen.sources.literals import literal_rows
from almacen.sources.readers import found_types, landing_format
from almacen.sources.schemas import RAW_SCHEMAS
from almacen.sources.writers import table_exists

log = logging.getLogger(__name__)

BRONZE_JOBS = (
    "bronze_category",
    "bronze_subcategory",
    "bronze_product",
    "bronze_person",
    "bronze_customer",
    "bronze_order_header",
    "bronze_order_line",
)
SILVER_JOBS = ("dim_date", "dim_customer", "dim_product", "fact_sales")
GOLD_JOBS = (
    "sales_by_territory_month",
    "sales_by_customer_month",
    "sales_by_product_month",
    "sales_by_subcategory_month",
    "sales_by_customer_category_month",
)
LAYER_JOBS = {BRONZE: BRONZE_JOBS, SILVER: SILVER_JOBS, GOLD: GOLD_JOBS}

_REPORT = T.StructType([T.StructField("job", T.StringType()), T.StructField("rows", T.LongType())])
_FULL_REPORT = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _run_layer(wh: Warehouse, layer: str) -> list[tuple[str, int]]:
    """Write every table of ``layer`` from ``wh`` in order and count the written rows.

    Once written, a table replaces its plan in ``wh``, so later tables of the layer that
    depend on it (the subcategory mart on the product mart) read it instead of recomputing.
    """
    written = []
    for name in LAYER_JOBS[layer]:
        table, rows = wh.publish_counted(getattr(wh, name), layer, name)
        setattr(wh, name, table)
        written.append((name, rows))
    return written


def _missing(spark: SparkSession, wh: Warehouse, layer: str) -> bool:
    return not all(table_exists(spark, wh.path(layer, n)) for n in LAYER_JOBS[layer])


def check_raw_schemas(spark: SparkSession, raw_dir: str, fmt: str | None = None, tables: Sequence[str] = tuple(RAW_SCHEMAS)) -> None:
    """Stop before any cleaning when a raw extract's columns or types differ from the
    declared schema. Text extracts carry no types: their header is checked against the
    declared names when they are read."""
    if landing_format(spark, fmt) != "parquet":
        return
    found = found_types(spark, raw_dir, tables)
    bad = [
        r
        for r in quality.raw_schema_check(spark, RAW_SCHEMAS, found).collect()
        if not r["ok"]
    ]
    if bad:
        raise ValueError(f"raw extracts differ from their declared schemas: {bad[:5]}")


def flag_duplicate_keys(wh: Warehouse, fail: bool = False) -> int:
    """Write the dimension key check and warn when a repeated key would multiply revenue;
    with ``fail``, stop the run instead."""
    tables = {
        "bronze_category": (wh.bronze_category, "category_id"),
        "bronze_subcategory": (wh.bronze_subcategory, "subcategory_id"),
        "bronze_product": (wh.bronze_product, "product_id"),
        "bronze_person": (wh.bronze_person, "person_id"),
        "bronze_customer": (wh.bronze_customer, "customer_id"),
    }
    found, n = wh.publish_counted(quality.duplicate_dimension_keys(tables), "checks", "duplicate_dimension_keys")
    if fail:
        quality.assert_no_rows(found, "dimension keys held by more than one row")
    if n:
        log.warning("%d dimension keys are held by more than one row; marts repeat their revenue", n)
    return n


def stored_totals(wh: Warehouse) -> DataFrame:
    """Rows and revenue of every stored table, as they are now; revenue is null for tables without any."""
    totals = []
    for layer, name in ((layer, name) for layer, names in LAYER_JOBS.items() for name in names):
        table = wh.read(layer, name, lambda name=name: getattr(wh, name))
        money = next((F.sum(c) for c in ("line_total", "revenue") if c in table.columns), F.lit(None))
        found = table.agg(F.count("*").alias("rows"), money.cast("decimal(38,3)").alias("revenue"))
        totals.append(found.select(F.lit(name).alias("job"), F.lit(layer).alias("layer"), "rows", "revenue"))
    return reduce(DataFrame.unionAll, totals)


def bronze_layer_refresh(spark: SparkSession, raw_dir: str, fmt: str | None = None) -> DataFrame:
    """Check the raw extracts' schemas, then run the seven raw-to-bronze jobs, each replacing
    its table; one row per job."""
    check_raw_schemas(spark, raw_dir, fmt)
    written = _run_layer(Warehouse(spark, raw_dir, fmt), BRONZE)
    return literal_rows(spark, written, _REPORT)


def silver_layer_refresh(spark: SparkSession, raw_dir: str, fmt: str | None = None) -> DataFrame:
    """Build the calendar, dimensions and fact from the written bronze tables (writing the
    bronze layer first when it is missing); one row per job."""
    wh = Warehouse(spark, raw_dir, fmt, stored_layers=(BRONZE,))
    if _missing(spark, wh, BRONZE):
        _run_layer(Warehouse(spark, raw_dir, fmt), BRONZE)
    written = _run_layer(wh, SILVER)
    return literal_rows(spark, written, _REPORT)


def gold_layer_refresh(spark: SparkSession, raw_dir: str, fmt: str | None = None) -> DataFrame:
    """Publish the five marts from the written silver tables (writing missing upstream
    layers first); one row per job."""
    wh = Warehouse(spark, raw_dir, fmt, stored_layers=(BRONZE, SILVER))
    if _missing(spark, wh, SILVER):
        silver_layer_refresh(spark, raw_dir, fmt)
    written = _run_layer(wh, GOLD)
    return literal_rows(spark, written, _REPORT)


def warehouse_full_refresh(
    spark: SparkSession, raw_dir: str, strict_keys: bool = False, fmt: str | None = None, root: str | None = None
) -> DataFrame:
    """Rebuild all sixteen tables from the raw extracts: schema check, then bronze, silver
    and gold in order, each layer reading only what the previous one wrote. Repeated
    dimension keys are flagged (written to the checks layer), or stop the run with
    ``strict_keys``. ``fmt`` is the landing folder's format (see ``read_raw``), ``root`` the warehouse's folder if
    not the session's."""
    check_raw_schemas(spark, raw_dir, fmt)
    report = []
    for name, rows in _run_layer(Warehouse(spark, raw_dir, fmt, root), BRONZE):
        report.append((name, BRONZE, rows))
    stored = Warehouse(spark, raw_dir, fmt, root, stored_layers=(BRONZE,))
    flag_duplicate_keys(stored, fail=strict_keys)
    for name, rows in _run_layer(stored, SILVER):
        report.append((name, SILVER, rows))
    for name, rows in _run_layer(Warehouse(spark, raw_dir, fmt, root, stored_layers=(BRONZE, SILVER)), GOLD):
        report.append((name, GOLD, rows))
    return literal_rows(spark, report, _FULL_REPORT)
