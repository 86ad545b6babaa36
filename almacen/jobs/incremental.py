"""Incremental refresh after new raw files arrive.

The full refresh stores bronze tables by load, the fact by order month and the marts by year and
month. When files of any raw extract arrive, this job

1. cleans them and adds their rows to the bronze tables as a load of their own (replaced on a
   rerun, so a load is never counted twice), where every later layer refresh finds them;
2. finds the orders the load touches and every month their header rows (old and new) fall
   in, plus the no-date partition when needed, and rebuilds exactly those fact partitions;
3. rebuilds the dimensions whose extracts arrived, and then the mart partitions of the months
   with touched orders or with sales to changed customers or of changed products.

Every step is recomputed from bronze, the source of truth, so a stop at any point is repaired
by running the same load again before the next one; the result equals a full rebuild over all
rows. A full refresh replaces all loads, so its landing folder must hold every extract file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almacen.jobs.warehouse import BRONZE, BRONZE_TABLES, GOLD, MARTS, SILVER, Warehouse, with_order_month
from almacen.plans import bronze, silver
from almacen.sources.literals import literal_rows
from almacen.sources.readers import raw_path
from almacen.sources.writers import empty_partition, path_exists, write_load

ORDER_TABLES = ("bronze_order_line", "bronze_order_header")
# Dimensions, their keys, and the bronze tables they are built from.
DIMENSIONS = {
    "dim_customer": ("customer_id", ("bronze_customer", "bronze_person")),
    "dim_product": ("product_id", ("bronze_product", "bronze_subcategory", "bronze_category")),
}

_REPORT = T.StructType([T.StructField("job", T.StringType()), T.StructField("rows", T.LongType())])


def stage_arrivals(wh: Warehouse, arrivals_dir: str, load_id: str) -> set[str]:
    """Clean the arriving files into the bronze tables as load ``load_id``; the tables they
    belong to. The unknown members stay those of the full load."""
    staged = set()
    for raw_table, table in BRONZE_TABLES.items():
        if path_exists(wh.spark, raw_path(arrivals_dir, raw_table, wh.fmt)):
            raw = wh.raw(raw_table, arrivals_dir)
            rows = getattr(bronze, table)(raw) if table in ORDER_TABLES else getattr(bronze, table)(raw, members=False)
            write_load(rows, wh.root, BRONZE, table, load_id)
            staged.add(table)
    return staged


def loads(wh: Warehouse, table: str, condition: str, load_id: str) -> DataFrame:
    """The rows of a bronze table whose load is (``=``) or is not (``!=``) ``load_id``."""
    schema = T.StructType([*getattr(wh, table).schema.fields, T.StructField("load_id", T.StringType())])
    rows = wh.spark.read.schema(schema).parquet(wh.path(BRONZE, table))
    return rows.where(F.col("load_id") == load_id if condition == "=" else F.col("load_id") != load_id).drop("load_id")


def affected_months(
    headers: DataFrame, earlier_headers: DataFrame, new: list[DataFrame]
) -> tuple[list[int], bool]:
    """Order months whose fact rows the load changes, and whether the no-date partition does.

    The touched orders are those of the load's lines and headers (``new``); their months are the
    months of all their header rows, old and new. The no-date partition changes when a
    touched order had no header before this load (its lines sat there) or has a header
    without a readable date. The month list is bounded by the calendar, so it is collected.
    """
    if not new:
        return [], False
    touched = new[0].select("order_id")
    for table in new[1:]:
        touched = touched.unionByName(table.select("order_id"))
    touched = touched.distinct()
    months = with_order_month(headers).join(touched, "order_id", "left_semi").select("order_month").distinct()
    found = [r["order_month"] for r in months.collect()]
    was_headerless = touched.join(earlier_headers.select("order_id"), "order_id", "left_anti").limit(1).count() > 0
    return sorted(m for m in found if m is not None), was_headerless or any(m is None for m in found)


def replace_months(rows: DataFrame, path: str, partition_by: Sequence[str], month: Column) -> set[int]:
    """Replace the partitions that ``rows`` fills in the table at ``path``; their months, 0 for none.
    The months (bounded by the calendar) are noted while writing, so nothing is computed twice.

    Rows are gathered by partition first. Else every task would write a small file for each month, and
    whatever reads the table would open as many files as there are tasks times months.
    """
    written = Observation("written_months")
    months = F.concat_ws(",", F.collect_set(F.coalesce(month, F.lit(0)).cast("string")))
    (
        rows.hint("rebalance", *partition_by)
        .observe(written, months.alias("months"))  # last, as Spark drops what lies below the shuffle of no rows
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return {int(m) for m in written.get["months"].split(",") if m}


def rebuild_fact_months(wh: Warehouse, lines: DataFrame, headers: DataFrame, months: list[int], no_date: bool) -> None:
    """Replace the fact partitions of ``months`` (and the no-date one) from bronze rows. Partitions
    left without rows are emptied.

    Lines with and without a header come from one join, which shuffles the lines once.
    """
    keep = F.col("order_month").isin(months) if months else F.lit(False)
    if no_date:
        keep = keep | F.col("order_month").isNull()
    rows = with_order_month(silver.fact_sales(lines, headers)).where(keep)
    path = wh.path(SILVER, "fact_sales")
    filled = replace_months(rows, path, ["order_month"], F.col("order_month"))
    for month in set(months) - filled:
        empty_partition(rows, path, {"order_month": month})
    if no_date and 0 not in filled:
        none = wh.spark.createDataFrame([], rows.drop("order_month").schema)
        none.write.mode("overwrite").parquet(f"{path}/order_month=__HIVE_DEFAULT_PARTITION__")


def rebuild_dimension(wh: Warehouse, name: str, load_id: str) -> list[int]:
    """Replace a dimension after rows of its extracts arrived; the order months with sales under
    the keys whose rows this load added or changed."""
    key, sources = DIMENSIONS[name]
    now = [getattr(wh, table) for table in sources]
    before = [loads(wh, table, "!=", load_id) for table in sources]
    build = getattr(silver, name)
    wh.publish(build(*now), SILVER, name)
    changed = build(*now).exceptAll(build(*before)).select(key).distinct()
    fact = wh.spark.read.parquet(wh.path(SILVER, "fact_sales"))
    months = fact.where(F.col("order_month").isNotNull()).join(changed, key, "left_semi").select("order_month").distinct()
    return [r["order_month"] for r in months.collect()]


def rebuild_mart_months(
    wh: Warehouse,
    months: list[int],
    marts: tuple[str, ...] = MARTS,
    overrides: dict[str, DataFrame] | None = None,
) -> None:
    """Replace the partitions of ``months`` in ``marts`` from the stored fact and dimensions, or
    from the tables in ``overrides``. Months left without rows are emptied. Once written, a mart
    serves those summed from it."""
    if not months:
        return
    fact = wh.spark.read.parquet(wh.path(SILVER, "fact_sales")).where(F.col("order_month").isin(months)).drop("order_month")
    month_wh = Warehouse(
        wh.spark,
        wh.raw_dir,
        wh.fmt,
        wh.root,
        wh.calendar_start,
        wh.calendar_end,
        stored_layers=(BRONZE, SILVER),
        overrides={"fact_sales": fact, **(overrides or {})},
    )
    year_month = F.col("year") * 100 + F.col("month")
    for mart in marts:
        rows = getattr(month_wh, mart)
        filled = replace_months(rows, wh.path(GOLD, mart), ["year", "month"], year_month)
        for month in set(months) - filled:
            empty_partition(rows, wh.path(GOLD, mart), {"year": month // 100, "month": month % 100})
        stored = wh.read(GOLD, mart, lambda rows=rows: rows).select(*rows.columns)
        setattr(month_wh, mart, stored.where(year_month.isin(months)))


def refresh_after_arrivals(
    spark: SparkSession, raw_dir: str, arrivals_dir: str, load_id: str, root: str | None = None, fmt: str | None = None
) -> DataFrame:
    """Apply one load of arriving files to a warehouse built from ``raw_dir``.

    Returns one row per refreshed table (the fact, the five marts and the dimensions whose
    extracts arrived) with its row count. Running the same ``load_id`` again, for instance after
    a stop, gives the same tables.
    """
    wh = Warehouse(spark, raw_dir, fmt, root=root, stored_layers=(BRONZE, SILVER))
    staged = stage_arrivals(wh, arrivals_dir, load_id)
    headers = wh.bronze_order_header
    new = [loads(wh, table, "=", load_id) for table in ORDER_TABLES if table in staged]
    months, no_date = affected_months(headers, loads(wh, "bronze_order_header", "!=", load_id), new)
    if new:
        rebuild_fact_months(wh, wh.bronze_order_line, headers, months, no_date)
    changed = [name for name, (_, sources) in DIMENSIONS.items() if staged & set(sources)]
    for name in changed:
        months = sorted({*months, *rebuild_dimension(wh, name, load_id)})
    rebuild_mart_months(wh, months)
    tables = [(SILVER, "fact_sales"), *((GOLD, m) for m in MARTS), *((SILVER, d) for d in changed)]
    return literal_rows(spark, [(name, wh.read(layer, name, lambda: getattr(wh, name)).count()) for layer, name in tables], _REPORT)
