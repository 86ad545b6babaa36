"""Layer refreshes: dependency order, idempotent reruns and an incremental load equal to a
full rebuild."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from almacen.jobs import tables
from almacen.jobs.incremental import refresh_after_arrivals
from almacen.jobs.refresh import gold_layer_refresh, silver_layer_refresh, warehouse_full_refresh
from almacen.jobs.reports import mart_reconciliation
from almacen.jobs.warehouse import GOLD, MARTS, SILVER, Warehouse
from almacen.sources.schemas import RAW_TABLES
from almacen.streaming.jobs import ingest_bronze_order_lines
from tests.conftest import as_bag


def _tables(spark, wh):
    out = {"fact_sales": wh.read(SILVER, "fact_sales")}
    for m in MARTS:
        out[m] = spark.read.parquet(wh.path(GOLD, m))
    return {k: as_bag(v.select(sorted(v.columns)).collect()) for k, v in out.items()}


def _split_orders(spark, small_dir) -> tuple[str, str]:
    """Earlier load: all dimension extracts and the first rows of the order tables; later:
    the remaining order rows."""
    base = Path(tempfile.mkdtemp(prefix="almacen-split-"))
    earlier, later = base / "earlier", base / "later"
    earlier.mkdir()
    later.mkdir()
    for table in RAW_TABLES:
        if table not in ("order_lines", "order_headers"):
            shutil.copy(f"{small_dir}/{table}.parquet", earlier / f"{table}.parquet")
            continue
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet").withColumn("__seq", F.monotonically_increasing_id())
        cut = rows.approxQuantile("__seq", [0.6], 0)[0]
        rows.where(F.col("__seq") <= cut).drop("__seq").write.parquet(str(earlier / f"{table}.parquet"))
        rows.where(F.col("__seq") > cut).drop("__seq").write.parquet(str(later / f"{table}.parquet"))
    return str(earlier), str(later)


@pytest.fixture(scope="module")
def full_build(spark, small_dir):
    report = warehouse_full_refresh(spark, small_dir).collect()
    return report, _tables(spark, Warehouse(spark, small_dir))


def test_full_refresh_reports_sixteen_jobs_in_layer_order(full_build):
    report, _ = full_build
    assert len(report) == 16
    layers = [r.layer for r in report]
    assert layers == sorted(layers, key=["bronze", "silver", "gold"].index)


def test_rerun_gives_identical_tables(spark, small_dir, full_build):
    _, first = full_build
    warehouse_full_refresh(spark, small_dir).collect()
    assert _tables(spark, Warehouse(spark, small_dir)) == first


def test_incremental_load_equals_full_rebuild(spark, small_dir, full_build):
    _, full = full_build
    earlier, later = _split_orders(spark, small_dir)
    warehouse_full_refresh(spark, earlier)
    refresh_after_arrivals(spark, earlier, later, "load-1")
    # A rerun of the same load, as after a stop, changes nothing.
    report = refresh_after_arrivals(spark, earlier, later, "load-1").collect()
    assert _tables(spark, Warehouse(spark, earlier)) == full
    assert {r.job: r.rows for r in report}["fact_sales"] == len(full["fact_sales"])
    # Single jobs keep what was loaded later.
    tables.fact_sales(spark, earlier)
    tables.sales_by_territory_month(spark, earlier)
    assert _tables(spark, Warehouse(spark, earlier)) == full


def _split_all(spark, small_dir) -> tuple[str, str]:
    """All seven extracts cut in row order: most rows in the earlier load, the rest later."""
    base = Path(tempfile.mkdtemp(prefix="almacen-split-all-"))
    for table in RAW_TABLES:
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet").coalesce(1).withColumn("__seq", F.monotonically_increasing_id())
        late = F.col("__seq") >= int(rows.count() * 0.8)
        rows.where(~late).drop("__seq").write.parquet(str(base / "earlier" / f"{table}.parquet"))
        rows.where(late).drop("__seq").write.parquet(str(base / "later" / f"{table}.parquet"))
    return str(base / "earlier"), str(base / "later")


def test_arrivals_of_every_extract_outlast_layer_refreshes(spark, small_dir, full_build):
    _, full = full_build
    earlier, later = _split_all(spark, small_dir)
    warehouse_full_refresh(spark, earlier)
    refresh_after_arrivals(spark, earlier, later, "load-1")
    assert _tables(spark, Warehouse(spark, earlier)) == full
    silver_layer_refresh(spark, earlier)
    gold_layer_refresh(spark, earlier)
    assert _tables(spark, Warehouse(spark, earlier)) == full
    # A full refresh starts over from its landing folder, and the load can follow again.
    warehouse_full_refresh(spark, earlier)
    refresh_after_arrivals(spark, earlier, later, "load-2")
    assert _tables(spark, Warehouse(spark, earlier)) == full


def test_streamed_lines_join_those_of_the_full_load(spark, small_dir, full_build):
    earlier, later = _split_orders(spark, small_dir)
    warehouse_full_refresh(spark, earlier)
    wh = Warehouse(spark, earlier)
    ingest_bronze_order_lines(spark, f"{later}/order_lines.parquet", wh.root).awaitTermination()
    every = spark.read.parquet(f"{small_dir}/order_lines.parquet").count()
    assert wh.read("bronze", "bronze_order_line").count() == every


def test_strict_key_check_stops_on_repeated_keys(spark, small_dir):
    # The customer extract repeats some accounts, so a strict run must stop.
    with pytest.raises(ValueError, match="dimension keys"):
        warehouse_full_refresh(spark, small_dir, strict_keys=True)


def test_incremental_load_that_dates_the_last_undated_lines(spark, small_dir):
    from almacen.sources.schemas import ORDER_HEADERS, ORDER_LINES

    base = Path(tempfile.mkdtemp(prefix="almacen-undated-"))
    earlier, later = base / "earlier", base / "later"
    earlier.mkdir()
    later.mkdir()
    for table in RAW_TABLES:
        if table not in ("order_lines", "order_headers"):
            shutil.copy(f"{small_dir}/{table}.parquet", earlier / f"{table}.parquet")

    def headers(rows):
        return spark.createDataFrame(
            [(k, 1, d, "2020-02-01 00:00:00.000", None, 5, True, None, 11001, 1, 1, None, d) for k, d in rows],
            ORDER_HEADERS,
        )

    def lines(rows):
        return spark.createDataFrame(
            [(o, i, None, 1, 1001, 1, "10,0000", "0,00", f"g{i}", None) for o, i in rows], ORDER_LINES
        )

    # Made-up orders: order 2's lines arrive before its header, which comes in the later load.
    headers([(1, "2020-01-05 10:00:00.000")]).write.parquet(str(earlier / "order_headers.parquet"))
    lines([(1, 1), (2, 2), (2, 3)]).write.parquet(str(earlier / "order_lines.parquet"))
    headers([(2, "2020-03-07 09:00:00.000")]).write.parquet(str(later / "order_headers.parquet"))

    warehouse_full_refresh(spark, str(earlier))
    refresh_after_arrivals(spark, str(earlier), str(later), "load-1")
    stored = spark.read.parquet(Warehouse(spark, str(earlier)).path(SILVER, "fact_sales"))
    assert stored.where(F.col("order_month").isNull()).count() == 0
    assert sorted((r.order_line_id, r.order_month) for r in stored.collect()) == [(1, 202001), (2, 202003), (3, 202003)]
    mart = spark.read.parquet(Warehouse(spark, str(earlier)).path(GOLD, "sales_by_territory_month"))
    assert sorted((r.year, r.month, float(r.revenue)) for r in mart.collect()) == [(2020, 1, 10.0), (2020, 3, 20.0)]


def test_schema_drift_stops_the_run_before_cleaning(spark, small_dir):
    base = Path(tempfile.mkdtemp(prefix="almacen-drift-"))
    for table in RAW_TABLES:
        if table != "product_categories":
            shutil.copy(f"{small_dir}/{table}.parquet", base / f"{table}.parquet")
    # Made-up drifted extract: the category key arrives as a number instead of text.
    drifted = spark.read.parquet(f"{small_dir}/product_categories.parquet").withColumn(
        "product_category_id", F.col("product_category_id").cast("bigint")
    )
    drifted.write.parquet(str(base / "product_categories.parquet"))
    with pytest.raises(ValueError, match="declared schemas"):
        warehouse_full_refresh(spark, str(base))
    assert not Path(Warehouse(spark, str(base)).path("bronze", "bronze_category")).exists()


def test_reconciliation_shows_a_mart_that_lost_rows(spark, small_dir, full_build):
    wh, name = Warehouse(spark, small_dir), "sales_by_territory_month"
    whole = wh.sales_by_territory_month
    before = {r.table_name: r for r in mart_reconciliation(spark, small_dir).collect()}
    wh.publish(whole.where("month != 3"), GOLD, name)
    after = {r.table_name: r for r in mart_reconciliation(spark, small_dir).collect()}
    wh.publish(whole, GOLD, name)
    assert after[name].rows < before[name].rows and after[name].revenue < before[name].revenue
    assert all(after[t] == before[t] for t in before if t != name)
