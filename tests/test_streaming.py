"""Streaming jobs converge on the batch tables whatever the file arrivals and restarts."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from almacen.jobs import reports, tables
from almacen.sources.readers import read_raw
from almacen.sources.writers import table_path
from almacen.streaming import jobs
from tests.conftest import as_bag

ARRIVALS = 3


def _arrivals(spark, small_dir, table, scratch: Path) -> list[Path]:
    staged = scratch / "staged" / table
    rows = spark.read.parquet(f"{small_dir}/{table}.parquet").withColumn("__seq", F.monotonically_increasing_id())
    rows.repartitionByRange(ARRIVALS, "__seq").drop("__seq").write.parquet(str(staged))
    return sorted(staged.glob("part-*.parquet"))


def _land_and_run(spark, small_dir, tables_, start):
    scratch = Path(tempfile.mkdtemp(prefix="almacen-stream-test-"))
    root = str(scratch / "warehouse")
    files = {t: _arrivals(spark, small_dir, t, scratch) for t in tables_}
    landing = {t: scratch / "landing" / t for t in tables_}
    for d in landing.values():
        d.mkdir(parents=True)
    for i in range(ARRIVALS):
        for t in tables_:
            shutil.copy(files[t][i], landing[t] / f"arrival-{i}.parquet")
        started = start({t: str(d) for t, d in landing.items()}, root)
        for q in started if isinstance(started, list) else [started]:
            q.awaitTermination()
    return root


def test_ingestion_and_quarantine(spark, small_dir):
    root = _land_and_run(spark, small_dir, ["order_lines"],
                         lambda land, root: jobs.quarantine_order_lines(spark, land["order_lines"], root, 1))
    bronze = spark.read.parquet(table_path(root, "bronze", "bronze_order_line")).drop("load_id")
    assert as_bag(bronze.collect()) == as_bag(tables.bronze_order_line(spark, small_dir).collect())
    quarantine = spark.read.parquet(table_path(root, "checks", "order_line_quarantine"))
    assert as_bag(quarantine.collect()) == as_bag(reports.order_line_quarantine(spark, small_dir).collect())


def test_upserts_and_fact(spark, small_dir):
    root = _land_and_run(
        spark, small_dir, ["order_lines", "order_headers"],
        lambda land, root: [jobs.upsert_order_headers(spark, land["order_headers"], root, 1),
                            *jobs.upsert_fact_sales(spark, land["order_lines"], land["order_headers"], root, 1)],
    )
    current = jobs.read_current(spark, table_path(root, "current", "order_headers"))
    assert as_bag(current.collect()) == as_bag(reports.order_header_latest_versions(spark, small_dir).collect())
    fact = jobs.read_current(spark, table_path(root, "silver", "fact_sales_current"))
    assert fact.count() == fact.select("order_line_id").distinct().count()
    assert fact.count() == reports.order_line_latest_versions(spark, small_dir).count()


def test_mart_and_alerts(spark, small_dir):
    headers = read_raw(spark, small_dir, "order_headers")
    root = _land_and_run(
        spark, small_dir, ["order_lines"],
        lambda land, root: [jobs.territory_month_mart_stream(spark, land["order_lines"], headers, root, 1),
                            jobs.late_line_alerts(spark, land["order_lines"], headers, root, 30, 1)],
    )
    mart = spark.read.parquet(table_path(root, "gold", "sales_by_territory_month_stream"))
    assert as_bag(mart.collect()) == as_bag(tables.sales_by_territory_month(spark, small_dir).collect())
    alerts = spark.read.parquet(table_path(root, "checks", "late_order_line_alerts"))
    assert as_bag(alerts.collect()) == as_bag(reports.late_order_lines(spark, small_dir).collect())
