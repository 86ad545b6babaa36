"""Erased persons and revenue drift, against the marts that the expected SQL gives for other rows."""

from __future__ import annotations

import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from almacen.jobs import drift, erasure
from almacen.jobs.incremental import refresh_after_arrivals
from almacen.jobs.refresh import warehouse_full_refresh
from almacen.jobs.warehouse import MARTS, Warehouse
from almacen.plans.expected import expected_sql
from almacen.sources import writers
from almacen.sources.schemas import RAW_TABLES
from tests.conftest import as_bag, duck

ERASED = "(SELECT business_entity_id FROM all_persons WHERE business_entity_id % 10 = 0)"


def _without_erased(raw_dir):
    con = duck(raw_dir)
    con.execute(f"CREATE VIEW all_persons AS SELECT * FROM read_parquet('{raw_dir}/persons.parquet')")
    con.execute(f"CREATE OR REPLACE VIEW persons AS SELECT * FROM all_persons WHERE business_entity_id NOT IN {ERASED}")
    con.execute(
        f"""CREATE OR REPLACE VIEW customer_accounts AS
        SELECT * REPLACE (CASE WHEN TRY_CAST(CASE WHEN regexp_full_match(person_id, '\\s*[+-]?[0-9]+\\s*') THEN trim(person_id) END AS BIGINT)
                          IN {ERASED} THEN NULL ELSE person_id END AS person_id)
        FROM read_parquet('{raw_dir}/customer_accounts.parquet')"""
    )
    return con


def _same_tables(spark, con, raw_dir, root):
    """Compare the tables that name persons, and one that must not change."""
    wh = Warehouse(spark, raw_dir, root=root)
    names = {"bronze": ("bronze_person", "bronze_customer"), "silver": ("dim_customer",), "gold": (*erasure.NAMED_MARTS, "sales_by_product_month")}
    for layer, name in ((layer, name) for layer in names for name in names[layer]):
        expected = con.execute(expected_sql(name)).fetchall()
        columns = [d[0] for d in con.description]
        assert as_bag(wh.read(layer, name).select(*columns).collect()) == as_bag(expected), name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erased_persons_leave_every_table_and_stay_away(spark, data_root, scratch, folder):
    raw_dir, root = f"{data_root}/{folder}", f"{scratch}/erased-{uuid.uuid4().hex}"
    warehouse_full_refresh(spark, raw_dir, root=root)
    asked = spark.read.parquet(f"{raw_dir}/persons.parquet").where("business_entity_id % 10 = 0").selectExpr("business_entity_id AS person_id")
    con = _without_erased(raw_dir)
    erasure.erase_persons(spark, raw_dir, asked, root)
    _same_tables(spark, con, raw_dir, root)
    if folder == "odd":
        return
    again = as_bag(erasure.erase_persons(spark, raw_dir, asked, root).collect())
    arrivals = f"{scratch}/arrived-{uuid.uuid4().hex}"
    spark.read.parquet(f"{raw_dir}/persons.parquet").where("business_entity_id % 10 = 0").write.parquet(f"{arrivals}/persons.parquet")
    refresh_after_arrivals(spark, raw_dir, arrivals, "persons-again", root)
    _same_tables(spark, con, raw_dir, root)
    assert as_bag(Warehouse(spark, raw_dir, root=root).read("gold", "sales_by_customer_category_month").collect()) == again
    assert Warehouse(spark, raw_dir, root=root).bronze_person.where("person_id % 10 = 0").count() == 0  # what a later refresh would build


def test_erasure_goes_on_after_a_stop(spark, small_dir, scratch, monkeypatch):
    root = f"{scratch}/stopped-{uuid.uuid4().hex}"
    warehouse_full_refresh(spark, small_dir, root=root)
    asked = spark.read.parquet(f"{small_dir}/persons.parquet").where("business_entity_id % 10 = 0").selectExpr("business_entity_id AS person_id")
    with monkeypatch.context() as broken:
        broken.setattr(erasure, "rebuild_mart_months", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_persons(spark, small_dir, asked, root)
    erasure.erase_persons(spark, small_dir, asked, root)
    _same_tables(spark, _without_erased(small_dir), small_dir, root)


def test_a_stopped_rewrite_is_completed(spark, scratch):
    path = f"{scratch}/rewritten-{uuid.uuid4().hex}"
    rows = spark.range(10).selectExpr("id", "id % 3 AS part")
    rows.write.partitionBy("part").parquet(path)
    rows.where("part = 1").selectExpr("id + 100 AS id", "part").write.parquet(f"{path}.pending")
    shutil.rmtree(f"{path}/part=1")  # the run stopped after it had removed the old files
    writers.finish_rewrite(spark, path, ["part"])
    writers.finish_rewrite(spark, path, ["part"])
    assert {r.id for r in spark.read.parquet(path).collect()} == {0, 3, 6, 9, 2, 5, 8, 101, 104, 107}


def test_drift_lists_months_that_changed_between_refreshes(spark, small_dir, scratch):
    root = f"{scratch}/drift-{uuid.uuid4().hex}"
    for table in RAW_TABLES:
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        (rows.where(F.col("modified_date") < "2023-01-01") if table == "order_lines" else rows).write.parquet(f"{root}/landing/{table}.parquet")
    warehouse_full_refresh(spark, f"{root}/landing", root=root)
    before, after = duck(small_dir), duck(small_dir)
    before.execute(f"CREATE OR REPLACE VIEW order_lines AS SELECT * FROM read_parquet('{root}/landing/order_lines.parquet/*.parquet')")
    expected = []
    for mart in MARTS:
        sums = [
            {(y, m): r for y, m, r in con.execute(f"SELECT year, month, sum(revenue) FROM ({expected_sql(mart)}) GROUP BY ALL").fetchall()}
            for con in (before, after)
        ]
        for at in {*sums[0], *sums[1]}:
            old, new = (s.get(at) for s in sums)
            if old != new:
                expected.append((mart, *at, old, new, (new or 0) - (old or 0)))
    assert expected and as_bag(drift.refresh_and_compare(spark, small_dir, root).collect()) == as_bag(expected)
    assert drift.refresh_and_compare(spark, small_dir, root).count() == 0
