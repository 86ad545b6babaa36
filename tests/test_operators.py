"""The shared operators on small hand-made frames, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from almacen.functions.dates import dim_date, sort_by_date
from almacen.operators import versions
from almacen.operators.aggregates import monthly_sum, monthly_sum_multi, reaggregate, top_k
from almacen.operators.conform import (
    add_unknown_members,
    derive_columns,
    drop_columns,
    fill_defaults,
    project_rename,
    query_tables,
    repair_orphans,
    unmatched_rows,
)
from almacen.operators.joins import join_calendar, join_lines_headers, key_found
from almacen.operators.versions import latest_versions, merge_latest, read_current


def test_project_rename_keeps_order_and_drops_the_rest(spark):
    df = spark.createDataFrame([(1, "a", "x")], "k int, name string, other string")
    out = project_rename(df, {"name": "label", "k": "key"})
    assert out.columns == ["label", "key"] and out.collect()[0] == ("a", 1)


def test_derive_and_drop(spark):
    df = spark.createDataFrame([(2, 3)], "a int, b int")
    out = drop_columns(derive_columns(df, {"c": F.col("a") * F.col("b")}), ["b", "not_there"])
    assert out.columns == ["a", "c"] and out.collect()[0] == (2, 6)


def test_fill_defaults_uses_the_column_type(spark):
    df = spark.createDataFrame([(None, None), (5, "x")], "k bigint, s string")
    out = fill_defaults(df, {"k": -1, "s": "Sin"})
    assert out.schema["k"].dataType == T.LongType()
    assert sorted(out.collect()) == [(-1, "Sin"), (5, "x")]


def test_repair_orphans_rewrites_only_unmatched(spark):
    df = spark.createDataFrame([(1, "a", True), (2, "b", None)], "k bigint, name string, found boolean")
    out = repair_orphans(df, "found", {"k": -2, "name": "No Encontrada"})
    assert sorted(out.select("k", "name").collect()) == [(-2, "No Encontrada"), (1, "a")]


def test_unmatched_rows_keeps_null_keys_and_never_multiplies(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k bigint")
    parent = spark.createDataFrame([(2, None), (2, "dup")], "key bigint, status string")
    out = sorted(unmatched_rows(child, parent, "k", "key").collect(), key=lambda r: (r.k is None, r.k))
    assert [r.k for r in out] == [1, None]


def test_add_unknown_members_keeps_duplicates(spark):
    df = spark.createDataFrame([(-1, "real minus one")], "k bigint, name string")
    out = add_unknown_members(spark, df, [(-1, "No Informada"), (-2, "No Encontrada")])
    assert out.count() == 3 and out.schema == df.schema


def test_query_tables_binds_frames(spark):
    a = spark.createDataFrame([(1, 10), (1, 5), (2, 7)], "k int, v int")
    out = query_tables(spark, "SELECT k, sum(v) AS v FROM {a} GROUP BY k", a=a)
    assert sorted(out.collect()) == [(1, 15), (2, 7)]


def test_key_found_flags_without_multiplying(spark):
    df = spark.createDataFrame([(1,), (3,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "k bigint")
    out = sorted(key_found(df, "k", parent, "k", "found").collect(), key=lambda r: (r.k is None, r.k))
    assert [(r.k, r.found) for r in out] == [(1, True), (3, False), (None, False)]


def test_lines_join_every_header_version(spark):
    lines = spark.createDataFrame([(1, 10), (2, 20)], "order_id bigint, line bigint")
    headers = spark.createDataFrame([(1, "v1"), (1, "v2")], "order_id bigint, status string")
    out = sorted(join_lines_headers(lines, headers).collect(), key=lambda r: (r.order_id, str(r.status)))
    assert [(r.order_id, r.status) for r in out] == [(1, "v1"), (1, "v2"), (2, None)]


def test_calendar_join_drops_missing_and_out_of_range(spark):
    fact = spark.createDataFrame([(20000101, 1), (19991231, 2), (None, 3), (20501231, 4)], "order_date_key int, v int")
    out = join_calendar(fact, dim_date(spark)).orderBy("v").collect()
    assert [(r.v, r.year, r.month_name) for r in out] == [(1, 2000, "Enero"), (4, 2050, "Diciembre")]


def test_monthly_sums_and_reaggregation(spark):
    rows = [(1, 10, 2020, "Enero", 1, Decimal("1.000")), (1, 11, 2020, "Enero", 1, None),
            (2, 10, 2020, "Enero", 1, None), (None, 10, 2020, "Enero", 1, Decimal("2.500"))]
    df = spark.createDataFrame(rows, "t int, c int, year int, month_name string, month int, line_total decimal(19,3)")
    by_t = {r.t: r.revenue for r in monthly_sum(df, "t").collect()}
    assert by_t == {1: Decimal("1.000"), 2: None, None: Decimal("2.500")}
    by_tc = monthly_sum_multi(df, ["t", "c"])
    assert by_tc.count() == 4
    again = {r.t: r.revenue for r in reaggregate(by_tc, ["t"]).collect()}
    assert again == by_t


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 9), ("b", 4, 1)], "g string, k int, v int")
    out = top_k(df, ["g"], [F.col("v").desc(), F.col("k").asc()], 2).orderBy("g", "rank").collect()
    assert [(r.g, r.rank, r.k) for r in out] == [("a", 1, 3), ("a", 2, 1), ("b", 1, 4)]


def test_latest_versions_prefers_greatest_order(spark):
    ts = dt.datetime
    df = spark.createDataFrame(
        [(1, ts(2020, 1, 1), 1, "old"), (1, ts(2020, 1, 2), 1, "new"), (2, ts(2020, 1, 1), 1, "r1"),
         (2, ts(2020, 1, 1), 2, "r2")],
        "k bigint, at timestamp, rev int, v string",
    )
    out = latest_versions(df, ["k"], [F.col("at"), F.col("rev")])
    assert sorted((r.k, r.v) for r in out.collect()) == [(1, "new"), (2, "r2")]
    assert out.columns == df.columns


def test_sort_by_date(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 3),), (dt.date(2020, 1, 1),)], "calendar_date date")
    assert [r[0].day for r in sort_by_date(df).collect()] == [1, 3]


def test_merge_latest_never_lets_an_older_version_win(spark):
    import tempfile

    target = f"{tempfile.mkdtemp(prefix='almacen-merge-')}/current"
    ts = dt.datetime
    schema = "k bigint, at timestamp, v string"
    newer = spark.createDataFrame([(1, ts(2020, 1, 5), "new"), (2, ts(2020, 1, 1), "only")], schema)
    older = spark.createDataFrame([(1, ts(2020, 1, 1), "old"), (3, ts(2020, 1, 2), "late key")], schema)
    order = [F.col("at")]
    merge_latest(newer, target, ["k"], order, "k", width=2)
    merge_latest(older, target, ["k"], order, "k", width=2)
    first = sorted((r.k, r.v) for r in read_current(spark, target).collect())
    assert first == [(1, "new"), (2, "only"), (3, "late key")]
    merge_latest(older, target, ["k"], order, "k", width=2)
    assert sorted((r.k, r.v) for r in read_current(spark, target).collect()) == first


def test_merge_latest_takes_over_tables_with_more_columns(spark, scratch):
    target, order = f"{scratch}/wider", [F.col("at")]
    rows = spark.range(3).selectExpr("id AS k", "1L AS at", "'x' AS unused")
    merge_latest(rows, target, ["k"], order, "k")
    merge_latest(rows.selectExpr("k", "k AS at"), target, ["k"], order, "k")
    current = read_current(spark, target)
    assert sorted(current.columns) == ["at", "k"] and sorted((r.k, r.at) for r in current.collect()) == [(0, 1), (1, 1), (2, 2)]


def test_new_keys_leave_the_files_of_other_ranges_alone(spark, scratch):
    target, order = f"{scratch}/ranges", [F.col("at")]
    rows = spark.range(30).selectExpr("id AS k", "timestamp '2020-01-01' AS at")

    def files(ranges):
        return {r[0] for r in spark.read.parquet(target).where(F.col("range_start").isin(ranges)).select("_metadata.file_path").distinct().collect()}

    merge_latest(rows.where("k < 25"), target, ["k"], order, "k", width=10)
    before = files([0, 10])
    merge_latest(rows.where("k >= 25"), target, ["k"], order, "k", width=10)
    assert files([0, 10]) == before and read_current(spark, target).count() == 30


def test_merge_tasks_keep_their_size_as_the_table_grows(spark, scratch, monkeypatch):
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 50, raising=False)
    given = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # each merging task then writes its own file
    try:
        target, rows = f"{scratch}/sized-merge", spark.range(1000).repartition(3).select(F.col("id").alias("k"), F.lit(1).alias("at"))
        merge_latest(rows, target, ["k"], [F.col("at")], "k")
        assert len(spark.read.parquet(target).inputFiles()) == 20
        assert spark.conf.get("spark.sql.shuffle.partitions") == given["spark.sql.shuffle.partitions"]
    finally:
        for name, value in given.items():
            spark.conf.set(name, value)
    assert read_current(spark, target).count() == 1000
