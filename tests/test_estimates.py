"""Estimating reports stay within their stated tolerance of the exact values."""

from __future__ import annotations

from almacen.jobs import reports
from almacen.plans import customers
from almacen.plans.expected import expected_sql
from tests.conftest import duck


def _within(estimate, exact, relative=0.05, absolute=0.0):
    return abs(estimate - exact) <= max(relative * exact, absolute)


def test_distinct_customers(spark, small_dir):
    got = {(r.territory_id, r.year, r.month): r.customers
           for r in reports.approx_distinct_customers_by_territory_month(spark, small_dir).collect()}
    exact = duck(small_dir).execute(
        "SELECT territory_id, year, month, count(DISTINCT customer_id) FROM ("
        + expected_sql("counted") + ") GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for t, y, m, n in exact:
        assert _within(got[(t, y, m)], n, absolute=2 if n <= 100 else 0)


def test_distinct_products(spark, small_dir):
    got = {(r.customer_id, r.year): r.products
           for r in reports.approx_distinct_products_by_customer_year(spark, small_dir).collect()}
    exact = duck(small_dir).execute(
        "SELECT customer_id, year, count(DISTINCT product_id) FROM (" + expected_sql("counted") + ") GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for c, y, n in exact:
        assert _within(got[(c, y)], n, absolute=2)


def test_line_total_quantiles(spark, small_dir):
    got = {(r.category_name, r.year): r for r in reports.approx_line_total_quantiles_by_category(spark, small_dir).collect()}
    con = duck(small_dir)
    values = con.execute(
        "SELECT p.category_name, c.year, list(CAST(c.line_total AS DOUBLE) ORDER BY c.line_total) FROM ("
        + expected_sql("counted") + ") c JOIN (" + expected_sql("dim_product")
        + ") p ON c.product_id = p.product_id WHERE c.line_total IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(values)
    for name, year, sorted_values in values:
        row = got[(name, year)]
        n = len(sorted_values)
        assert row.lines == n
        slack = max(1, 0.01 * n)
        for q, value in [(0.5, row.p50), (0.9, row.p90)]:
            ranks = [i for i, v in enumerate(sorted_values) if v == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= slack + 1


def test_pivot_has_a_column_per_category(spark, small_dir):
    pivot = reports.customer_category_pivot(spark, small_dir)
    names = {r[0] for r in duck(small_dir).execute("SELECT DISTINCT name FROM product_categories").fetchall()}
    assert names <= set(pivot.columns)
    mart = duck(small_dir).execute("SELECT sum(revenue) FROM (" + expected_sql("sales_by_customer_category_month") + ")").fetchall()[0][0]
    category_columns = [c for c in pivot.columns if c not in ("full_name", "year", "month_name", "month")]
    total = pivot.selectExpr(*[f"coalesce(sum(`{c}`), 0) AS `{c}`" for c in category_columns]).collect()[0]
    assert round(float(sum(total)), 3) == round(float(mart), 3)


def test_schema_check_passes_on_the_extracts(spark, small_dir):
    rows = reports.raw_schema_check(spark, small_dir).collect()
    assert rows and all(r.ok for r in rows)
    assert {r.table_name for r in rows} == {"product_categories", "product_subcategories", "products", "persons",
                                            "customer_accounts", "order_headers", "order_lines"}


def test_schema_check_reports_a_changed_column(spark):
    from pyspark.sql import types as T
    from almacen.plans.quality import raw_schema_check

    declared = {"t": T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])}
    found = {"t": {"a": "string", "c": "int"}}
    rows = sorted(tuple(r) for r in raw_schema_check(spark, declared, found).collect())
    assert rows == [("t", "a", "bigint", "string", False), ("t", "b", "string", None, False),
                    ("t", "c", None, "int", False)]


def test_repurchase_chance(spark, small_dir, scratch):
    found = {r.customer_id: r for r in reports.customer_repurchase_chance(spark, small_dir).collect()}
    orders = (
        "SELECT h.customer_id, CAST(strptime(CAST(h.order_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM ("
        + expected_sql("stream_order_header_upsert") + ") v JOIN (" + expected_sql("bronze_order_header") + ") h"
        " ON v.sales_order_id = h.order_id AND v.status = h.status"
        " WHERE h.status NOT IN (4, 6) AND h.order_date_key BETWEEN 20000101 AND 20241231"
    )
    exact = duck(small_dir).execute(
        f"SELECT customer_id, bool_or(day >= DATE '2024-07-01') FROM ({orders}) WHERE customer_id IN (SELECT customer_id FROM customer_accounts)"
        " GROUP BY customer_id HAVING bool_or(day < DATE '2024-07-01')"
    ).fetchall()
    assert {c: r.ordered_again for c, r in found.items()} == dict(exact)
    share = sum(r.ordered_again for r in found.values()) / len(found)
    error = sum((r.chance - r.ordered_again) ** 2 for r in found.values()) / len(found)
    assert error <= 1.2 * share * (1 - share)
    # Orders after the estimate change no chance.
    headers = spark.read.parquet(f"{small_dir}/order_headers.parquet")
    earlier = headers.where("order_date IS NULL OR substring(order_date, 1, 10) < '2024-07-01' OR substring(order_date, 1, 2) != '20'")
    accounts = spark.read.parquet(f"{small_dir}/customer_accounts.parquet")
    assert {r.customer_id: r.chance for r in customers.customer_repurchase_chance(earlier, accounts).collect()} == {c: r.chance for c, r in found.items()}
    assert customers.customer_repurchase_chance(headers.limit(0), accounts).count() == 0
