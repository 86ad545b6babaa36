"""Masked copies of the extracts, and the history of the product catalogue."""

from __future__ import annotations

import uuid

import pytest

from almacen.jobs.catalogue import take_catalogue
from almacen.jobs.masking import masked_extracts
from almacen.plans.expected import expected_sql
from almacen.sources.schemas import RAW_TABLES
from tests.conftest import as_bag, duck

NAMES = ("first_name", "middle_name", "last_name")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_masked_copies_hide_names_and_keep_revenue(spark, data_root, scratch, folder):
    raw_dir, root = f"{data_root}/{folder}", f"{scratch}/masked-{uuid.uuid4().hex}"
    first = as_bag(masked_extracts(spark, raw_dir, root).collect())
    again = masked_extracts(spark, raw_dir, root)
    assert as_bag(again.collect()) == first
    given, copy = duck(raw_dir), duck(raw_dir)
    for table in RAW_TABLES:
        copy.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{root}/masked/{table}.parquet/*.parquet')")
        assert copy.execute(f"DESCRIBE {table}").fetchall() == given.execute(f"DESCRIBE {table}").fetchall()
    names = {n for c in NAMES for (n,) in given.execute(f"SELECT DISTINCT {c} FROM persons WHERE {c} IS NOT NULL").fetchall()}
    for column in NAMES:
        # Repeated rows of a person may change their order, so names are paired where the row is unique.
        named = f"SELECT business_entity_id, any_value({column}) FROM persons GROUP BY 1 HAVING count(*) = 1 ORDER BY 1"
        masks = {}
        for (_, old), (_, new) in zip(given.execute(named).fetchall(), copy.execute(named).fetchall(), strict=True):
            assert (old is None) == (new is None) and masks.setdefault(old, new) == new
        assert len(set(masks.values())) == len(masks)
        shown = {n for (n,) in copy.execute(f"SELECT {column} FROM persons WHERE {column} IS NOT NULL").fetchall()}
        assert not names & shown and all(n.isalpha() for n in shown)
    assert copy.execute("SELECT count(demographics) + count(additional_contact_info) FROM persons").fetchone() == (0,)
    assert copy.execute("SELECT count(comment) + count(purchase_order_number) FROM order_headers").fetchone() == (0,)
    revenue = f"SELECT sum(revenue) FROM ({expected_sql('sales_by_customer_category_month')})"
    assert copy.execute(revenue).fetchall() == given.execute(revenue).fetchall()


def test_history_gives_the_dimension_of_every_delivery(spark, odd_dir, scratch):
    root = f"{scratch}/catalogue-{uuid.uuid4().hex}"
    products, subcategories, categories = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("products", "product_subcategories", "product_categories"))
    deliveries = {
        "2020-01-01": ("true", "name"),
        "2021-01-01": ("product_id % 4 != 0", "CASE WHEN product_id % 3 = 0 THEN 'other' ELSE name END"),
        "2022-01-01": ("true", "name"),
        "2023-01-01": ("true", "name"),
    }
    taken = {d: products.where(w).selectExpr(*[f"{n} AS name" if c == "name" else c for c in products.columns]) for d, (w, n) in deliveries.items()}
    for day, rows in taken.items():
        take_catalogue(spark, rows, subcategories, categories, day, root)
    history = as_bag(take_catalogue(spark, taken["2023-01-01"], subcategories, categories, "2023-01-01", root).collect())
    assert as_bag(take_catalogue(spark, taken["2021-01-01"], subcategories, categories, "2021-01-01", root).collect()) == history
    for day, (kept_rows, name) in deliveries.items():
        con = duck(odd_dir)
        con.execute(f"CREATE OR REPLACE VIEW products AS SELECT * REPLACE ({name} AS name) FROM read_parquet('{odd_dir}/products.parquet') WHERE {kept_rows}")
        expected = set(as_bag(con.execute(f"SELECT DISTINCT * FROM ({expected_sql('dim_product')})").fetchall()))
        valid = [r[:-2] for r in history if str(r[-2]) <= day and (r[-1] is None or str(r[-1]) > day)]
        assert len(valid) == len(set(valid)) and set(valid) == expected
    assert {str(r[-2]) for r in history} == {"2020-01-01", "2021-01-01", "2022-01-01"}  # the last one changed nothing
