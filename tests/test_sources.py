"""Readers and writers: raw extracts round-trip through CSV and JSON, tables through Parquet."""

from __future__ import annotations

import json
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from almacen.plans import bronze
from almacen.sources.readers import read_csv_positional, read_raw
from almacen.sources.writers import table_exists, write_table
from tests.conftest import as_bag


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="almacen-sources-")


def test_csv_extracts_give_the_same_bronze_rows(spark, small_dir):
    folder = _fresh()
    for table, sep in [("order_lines", ";"), ("order_headers", ";"), ("customer_accounts", ",")]:
        raw = read_raw(spark, small_dir, table)
        (
            raw.write.option("sep", sep)
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{folder}/{table}.csv")
        )
    for table, builder in [("order_lines", bronze.bronze_order_line), ("order_headers", bronze.bronze_order_header),
                           ("customer_accounts", bronze.bronze_customer)]:
        from_csv = builder(read_raw(spark, folder, table, fmt="csv"))
        from_parquet = builder(read_raw(spark, small_dir, table))
        assert as_bag(from_csv.collect()) == as_bag(from_parquet.collect())


def test_decimal_comma_prices_stay_text_in_csv(spark):
    folder = _fresh()
    # A made-up two-line extract with decimal-comma prices.
    with open(f"{folder}/order_lines.csv", "w") as out:
        out.write("sales_order_id;sales_order_detail_id;carrier_tracking_number;order_qty;product_id;"
                  "special_offer_id;unit_price;unit_price_discount;rowguid;modified_date\n")
        out.write("1;1;;2;5;1;12,5;0,10;g1;2020-01-01 10:00:00\n")
        out.write("1;2;;1;;1;1.234,56;0,00;g2;2020-01-01 10:00:00\n")
    lines = bronze.bronze_order_line(read_raw(spark, folder, "order_lines", fmt="csv")).collect()
    assert [(r.unit_price, r.product_id) for r in lines] == [(Decimal("12.500"), 5), (None, -1)]


def test_json_extract_reads_with_declared_schema(spark, small_dir):
    folder = _fresh()
    raw = read_raw(spark, small_dir, "product_subcategories")
    # The export writes one JSON array of flat objects per file, over several lines.
    with open(f"{folder}/product_subcategories.json", "w") as out:
        json.dump([r.asDict() for r in raw.collect()], out, indent=2)
    from_json = bronze.bronze_subcategory(read_raw(spark, folder, "product_subcategories", fmt="json"))
    assert as_bag(from_json.collect()) == as_bag(bronze.bronze_subcategory(raw).collect())


def test_positional_csv(spark):
    folder = _fresh()
    # A made-up headerless category file with a byte-order mark and CRLF endings.
    with open(f"{folder}/categories.csv", "w", encoding="utf-8-sig", newline="") as out:
        out.write("1;Bikes;guid-1;2015-01-01 00:00:00.000\r\n2;Parts;guid-2;2015-01-02 00:00:00.000\r\n")
    df = read_csv_positional(spark, f"{folder}/categories.csv", ["product_category_id", "name"])
    assert [tuple(r) for r in df.collect()] == [("1", "Bikes"), ("2", "Parts")]


def test_write_table_replaces_and_marks_success(spark):
    root = _fresh()
    write_table(spark.range(5), root, "bronze", "numbers")
    path = write_table(spark.range(3), root, "bronze", "numbers")
    assert spark.read.parquet(path).count() == 3
    assert table_exists(spark, path)


def test_partition_replace_keeps_other_partitions(spark):
    root = _fresh()
    df = spark.range(6).withColumn("month", F.col("id") % 3)
    write_table(df, root, "gold", "parts", ["month"])
    path = write_table(spark.range(1).withColumn("month", F.lit(1)), root, "gold", "parts", ["month"],
                       replace_partitions=True)
    got = sorted((r.id, r.month) for r in spark.read.parquet(path).collect())
    assert got == [(0, 0), (0, 1), (2, 2), (3, 0), (5, 2)]
