"""Edge cases of the column functions, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from almacen.functions.columns import (
    date_key,
    decimal_comma,
    display_name,
    flag_to_boolean,
    lenient_date,
    lenient_int,
    line_total,
    recode_values,
)
from almacen.functions.dates import dim_date


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_lenient_int(session):
    got = _one_column(session, ["12", " 12 ", "NULL", "123.0", "abc", None, "99999999999999999999", "-7"], lenient_int)
    assert got == [12, 12, None, None, None, None, None, -7]


def test_lenient_date_and_key(session):
    values = ["2020-02-29 23:59:59.999", "bad", None, "", "0000-00-00 00:00:00.000", "31/12/2020", "N/D",
              "2021-02-30 00:00:00.000", "2020-01-05T10:00:00"]
    got = _one_column(session, values, lambda c: date_key(lenient_date(c)))
    assert got == [20200229, None, None, None, None, None, None, None, 20200105]


def test_decimal_comma(session):
    values = ["1,2345", "-1,2345", " 2,5 ", "1.234,5", "99999,9995", "99999,9994", "12.50", "n/a", None]
    got = _one_column(session, values, lambda c: decimal_comma(c, 8, 3))
    assert got == [Decimal("1.235"), Decimal("-1.235"), Decimal("2.500"), None, None,
                   Decimal("99999.999"), Decimal("12.500"), None, None]


def test_line_total_ignores_discount(session):
    df = session.createDataFrame([("1,2345", 10, "0,5"), (None, 3, "0,1"), ("2,0", None, None)],
                                 "p string, q int, d string")
    got = [r[0] for r in df.select(line_total(decimal_comma("p"), F.col("q"))).collect()]
    assert got == [Decimal("12.350"), None, None]
    assert df.select(line_total(decimal_comma("p"), F.col("q"))).schema[0].dataType.simpleString() == "decimal(19,3)"


def test_display_name(session):
    df = session.createDataFrame(
        [("Dr.", "Ana", "B", "Ruiz"), (None, "Ana", None, "Ruiz"), (None, None, None, None)],
        "t string, f string, m string, l string",
    )
    got = [r[0] for r in df.select(display_name("t", "f", "m", "l")).collect()]
    assert got == ["Dr.Ana B, Ruiz", " Ana  Ruiz", "    "]


def test_recode_colours(session):
    values = ["Rojo", "PLATA", "ambar", "red", " rojo", "ámbar", None]
    got = _one_column(session, values, lambda c: F.coalesce(recode_values(c), F.lit("Sin Color")))
    assert got == ["Red", "Silver", "Yellow", "red", " rojo", "ámbar", "Sin Color"]


def test_flag_to_boolean(session):
    got = _one_column(session, ["1", "01", "0", "true", "1.0", None, " 1"], flag_to_boolean)
    assert got == [True, True, False, False, False, False, True]


def test_calendar(session):
    cal = dim_date(session)
    assert cal.count() == 18628
    rows = {r["calendar_date"]: r for r in cal.where(F.col("calendar_date").isin(
        dt.date(2000, 1, 1), dt.date(2000, 2, 29), dt.date(2024, 12, 30))).collect()}
    first = rows[dt.date(2000, 1, 1)]
    assert (first.date_key, first.month_name, first.day_name, first.day_of_week, first.iso_week, first.is_month_end) == (
        20000101, "Enero", "Sabado", 7, 52, "N")
    leap = rows[dt.date(2000, 2, 29)]
    assert (leap.month_name, leap.day_name, leap.day_of_week, leap.day_of_year, leap.iso_week, leap.is_month_end) == (
        "Febrero", "Martes", 3, 60, 9, "S")
    late = rows[dt.date(2024, 12, 30)]
    assert (late.year, late.day_name, late.day_of_week, late.iso_week, late.quarter) == (2024, "Lunes", 2, 1, 4)


def test_calendar_is_sorted(spark):
    keys = [r[0] for r in dim_date(spark, "2020-01-01", "2020-03-31").select("date_key").collect()]
    assert keys == sorted(keys) and len(keys) == 91
