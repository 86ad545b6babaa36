"""Calendar expressions and the generated calendar dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.functions.columns import date_key

# Spanish month names, January first.
MONTH_NAMES: tuple[str, ...] = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)

# Spanish day names without accents, Monday first.
DAY_NAMES: tuple[str, ...] = (
    "Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo",
)

CALENDAR_START = "2000-01-01"
CALENDAR_END = "2050-12-31"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_series(spark: SparkSession, start: str, end: str, name: str = "calendar_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))
    return spark.range(1, numPartitions=1).select(F.explode(days).alias(name))


def month_name(c: Column | str, names: tuple[str, ...] = MONTH_NAMES) -> Column:
    """Name of the date's month from a January-first list."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(_col(c)))


def day_name(c: Column | str, names: tuple[str, ...] = DAY_NAMES) -> Column:
    """Name of the date's weekday from a Monday-first list."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.weekday(_col(c)) + 1)


def month_end_flag(c: Column | str, yes: str = "S", no: str = "N") -> Column:
    """``yes`` on the last day of a month, else ``no``."""
    d = _col(c)
    return F.when(d == F.last_day(d), F.lit(yes)).otherwise(F.lit(no))


def date_parts(c: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date.

    The day of week counts Sunday as 1, the week is the ISO week and the year is the calendar
    year, so 2000-01-01 is year 2000, week 52.
    """
    d = _col(c)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day_of_week": F.dayofweek(d),
        "day_of_month": F.dayofmonth(d),
        "day_of_year": F.dayofyear(d),
        "iso_week": F.weekofyear(d),
        "quarter": F.quarter(d),
    }


def sort_by_date(df: DataFrame, column: str = "calendar_date") -> DataFrame:
    """Order rows by a date column, ascending."""
    return df.orderBy(F.col(column).asc())


def dim_date(
    spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """The calendar dimension: one row per day keyed by ``yyyymmdd``, ascending.

    18,628 rows for the default 2000-2050 range; it has no unknown members, so joining a fact
    to it also drops rows whose date is missing or out of range.
    """
    days = date_series(spark, start, end)
    d = F.col("calendar_date")
    parts = date_parts(d)
    cal = days.select(
        date_key(d).alias("date_key"),
        d.alias("calendar_date"),
        parts["year"].alias("year"),
        month_name(d).alias("month_name"),
        parts["month"].alias("month"),
        day_name(d).alias("day_name"),
        parts["day_of_week"].alias("day_of_week"),
        parts["day_of_month"].alias("day_of_month"),
        month_end_flag(d).alias("is_month_end"),
        parts["day_of_year"].alias("day_of_year"),
        parts["iso_week"].alias("iso_week"),
        parts["quarter"].alias("quarter"),
    )
    return sort_by_date(cal)


def in_calendar(key: Column | str, start: str = CALENDAR_START, end: str = CALENDAR_END) -> Column:
    """True when a ``yyyymmdd`` key is a day of the calendar from ``start`` to ``end``."""
    lo = int(start.replace("-", ""))
    hi = int(end.replace("-", ""))
    k = _col(key)
    return k.isNotNull() & (k >= lo) & (k <= hi)
