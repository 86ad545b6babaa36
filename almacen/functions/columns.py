"""Column expressions that parse and tidy the export's text fields.

Each function maps Columns to a Column made of built-in Spark expressions only, so the work
stays inside whole-stage code generation and behaves the same with ANSI mode on or off:
malformed input becomes null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A whole integer: optional sign and digits, surrounded by optional white space.
_WHOLE_INTEGER = r"^\s*[+-]?[0-9]+\s*$"

# The calendar date a date-time text starts with: yyyy-MM-dd, then nothing or a space or 'T'
# followed by the time of day.
_LEADING_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Text to a ``bigint`` key; anything but a whole integer (``'NULL'``, ``'123.0'``,
    ``'abc'``, out-of-range digits) becomes null. Surrounding white space is ignored."""
    text = _col(c).cast("string")
    return F.when(text.rlike(_WHOLE_INTEGER), text.try_cast("bigint"))


def lenient_date(c: Column | str) -> Column:
    """Date-time text to the calendar date it starts with.

    Accepts ``yyyy-MM-dd`` optionally followed by a space or ``T`` and a time. Anything else
    (empty, ``0000-00-00 ...``, ``dd/MM/yyyy``, ``N/D``) and impossible days give null.
    """
    leading = F.regexp_extract(_col(c).cast("string"), _LEADING_DATE, 1)
    return F.try_to_date(leading, "yyyy-MM-dd")


def decimal_comma(c: Column | str, precision: int = 8, scale: int = 3) -> Column:
    """Decimal-comma text to an exact decimal, rounded half up to ``scale`` places.

    Every ``,`` becomes ``.``, so grouped text such as ``1.234,56`` does not read and gives
    null, as do junk and values that overflow ``decimal(precision, scale)``.
    """
    dotted = F.trim(F.translate(_col(c).cast("string"), ",", "."))
    return dotted.try_cast(T.DecimalType(precision, scale))


def line_total(price: Column | str, quantity: Column | str) -> Column:
    """Gross line amount: the already rounded unit price times the quantity, no discount."""
    return _col(price) * _col(quantity)


def date_key(c: Column | str) -> Column:
    """Date to the integer ``yyyymmdd``; null stays null."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def display_name(
    title: Column | str, first: Column | str, middle: Column | str, last: Column | str
) -> Column:
    """Title, first name and a space, middle name and ``', '``, and last name, run together.

    A missing part becomes one space, so the text keeps its shape: ``'Dr.Ana B, Ruiz'``,
    ``' Ana  Ruiz'`` without title and middle name, four spaces when all are missing.
    """
    blank = F.lit(" ")
    return F.concat(
        F.coalesce(_col(title), blank),
        F.coalesce(F.concat(_col(first), F.lit(" ")), blank),
        F.coalesce(F.concat(_col(middle), F.lit(", ")), blank),
        F.coalesce(_col(last), blank),
    )


# Spanish colour labels the catalogue recodes, matched in upper case, to their English names.
COLOUR_RECODES: dict[str, str] = {"ROJO": "Red", "PLATA": "Silver", "AMBAR": "Yellow"}


def recode_values(c: Column | str, mapping: Mapping[str, str] = COLOUR_RECODES) -> Column:
    """Replace a value whose upper case is a key of ``mapping``; other values pass unchanged.

    No trimming or accent folding: ``' rojo'`` and ``'ámbar'`` stay as they are.
    """
    value = _col(c)
    upper = F.upper(value)
    expr = None
    for source, target in mapping.items():
        cond = upper == F.lit(source)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return value if expr is None else expr.otherwise(value)


def flag_to_boolean(c: Column | str) -> Column:
    """True exactly when the flag reads as the whole integer 1 (``'1'``, ``'01'``); anything
    else, null and ``'true'`` included, is false."""
    return lenient_int(c).eqNullSafe(F.lit(1))
