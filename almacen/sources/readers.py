"""Readers for the raw extracts and for the warehouse's own Parquet tables.

The export arrives as delimited text, multi-line JSON or Parquet. Each reader takes an
explicit schema so no extra inference pass runs over large inputs; columns the export writes
as text (decimal-comma prices, dates, keys) stay text until the cleaning functions parse them.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almacen.sources.schemas import RAW_SCHEMAS


def read_csv_positional(
    spark: SparkSession, path: str, names: Sequence[str], sep: str = ";"
) -> DataFrame:
    """Read a headerless delimited file as text and name its leading columns by position.

    Every column is read as a string (``_c0``, ``_c1`` ...); the first ``len(names)`` are kept
    under the given names and the rest are dropped.
    """
    raw = (
        spark.read.option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path, sep=sep, header=False, inferSchema=False)
    )
    return raw.select([F.col(f"_c{i}").alias(name) for i, name in enumerate(names)])


def read_csv_semicolon(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a ``;``-separated file with a header.

    With a schema, columns are typed by it (decimal-comma fields must be declared as strings).
    Without one, types are inferred, which costs an extra pass over the input.
    """
    return _read_delimited(spark, path, ";", schema)


def read_csv_comma(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a ``,``-separated file with a header; otherwise as :func:`read_csv_semicolon`."""
    return _read_delimited(spark, path, ",", schema)


def _read_delimited(
    spark: SparkSession, path: str, sep: str, schema: T.StructType | None
) -> DataFrame:
    # Padding is data in the export (" 12" is a key the cleaning jobs must see), so fields
    # keep their white space.
    reader = (
        spark.read.option("sep", sep)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", False).csv(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read multi-line JSON (one array of flat objects per file), one row per element.

    A multi-line file cannot be split, so large extracts should arrive as many files in a
    folder; ``path`` may be such a folder.
    """
    return spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True).json(path)


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Scan the warehouse table ``<root>/<layer>/<name>``; the schema comes from the file
    footers."""
    return spark.read.parquet(f"{root.rstrip('/')}/{layer}/{name}")


# How the sales system exports each extract: headerless `;` text for categories, multi-line
# JSON arrays for the catalogue and persons, `,` text for accounts, `;` text for orders.
EXPORT_FORMATS: dict[str, tuple[str, str | None]] = {
    "product_categories": ("csv_positional", ";"),
    "product_subcategories": ("json", None),
    "products": ("json", None),
    "persons": ("json", None),
    "customer_accounts": ("csv", ","),
    "order_headers": ("csv", ";"),
    "order_lines": ("csv", ";"),
}

# The format of landing folders, for jobs that are not told one.
FORMAT_CONF = "spark.almacen.format"


def landing_format(spark: SparkSession, fmt: str | None = None) -> str:
    """``fmt``, or else the session's format of landing folders (Parquet unless set)."""
    return fmt or spark.conf.get(FORMAT_CONF, "parquet")


_SUFFIX = {"parquet": "parquet", "csv": "csv", "csv_positional": "csv", "json": "json"}


def raw_format(table: str, fmt: str) -> str:
    """The file format of ``table`` in a landing folder of format ``fmt``."""
    return EXPORT_FORMATS[table][0] if fmt == "export" else fmt


def raw_path(raw_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of a raw extract inside a landing folder."""
    return f"{raw_dir.rstrip('/')}/{table}.{_SUFFIX[raw_format(table, fmt)]}"


def read_raw(
    spark: SparkSession,
    raw_dir: str,
    table: str,
    fmt: str = "parquet",
    sep: str | None = None,
) -> DataFrame:
    """Read one raw extract with its declared schema.

    ``fmt`` is ``parquet`` (the default), ``csv`` (``sep`` defaults to ``;``; customer accounts
    use ``,``), ``json`` (multi-line arrays) or ``export``: each extract in the format the
    sales system writes it (see :data:`EXPORT_FORMATS`).
    """
    schema = RAW_SCHEMAS[table]
    kind = raw_format(table, fmt)
    path = raw_path(raw_dir, table, fmt)
    if kind == "parquet":
        return spark.read.schema(schema).parquet(path)
    if kind == "csv":
        if sep is None:
            sep = EXPORT_FORMATS[table][1] or ";"
        return _read_delimited(spark, path, sep, schema)
    if kind == "csv_positional":
        named = read_csv_positional(spark, path, schema.fieldNames(), sep or EXPORT_FORMATS[table][1] or ";")
        return named.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    if kind == "json":
        return read_json_array(spark, path, schema)
    raise ValueError(f"unknown raw format {fmt!r}")


def found_types(spark: SparkSession, raw_dir: str, tables: Sequence[str]) -> dict[str, dict[str, str]]:
    """Each raw Parquet extract's columns and their types, from the footer of every one of its files.

    A column that files type differently shows all its types, one that some files lack ``missing``
    among them. Footers are read some at a time; no row is.
    """
    files = [
        (table, unquote(file))
        for table in tables
        for file in spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(raw_dir, table)).inputFiles()
    ]
    with ThreadPoolExecutor(16) as pool:
        schemas = list(pool.map(lambda f: {c.name: c.dataType.simpleString() for c in spark.read.parquet(f[1]).schema}, files))
    found: dict[str, dict[str, str]] = {}
    for table in tables:
        own = [schema for (of, _), schema in zip(files, schemas, strict=True) if of == table]
        columns = dict.fromkeys(c for schema in own for c in schema)
        found[table] = {c: ", ".join(sorted({schema.get(c, "missing") for schema in own})) for c in columns}
    return found
