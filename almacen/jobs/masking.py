"""Copies of the raw extracts for developers and testers, with people's names and free text masked."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.jobs.warehouse import Warehouse
from almacen.sources.schemas import RAW_TABLES
from almacen.sources.writers import table_exists

NAMES = ("first_name", "middle_name", "last_name")
FREE_TEXT = {"persons": ("additional_contact_info", "demographics"), "order_headers": ("comment", "purchase_order_number")}


def pseudonym(name: str, secret: Column) -> Column:
    """A name of 32 letters that only the holder of ``secret`` can compute from column ``name``: equal
    names get equal ones. The digest is keyed twice, so it cannot be continued to longer names."""
    inner = F.sha2(F.concat(secret, F.lit(":"), F.col(name)), 256)
    digits = F.substring(F.sha2(F.concat(secret, F.lit(":"), inner), 256), 1, 32)
    return F.initcap(F.translate(digits, "0123456789", "ghijklmnop"))


def _secret(wh: Warehouse) -> Column:
    """The warehouse's masking secret, made on first use. It is read where it is needed, so it stands
    in no query plan, and it stays outside the folder of the copies."""
    path = wh.path("secrets", "masking")
    if not table_exists(wh.spark, path):
        wh.spark.createDataFrame([(secrets.token_hex(32),)], "secret string").coalesce(1).write.mode("overwrite").parquet(path)
    return wh.spark.read.parquet(path).scalar()


def masked_extracts(spark: SparkSession, raw_dir: str, root: str | None = None, fmt: str | None = None) -> DataFrame:
    """Copy all raw extracts row for row into the warehouse's folder ``masked``, which every job takes
    as its landing folder, and return the copied persons. Names become pseudonyms, the same in every
    run; free text becomes null; missing names stay missing. Erased persons are left out."""
    wh = Warehouse(spark, raw_dir, fmt, root=root)
    into = f"{wh.root}/masked"
    secret = _secret(wh)
    for table in RAW_TABLES:
        rows = wh.raw(table)
        masked = {c: F.lit(None).cast(rows.schema[c].dataType) for c in FREE_TEXT.get(table, ())}
        if table == "persons":
            masked |= {c: pseudonym(c, secret) for c in NAMES}
        rows.withColumns(masked).write.mode("overwrite").parquet(f"{into}/{table}.parquet")
    return spark.read.parquet(f"{into}/persons.parquet")
