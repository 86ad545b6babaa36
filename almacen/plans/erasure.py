"""Leaving persons who asked to be erased out of raw extracts and cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.functions.columns import lenient_int
from almacen.operators.joins import key_found

# Raw extracts that name persons.
PERSON_TABLES = ("persons", "customer_accounts")


def forget(rows: DataFrame, erased: DataFrame, key: str, instead: int | None) -> DataFrame:
    """``rows`` with the person key ``key`` replaced by ``instead`` where it is in ``erased``."""
    found = key_found(rows.withColumn("__person", lenient_int(key)), "__person", erased, "person_id", "__erased")
    replaced = F.when(F.col("__erased"), F.lit(instead)).otherwise(F.col(key)).cast(rows.schema[key].dataType)
    return found.withColumn(key, replaced).select(rows.columns)


def leave_out(table: str, rows: DataFrame, erased: DataFrame | None) -> DataFrame:
    """The raw extract ``table`` without the persons in ``erased`` (column ``person_id``): their
    rows in ``persons`` go, their customer accounts stay without a person."""
    if erased is None:
        return rows
    if table == "persons":
        return rows.join(erased, rows["business_entity_id"] == erased["person_id"], "left_anti")
    return forget(rows, erased, "person_id", None)
