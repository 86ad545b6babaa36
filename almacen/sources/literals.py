"""Small constant tables, such as a dimension's unknown members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: T.StructType
) -> DataFrame:
    """A DataFrame of a few literal rows typed by ``schema``.

    The rows are folded into the plan as constants (one array of structs, inlined), so the
    optimizer can prune and filter them like any other expression. Meant for a handful of
    rows (unknown members, parameters); anything that grows with the data must be read or
    derived with Spark instead.
    """
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
