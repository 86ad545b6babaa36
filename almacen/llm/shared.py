"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from almacen.sources.writers import checkpoint_base, ensure_checkpoint_dir

#: The characters that separate words, as the inside of a character class.
BLANKS = r"\x20\x09-\x0D"
WORD = rf"[^{BLANKS}]+"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder, so that later
    steps neither repeat the work nor depend on the executors that did it."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, checkpoint_base(spark) or spark.conf.get("spark.sql.warehouse.dir"))
    return df.checkpoint()


def each_text(returns: DataType) -> Callable:
    """Turn a function of one text into one of a text column that gives a column of type
    ``returns``. A null text counts as empty. Texts become Python strings a few at a time, so what
    a task holds is bounded whatever their length."""

    def wrap(function: Callable[[str], object]) -> Callable[[Column | str], Column]:
        def apply(batch: pa.Array) -> pa.Array:
            return pa.array((function(t) for part in slices(batch) for t in part.to_pylist()), kind)

        def of(column: Column | str) -> Column:
            whole = F.coalesce((F.col(column) if isinstance(column, str) else column).cast("string"), F.lit(""))
            return F.arrow_udf(apply, returns)(whole)

        kind = to_arrow_type(returns)
        apply.__annotations__ = {"batch": pa.Array, "return": pa.Array}
        return of

    return wrap


def slices(batch: pa.Array, most_bytes: int = 8 << 20) -> Iterator[pa.Array]:
    """A text array in slices of about ``most_bytes``."""
    ends = np.cumsum(pa.compute.binary_length(batch).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        held = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, held + most_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end


def numbered(df: DataFrame, group: str, order: Sequence[str], name: str, parts: int = 256) -> DataFrame:
    """``df`` with the column ``name``: each row's place in its group, gapless from 0.

    A group may hold any share of the rows: it is cut into ``parts`` by a hash of the columns
    ``order``, each part is numbered on its own, and the parts' counts say where each begins.
    Rows equal in all of ``order`` get neighbouring places in either order.
    """
    part = f"_part_of_{name}"
    cut = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(group, part)
        .agg(F.count("*").alias("_rows"))
        .select(group, part, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(group, part).orderBy(*order)) - 1
    return (
        cut.withColumn(name, within.cast("long"))
        .join(starts, [group, part])
        .withColumn(name, F.col(name) + F.col("_start"))
        .drop(part, "_start")
    )


def n_words(text: Column | str) -> Column:
    """Words in a text: runs of characters between :data:`BLANKS`."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")
