"""Exact ranks over all rows of a table without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almacen.sources.writers import kept


def score_steps(df: DataFrame, value: Column, scores: int = 5) -> list[object]:
    """The smallest values that reach score 2, 3 ... ``scores``, where a row's score is 1 plus the
    whole part of ``scores`` times the share of rows with a smaller ``value``. Scores that no row
    reaches are left out at the end.

    Rows are counted per distinct value and the values sorted into ranges. Each range sums its own
    counts; only the ranges' totals, one row per task, are summed in one place.
    """
    counts = df.groupBy(value.alias("value")).agg(F.count("*").alias("rows"))
    ranges = kept(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.sum("rows").alias("rows"))
    starts = starts.select("range", F.coalesce(F.sum("rows").over(before.orderBy("range")), F.lit(0)).alias("start"))
    inside = F.coalesce(F.sum("rows").over(before.partitionBy("range").orderBy("value")), F.lit(0))
    below = ranges.withColumn("inside", inside).join(F.broadcast(starts), "range").select("value", (F.col("start") + F.col("inside")).alias("below"))
    n = ranges.agg(F.sum("rows")).first()[0] or 0
    steps = below.agg(*(F.min(F.when(F.col("below") * scores >= F.lit(n * s), F.col("value"))) for s in range(1, scores))).first()
    return [step for step in steps if step is not None]


def score(value: Column, steps: list[object]) -> Column:
    """The score of ``value`` by the steps that :func:`score_steps` found."""
    reached = F.lit(1)
    for step in steps:
        reached = reached + F.when(value >= F.lit(step), 1).otherwise(0)
    return reached.cast("int")
