"""Aggregations of the revenue marts.

``sum`` over exact decimals skips nulls, gives null for an all-null group, treats a null key
as one group and is associative, so summing partial sums (map-side, or by a finer key first)
gives exactly the totals of summing the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTH_GRAIN: tuple[str, ...] = ("year", "month_name", "month")


def monthly_sum(
    df: DataFrame, key: str, measure: str = "line_total", alias: str = "revenue"
) -> DataFrame:
    """Sum ``measure`` per key and calendar month."""
    return monthly_sum_multi(df, [key], measure, alias)


def monthly_sum_multi(
    df: DataFrame, keys: Sequence[str], measure: str = "line_total", alias: str = "revenue"
) -> DataFrame:
    """Sum ``measure`` per several keys and calendar month."""
    return df.groupBy(*keys, *MONTH_GRAIN).agg(F.sum(measure).alias(alias))


def reaggregate(
    totals: DataFrame, labels: Sequence[str], measure: str = "revenue", alias: str | None = None
) -> DataFrame:
    """Sum monthly totals again at a coarser grain, grouping by labels; no subtotal rows."""
    return totals.groupBy(*labels).agg(F.sum(measure).alias(alias or measure))


def top_k(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each partition by ``order``, numbered 1..k without gaps.

    ``order`` must be total (end with a unique key) for a deterministic result. Spark limits
    each partition to ``k`` rows before the shuffle, so a huge group never reaches one task
    whole.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
