"""Current-state selection over versioned rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.sources.writers import finish_rewrite, kept, path_exists, rewrite_partitions

# Current-state tables are stored by ranges of this many keys, one or two gigabytes of order rows. New keys
# rise, so a batch rewrites the newest range and those of the rows it corrects, however large the table is.
KEYS_PER_RANGE = 10_000_000
# Rows that one task of a merge gets on average, at most: some 25 MB of order rows.
ROWS_PER_TASK = 250_000
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# The storage partition of a current-state table: the first key of a row's range.
RANGE = "range_start"


def latest_versions(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` values are greatest (compared left to right).

    Implemented as a ``max_by`` aggregation, which combines map-side before the shuffle, so a
    key with many versions never gathers them all in one task. ``order`` must be non-null;
    rows tied on every ``order`` value are interchangeable.
    """
    columns = df.columns
    rank = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)])
    row = F.struct(*[F.col(c) for c in columns if c not in keys])
    best = df.groupBy(*keys).agg(F.max_by(row, rank).alias("__row"))
    return best.select(*[F.col(c) if c in keys else F.col("__row")[c].alias(c) for c in columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, nulls equal to nulls."""
    return df.distinct()


def range_start(key: Column, width: int) -> Column:
    """The first key of the range of ``width`` keys that ``key`` lies in; -1 without a key."""
    return F.coalesce(key - F.pmod(key, F.lit(width)), F.lit(-1)).cast("long")


@contextmanager
def _tasks_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Shuffles planned in this block have a partition for each ``ROWS_PER_TASK`` of ``rows``, or more if
    the session asks for more, so what one task reads does not grow with the table."""
    given = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, str(max(int(given), -(-rows // ROWS_PER_TASK))))
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, given)


def merge_latest(
    batch: DataFrame,
    target: str,
    keys: Sequence[str],
    order: Sequence[Column],
    range_key: str,
    width: int = KEYS_PER_RANGE,
) -> None:
    """Merge a batch of row versions into a current-state table keyed by ``keys``.

    Only the ranges of ``range_key`` that the batch touches are read and rewritten; within them the
    newest version per key wins, so an older version arriving late never replaces a newer one and
    merging the same batch twice gives the same table. The table keeps the columns of the batch. Stored
    and new versions meet in one shuffle. The merged ranges are written beside
    the table before they replace the stored ones; the next merge completes one that stopped.
    """
    spark = batch.sparkSession
    finish_rewrite(spark, target, [RANGE])
    incoming = batch.withColumn(RANGE, range_start(F.col(range_key), width))
    arrived = {r[RANGE]: r["n"] for r in incoming.groupBy(RANGE).agg(F.count("*").alias("n")).collect()}
    touched, rows = list(arrived), sum(arrived.values())
    if not touched:
        return
    candidates = incoming
    replace_touched_only = True
    if path_exists(spark, target):
        stored = spark.read.parquet(target)
        if RANGE in stored.columns:
            stored = stored.where(F.col(RANGE).isin(touched)).select(incoming.columns)
        else:
            # A table stored in another layout is adopted whole and rewritten by ranges once.
            stored = stored.select(*[c for c in incoming.columns if c != RANGE], range_start(F.col(range_key), width).alias(RANGE))
            replace_touched_only = False
        candidates = stored.unionByName(incoming)
        rows += stored.count()
    merged = latest_versions(candidates, keys, order)
    with _tasks_for(spark, rows):
        if candidates is incoming:
            merged.write.mode("overwrite").partitionBy(RANGE).parquet(target)
        elif replace_touched_only:
            rewrite_partitions(merged, target, [RANGE])
        else:
            kept(merged).write.mode("overwrite").partitionBy(RANGE).parquet(target)


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """A current-state table without its storage column."""
    return spark.read.parquet(target).drop(RANGE)


def read_ranges(spark: SparkSession, path: str, starts: list[int]) -> DataFrame | None:
    """The rows of the given ranges of a current-state table (partition pruning, no full
    scan), or None before its first merge."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col(RANGE).isin(starts)).drop(RANGE)
