"""Streaming jobs over a landing folder where raw extract files keep arriving.

Every job records its progress in a checkpoint folder, so a stopped job resumes with the
first file it had not committed:

* Bronze ingestion adds each micro-batch to the table as a load of its own, which a replayed
  batch replaces, so streams and batch loads fill the same tables.
* Quarantine and alerts use the Parquet file sink, whose own commit log makes each micro-batch
  land exactly once; readers that open the table with Spark see only committed files.
* Current-state tables are merged per micro-batch with ``foreachBatch``. The table is
  stored by ranges of keys; a batch rewrites only the ranges it touches, keeping the
  newest version per key, so replaying a batch after a restart changes nothing.
* The streaming mart keeps running sums per territory and month in the state store and
  rewrites the (small) mart from them, so months already published are corrected when late
  lines arrive, and a batch repeated after a stop gives the whole mart again.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almacen.functions.dates import CALENDAR_END, CALENDAR_START, dim_date
from almacen.operators.joins import join_calendar
from almacen.operators.versions import (
    KEYS_PER_RANGE,
    RANGE,
    merge_latest,
    range_start,
    read_current,
    read_ranges,
)
from almacen.plans import bronze, history, quality, silver
from almacen.plans.gold import REVENUE
from almacen.sources.schemas import RAW_SCHEMAS
from almacen.sources.writers import not_yet_loaded, table_path, write_load

# The raw file of each streamed row.
SOURCE_FILE = "_metadata.file_path AS source_file"


def raw_stream(
    spark: SparkSession, landing_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of one raw extract arriving in ``landing_dir``, read with the
    declared schema; ``files_per_batch`` caps the files per micro-batch."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def append_stream(
    df: DataFrame,
    target: str,
    checkpoint: str,
    name: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    writer = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(name)
    )
    return _trigger(writer, available_now, interval).start(target)


# -- ingestion ----------------------------------------------------------------------------


def _ingest(rows: DataFrame, root: str, name: str, available_now: bool) -> StreamingQuery:
    """Add each micro-batch to a bronze table as a load of its own, beside those of batch jobs. A
    batch replayed after a stop replaces its load. Files that a full refresh has read since they
    arrived belong to its load and are passed over."""

    def add(batch: DataFrame, number: int) -> None:
        write_load(not_yet_loaded(batch, root, name, "source_file"), root, "bronze", name, f"stream-{number}")

    writer = rows.writeStream.foreachBatch(add).option("checkpointLocation", table_path(root, "_streams", name)).queryName(name)
    return _trigger(writer, available_now, "1 minute").start()


def ingest_bronze_order_lines(
    spark: SparkSession, landing_dir: str, root: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Clean arriving order-line files into the bronze order-line table."""
    raw = raw_stream(spark, landing_dir, "order_lines", files_per_batch).selectExpr("*", SOURCE_FILE)
    lines = bronze.bronze_order_line(raw, keep=["source_file"])
    return _ingest(lines, root, "bronze_order_line", available_now)


def ingest_bronze_order_headers(
    spark: SparkSession, landing_dir: str, root: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Clean arriving order-header files into the bronze order-header table."""
    raw = raw_stream(spark, landing_dir, "order_headers", files_per_batch).selectExpr("*", SOURCE_FILE)
    headers = bronze.bronze_order_header(raw, keep=["source_file"])
    return _ingest(headers, root, "bronze_order_header", available_now)


def quarantine_order_lines(
    spark: SparkSession, landing_dir: str, root: str, files_per_batch: int | None = None, available_now: bool = True
) -> list[StreamingQuery]:
    """Route arriving order lines without a computable total to the quarantine table, while
    every line still reaches the bronze table. Two queries with their own checkpoints read
    the same files."""
    raw = raw_stream(spark, landing_dir, "order_lines", files_per_batch)
    quarantined = append_stream(
        quality.order_line_quarantine(raw),
        table_path(root, "checks", "order_line_quarantine"),
        table_path(root, "_streams", "order_line_quarantine"),
        "order_line_quarantine",
        available_now,
    )
    return [quarantined, ingest_bronze_order_lines(spark, landing_dir, root, files_per_batch, available_now)]


def late_line_alerts(
    spark: SparkSession,
    landing_dir: str,
    headers: DataFrame,
    root: str,
    days: int = 30,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Alert once for each arriving order line modified more than ``days`` days after its
    order date; ``headers`` is the whole raw header table (a static side of the join)."""
    raw = raw_stream(spark, landing_dir, "order_lines", files_per_batch)
    alerts = quality.late_order_lines(raw, headers, days)
    return append_stream(
        alerts,
        table_path(root, "checks", "late_order_line_alerts"),
        table_path(root, "_streams", "late_order_line_alerts"),
        "late_order_line_alerts",
        available_now,
    )


# -- current state ------------------------------------------------------------------------


def upsert_stream(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    name: str,
    merge: Callable[[DataFrame, int], None],
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).queryName(name)
    return _trigger(writer, available_now, interval).start()


def upsert_order_lines(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    width: int = KEYS_PER_RANGE,
) -> StreamingQuery:
    """Keep the current-lines table (one row per line id, newest ``modified_date``) up to
    date from arriving order-line files."""
    target = table_path(root, "current", "order_lines")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, target, ["sales_order_detail_id"], history.line_version_order(), "sales_order_detail_id", width)

    stream = raw_stream(spark, landing_dir, "order_lines", files_per_batch)
    return upsert_stream(stream, target, table_path(root, "_streams", "current_order_lines"), "current_order_lines", merge, available_now)


def upsert_order_headers(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    width: int = KEYS_PER_RANGE,
) -> StreamingQuery:
    """Keep the current-headers table (one row per order, newest version) up to date from
    arriving order-header files."""
    target = table_path(root, "current", "order_headers")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, target, ["sales_order_id"], history.header_version_order(), "sales_order_id", width)

    stream = raw_stream(spark, landing_dir, "order_headers", files_per_batch)
    return upsert_stream(stream, target, table_path(root, "_streams", "current_order_headers"), "current_order_headers", merge, available_now)


# -- fact ---------------------------------------------------------------------------------


def upsert_fact_sales(
    spark: SparkSession,
    lines_landing: str,
    headers_landing: str,
    root: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    width: int = KEYS_PER_RANGE,
) -> list[StreamingQuery]:
    """Maintain the fact from streams of line and header versions.

    Each micro-batch merges its versions into the current lines or headers (both stored by
    ranges of order ids), then rebuilds the fact ranges of the orders it touched, so a line that
    arrived before its header is completed when the header arrives. Line ids are assumed to
    stay with their order across versions.
    """
    lines_path = table_path(root, "current", "fact_lines")
    headers_path = table_path(root, "current", "fact_headers")
    # Both streams rebuild fact ranges from both current tables; one batch at a time keeps
    # each rebuild from reading the other stream's half-merged state.
    one_at_a_time = threading.Lock()

    def merge_lines(batch: DataFrame, batch_id: int) -> None:
        with one_at_a_time:
            merge_latest(batch.select(*history.FACT_LINE_COLUMNS), lines_path, ["sales_order_detail_id"], history.line_version_order(), "sales_order_id", width)
            refresh_fact_from(batch)

    def merge_headers(batch: DataFrame, batch_id: int) -> None:
        with one_at_a_time:
            merge_latest(batch.select(*history.FACT_HEADER_COLUMNS), headers_path, ["sales_order_id"], history.header_version_order(), "sales_order_id", width)
            refresh_fact_from(batch)

    def refresh_fact_from(batch: DataFrame) -> None:
        _refresh_fact(spark, lines_path, headers_path, root, batch.select(F.col("sales_order_id").alias("order_id")), width)

    lines = raw_stream(spark, lines_landing, "order_lines", files_per_batch)
    headers = raw_stream(spark, headers_landing, "order_headers", files_per_batch)
    return [
        upsert_stream(lines, lines_path, table_path(root, "_streams", "fact_lines"), "fact_lines", merge_lines, available_now),
        upsert_stream(headers, headers_path, table_path(root, "_streams", "fact_headers"), "fact_headers", merge_headers, available_now),
    ]


def _refresh_fact(
    spark: SparkSession, lines_path: str, headers_path: str, root: str, order_ids: DataFrame, width: int
) -> None:
    target = table_path(root, "silver", "fact_sales_current")
    touched = [r[RANGE] for r in order_ids.select(range_start(F.col("order_id"), width).alias(RANGE)).distinct().collect()]
    if not touched:
        return
    # Both current tables are stored by order id, so the touched orders' rows are read by
    # partition pruning alone.
    lines = read_ranges(spark, lines_path, touched)
    if lines is None:
        return
    headers = read_ranges(spark, headers_path, touched)
    if headers is None:
        headers = spark.createDataFrame([], RAW_SCHEMAS["order_headers"])
    fact = silver.fact_sales(
        bronze.bronze_order_line(lines),
        bronze.bronze_order_header(headers),
    ).withColumn(RANGE, range_start(F.col("order_id"), width))
    (
        fact.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RANGE)
        .parquet(target)
    )


# -- mart ---------------------------------------------------------------------------------


def territory_month_mart_stream(
    spark: SparkSession,
    landing_dir: str,
    headers: DataFrame,
    root: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
) -> StreamingQuery:
    """Keep the monthly territory revenue mart current as order lines arrive.

    Lines join the whole header table (static side) and the calendar; running sums per
    territory and month live in the state store, and each micro-batch writes the whole mart from
    them, so late lines correct months already published and nothing depends on the stored mart.
    """
    target = table_path(root, "gold", "sales_by_territory_month_stream")
    lines = bronze.bronze_order_line(raw_stream(spark, landing_dir, "order_lines", files_per_batch))
    fact = silver.fact_sales(lines, bronze.bronze_order_header(headers))
    counted = join_calendar(fact, dim_date(spark, start, end), "order_date_key")
    sums = counted.groupBy("territory_id", "year", "month_name", "month").agg(F.sum("line_total").alias("revenue"))

    def publish(sums: DataFrame, batch_id: int) -> None:
        columns = ["territory_id", "year", "month_name", "month", F.col("revenue").cast(REVENUE).alias("revenue")]
        sums.select(*columns).write.mode("overwrite").parquet(target)

    writer = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", table_path(root, "_streams", "sales_by_territory_month"))
        .queryName("sales_by_territory_month_stream")
    )
    return _trigger(writer, available_now, "1 minute").start()
