"""Where warehouse tables live and how they are replaced.

Tables are unpartitioned Parquet folders ``<root>/<layer>/<table>`` unless a job asks for
partition columns. A rewrite replaces the whole folder through Spark's file committer, so
readers never see a mix of old and new files, and reruns are idempotent.

The root is a session setting so that every executor of a cluster sees the same shared
folder: ``spark.almacen.warehouse`` when set, otherwise a folder under the cluster's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "spark.almacen.warehouse"


def checkpoint_base(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def warehouse_root(spark: SparkSession, raw_dir: str | None = None) -> str:
    """Root folder of the warehouse tables built from ``raw_dir``.

    ``spark.almacen.warehouse`` is used as given. Without it, each raw landing folder gets its
    own warehouse under ``<spark.checkpoint.dir>/almacen/`` so that builds from different
    extracts never overwrite each other.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_base(spark)
    if not base:
        raise RuntimeError(
            f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder every executor can reach"
        )
    tag = hashlib.sha1((raw_dir or "default").rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/almacen/{tag}"


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_table(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    partition_by: Sequence[str] = (),
    replace_partitions: bool = False,
) -> str:
    """Replace a table with the rows of ``df`` and return its path.

    With ``replace_partitions``, only the partitions present in ``df`` are replaced (dynamic
    partition overwrite); the table's other partitions stay as they are.
    """
    path = table_path(root, layer, name)
    if partition_by and "load_id" not in partition_by:  # a load is one partition: nothing to gather
        # Adaptive rebalancing by the partition columns: each output partition is written by
        # a few right-sized tasks instead of a small file from every task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def write_load(df: DataFrame, root: str, layer: str, name: str, load_id: str) -> None:
    """Add the rows of one load to a table partitioned by load. The same load written again
    replaces its rows, so a repeated load never counts twice."""
    write_table(df.withColumn("load_id", F.lit(load_id)), root, layer, name, ("load_id",), replace_partitions=True)


def plain_path(file: Column) -> Column:
    """A file's path in one spelling: Spark writes local ones with one slash or three."""
    return F.regexp_replace(file, "^file:/+", "/")


def _files_path(root: str, name: str) -> str:
    return table_path(root, "loads", name)


def record_files(df: DataFrame, root: str, name: str) -> None:
    """Keep the names of the raw files that ``df``, a full load of bronze table ``name``, reads."""
    files = df.sparkSession.createDataFrame([(f,) for f in df.inputFiles()], "file string")
    files.select(plain_path(F.col("file")).alias("file")).write.mode("overwrite").parquet(_files_path(root, name))


def not_yet_loaded(rows: DataFrame, root: str, name: str, file: str) -> DataFrame:
    """``rows`` without those whose raw file (column ``file``) the last full load has read."""
    path = _files_path(root, name)
    if table_exists(rows.sparkSession, path):
        loaded = rows.sparkSession.read.parquet(path).select(F.col("file").alias("loaded_file"))
        rows = rows.join(loaded, plain_path(F.col(file)) == F.col("loaded_file"), "left_anti")
    return rows.drop(file)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed write left its success marker at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def ensure_checkpoint_dir(spark: SparkSession, root: str) -> None:
    """Give the session a checkpoint folder under the shared ``root`` when it names none, so
    ``DataFrame.checkpoint`` can cut lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root.rstrip('/')}/_checkpoints")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder, so that plans
    reading it several times neither repeat its work nor depend on the executors that did it."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, checkpoint_base(spark) or spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir"))
    return df.checkpoint()


def empty_partition(df: DataFrame, path: str, partition: dict[str, object]) -> None:
    """Leave no rows in one partition of the table at ``path``, which has the columns of ``df``. Replacing
    partitions by their new rows cannot do that. A partition that does not exist is not made."""
    escape = df.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    folder = "/".join([path, *(escape(column, str(value)) for column, value in partition.items())])
    if path_exists(df.sparkSession, folder):
        df.where(F.lit(False)).drop(*partition).write.mode("overwrite").parquet(folder)


def rewrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions that ``df`` has rows for in the table at ``path``, which ``df`` may read.

    The rows are first written beside the table. If a run stops while it replaces files,
    :func:`finish_rewrite` completes the table from there, so no row is lost.
    """
    df.write.mode("overwrite").parquet(f"{path}.pending")
    finish_rewrite(df.sparkSession, path, partition_by)


def finish_rewrite(spark: SparkSession, path: str, partition_by: Sequence[str]) -> None:
    """Complete a rewrite of the table at ``path`` that stopped; nothing happens if none did."""
    pending = f"{path}.pending"
    if not table_exists(spark, pending):
        return
    rows = spark.read.parquet(pending)
    if set(partition_by) <= set(rows.columns):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
        spark.range(0).toDF("nothing_pending").write.mode("overwrite").parquet(pending)
