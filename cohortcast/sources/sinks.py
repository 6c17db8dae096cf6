"""Published tables: one current copy each, replaced in a single step.

Tables that jobs publish hold a row for each day, grid point or model setting,
so one file holds all of a table. A new copy is written beside the current one
and then takes its name: readers of the table's folder find the old copy or the
new one, never both and never a part. A stopped or failed run leaves the old.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CURRENT = "current.parquet"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _take_name(spark: SparkSession, source, target) -> None:
    """Rename a file to ``target``, replacing the one that has this name."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    # A local file system replaces on a plain rename; others refuse it and need to be told.
    if not target.getFileSystem(conf).rename(source, target):
        rename = jvm.org.apache.hadoop.fs.Options.Rename
        options = spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(source, target, options)


def publish(df: DataFrame, table: str) -> str:
    """Make ``df`` the one current copy of ``table``, a folder; returns the folder."""
    spark = df.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fresh = f"{table.rstrip('/')}/_next-{uuid.uuid4().hex}"  # hidden from readers of the folder
    df.repartition(1).write.parquet(fresh)
    fs, folder = hadoop_fs(spark, fresh)
    written = next(s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-"))
    _take_name(spark, written, path(table, CURRENT))
    fs.delete(folder, True)
    return table


def read_published(spark: SparkSession, table: str) -> DataFrame | None:
    """The current copy of a published table, or ``None`` before the first."""
    fs, current = hadoop_fs(spark, f"{table.rstrip('/')}/{CURRENT}")
    return spark.read.parquet(table) if fs.exists(current) else None


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Write ``df`` into a partitioned table, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
