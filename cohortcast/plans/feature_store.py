"""Daily features kept for all model jobs, as long as the input files are the same."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.features import all_start_dates
from cohortcast.session import table_root
from cohortcast.sources.sinks import hadoop_fs, publish, read_published
from cohortcast.sources.tables import INPUT_SCHEMAS, read_inputs, table_path
from cohortcast.spec import CohortSpec


def file_listing(spark: SparkSession, data_dir: str) -> str:
    """A digest of names, sizes and times of the input files; reads none of them."""
    found = []
    for name in INPUT_SCHEMAS:
        fs, path = hadoop_fs(spark, table_path(data_dir, name))
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()


def row_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A digest of the rows of all inputs, repeats included, whatever their order or files."""
    found = []
    for name in INPUT_SCHEMAS:
        rows = spark.read.parquet(table_path(data_dir, name))
        columns = sorted(rows.columns)
        sums = [F.sum(F.xxhash64(F.lit(salt), *columns).cast("decimal(38,0)")) for salt in (0, 1)]
        found.append((name, columns, *rows.agg(F.count(F.lit(1)), *sums).first()))
    return hashlib.sha1(repr(found).encode()).hexdigest()


def stored_daily_features(spark: SparkSession, data_dir: str, spec: CohortSpec) -> DataFrame:
    """The daily feature table of these files and study settings; built and stored if it is not yet."""
    key = hashlib.sha1(f"{file_listing(spark, data_dir)}-{spec!r}".encode()).hexdigest()
    table = f"{table_root(spark)}/feature-store/{key}"
    if read_published(spark, table) is None:
        publish(all_start_dates(read_inputs(spark, data_dir), spec).daily(), table)
    return read_published(spark, table)
