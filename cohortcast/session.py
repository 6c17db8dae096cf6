"""Session settings the jobs rely on, and where they keep their own tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings recommended for the activation jobs. Adaptive execution re-plans
# joins from runtime sizes (a broadcast only below its size threshold),
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their published tables, models and progress records below it,
    so that every executor sees them and they survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # Unset: fall back to the catalog's warehouse, which a cluster keeps on
        # shared storage just like its checkpoints.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/cohortcast-checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def table_root(spark: SparkSession) -> str:
    """Folder below the checkpoint root where jobs keep the tables they publish."""
    return f"{checkpoint_root(spark)}/cohortcast-tables"


def dataset_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, so tables built from different inputs never mix."""
    import hashlib

    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def dataset_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of a table a job publishes for the inputs in ``data_dir``."""
    return f"{table_root(spark)}/{name}/{dataset_tag(data_dir)}"
