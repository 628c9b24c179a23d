"""Small file-system checks through Hadoop's FileSystem, so they work on any store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def has_entries(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one entry."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    return len(fs.listStatus(hpath)) > 0


def checkpoint_has_commits(spark: SparkSession, checkpoint: str) -> bool:
    """True when a streaming checkpoint has committed at least one batch."""
    return has_entries(spark, checkpoint.rstrip("/") + "/commits")
