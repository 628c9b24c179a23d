"""Versioned tables that streaming micro-batches merge into.

Without a transactional table format, a merge writes a complete new version
of the table into ``<table>/v=<batch_id>`` and readers take the newest version.
A batch replayed after a restart rewrites the same version from the same
previous version, so replays leave the table unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"v=(\d+)$")


def _versions(spark: SparkSession, table_path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        m = _VERSION.search(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(table_path: str, version: int) -> str:
    return f"{table_path.rstrip('/')}/v={version:020d}"


def latest_version(spark: SparkSession, table_path: str, before: int | None = None) -> int | None:
    vs = [v for v in _versions(spark, table_path) if before is None or v < before]
    return vs[-1] if vs else None


def read_latest(spark: SparkSession, table_path: str, schema=None, before: int | None = None) -> DataFrame | None:
    v = latest_version(spark, table_path, before)
    if v is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(table_path, v))


def write_version(df: DataFrame, table_path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(table_path, version))
