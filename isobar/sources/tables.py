"""Stored Parquet tables of the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("locations", "responses", "messages", "stream_commits", "archive_files", "archive_lines")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; projections and filters push into the scan."""
    return spark.read.parquet(table_path(base_dir, name))
