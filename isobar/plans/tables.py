"""Observation tables that downstream jobs query: partitioned by day, and merged by key."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators.messages import keyed_observations
from isobar.streaming.tables import read_latest, version_path, write_version

BY_DAY_COLUMNS = ("partition", "offset", "location_id", "obs_time", "day", "timestamp", "temperature",
                  "weathercode", "is_day", "raw_time")
from isobar.operators.messages import KEYED_OBSERVATIONS_CTE
from isobar.operators.responses import ACCEPTED_OBSERVATIONS_CTE


def observations_by_day(messages: DataFrame) -> DataFrame:
    """Every message parsed and keyed, with the local observation date (null when unknown)."""
    keyed = keyed_observations(messages)
    return keyed.withColumn("day", F.to_date("obs_time")).select(*BY_DAY_COLUMNS)


def write_observations_by_day(rows: DataFrame, path: str) -> None:
    """Add a load to the table, partitioned by load and day.

    A load is named after the offset range that it covers in each topic partition, so running it
    again replaces its own rows and leaves those of other loads alone. Large days are split over
    several tasks.
    """
    ranges = rows.groupBy("partition").agg(F.min("offset"), F.max("offset")).orderBy("partition").collect()
    load = hashlib.sha1(repr([tuple(r) for r in ranges]).encode()).hexdigest()[:16]
    (rows.withColumn("load", F.lit(load)).hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load", "day").parquet(path))


def read_observations_by_day(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*BY_DAY_COLUMNS)


MERGED_COLUMNS = ("location_id", "raw_time", "timestamp", "temperature", "weathercode", "is_day", "polls")


def _ledger_before(spark: SparkSession, ledger_path: str, version: int) -> DataFrame | None:
    """Response ids merged by versions before ``version`` (one append-only folder per version)."""
    from isobar.sinks.storage import path_exists
    if not path_exists(spark, ledger_path):
        return None
    ledger = spark.read.parquet(ledger_path)
    if "v" not in ledger.columns:
        return None
    return ledger.where(F.col("v") < version).select("response_id")


def merge_ingested_observations(spark: SparkSession, accepted: DataFrame, table_path: str,
                                version: int) -> DataFrame:
    """Merge accepted observations into a table keyed by (location_id, raw_time).

    The first ingest wins (smallest timestamp, then response_id); later polls only
    raise ``polls``. Attempts already merged are skipped through an append-only
    ledger of response ids (one folder per version), so merging the same attempts
    again, in any order or split, leaves the table unchanged. Version ``version`` is
    written from the newest earlier version, which makes a replayed merge idempotent.
    """
    ledger_path = os.path.join(table_path, "ledger")
    data_path = os.path.join(table_path, "data")
    rows = (accepted.where(F.col("raw_time").isNotNull())
            .select("response_id", "location_id", "raw_time", "timestamp", "temperature",
                    "weathercode", "is_day").dropDuplicates(["response_id"]))
    earlier = _ledger_before(spark, ledger_path, version)
    if earlier is not None:
        rows = rows.join(earlier, "response_id", "left_anti")
    order = F.struct("timestamp", "response_id")
    values = F.struct("timestamp", "temperature", "weathercode", "is_day", "response_id")
    new = (rows.groupBy("location_id", "raw_time")
           .agg(F.min_by(values, order).alias("v"), F.count(F.lit(1)).alias("polls"))
           .select("location_id", "raw_time", "v.*", "polls"))
    previous = read_latest(spark, data_path, before=version)
    if previous is not None:
        new = previous.unionByName(new)
    merged = (new.groupBy("location_id", "raw_time")
              .agg(F.min_by(values, order).alias("v"), F.sum("polls").cast("bigint").alias("polls"))
              .select("location_id", "raw_time", "v.*", "polls"))
    write_version(merged, data_path, version)
    rows.select("response_id").write.mode("overwrite").parquet(os.path.join(ledger_path, f"v={version}"))
    return spark.read.parquet(version_path(data_path, version)).select(*MERGED_COLUMNS)


# ---------------------------------------------------------------------------
# Result SQL (DuckDB) for the table contents.

OBSERVATIONS_TABLE_BY_DAY_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + r"""
SELECT partition, "offset", location_id, obs_time, CAST(obs_time AS DATE) AS day, "timestamp", temperature,
  weathercode, is_day, raw_time
FROM keyed"""

UPSERT_INGESTED_OBSERVATIONS_SQL = "WITH " + ACCEPTED_OBSERVATIONS_CTE + r""", ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY location_id, raw_time ORDER BY "timestamp", response_id) AS rk,
    COUNT(*) OVER (PARTITION BY location_id, raw_time) AS polls
  FROM accepted WHERE raw_time IS NOT NULL
)
SELECT location_id, raw_time, "timestamp", temperature, weathercode, is_day, polls FROM ranked WHERE rk = 1"""
