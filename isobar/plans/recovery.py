"""Repairs of the archive and the topic that can be run again: what an earlier run put back is not put back twice."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators.recovery import lost_observations, lost_records, missing_batches
from isobar.plans.ingest import Publisher
from isobar.schemas import RECORD_FIELDS
from isobar.session import scratch_path
from isobar.sinks.archive import CSV_WRITE_OPTIONS
from isobar.sinks.storage import path_exists
from isobar.sources.archive import read_archive


def _kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once, so that what is repaired is also what is returned."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _repairs(spark: SparkSession, root: str) -> DataFrame | None:
    """The repairs made so far: batch_id and the folder with its records."""
    ledger = os.path.join(root, "ledger")
    return spark.read.schema("batch_id long, run string").parquet(ledger) if path_exists(spark, ledger) else None


def restore_missing_batches(messages: DataFrame, stream_commits: DataFrame, archive_files: DataFrame, root: str) -> DataFrame:
    """Append the records of batches without archive files to the archive's repairs under ``root``; returns them.

    Each run writes headerless CSV, as the archive has it, into a folder of its own and then names the batches in a
    ledger. Batches in the ledger count as archived, so a second run restores nothing. A run that fails
    earlier leaves a folder that no ledger row names; readers ignore it and the next run starts over.
    """
    spark = messages.sparkSession
    done = _repairs(spark, root)
    files = archive_files.select("batch_id")
    if done is not None:
        files = files.union(done.select("batch_id"))
    batches = _kept(missing_batches(stream_commits, files), "missing-batches")
    lost = _kept(lost_records(messages, stream_commits, files), "lost-records")
    if not batches.isEmpty():
        run = uuid.uuid4().hex
        lost.select(*RECORD_FIELDS).write.options(**CSV_WRITE_OPTIONS).csv(os.path.join(root, "records", run))
        batches.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(os.path.join(root, "ledger"))
    return lost


def restored_records(spark: SparkSession, root: str) -> DataFrame | None:
    """All records that completed repairs have put back; None before the first."""
    done = _repairs(spark, root)
    if done is None:
        return None
    runs = [r.run for r in done.select("run").distinct().collect()]
    return read_archive(spark, [os.path.join(root, "records", run) for run in runs])


def republish_lost_observations(responses: DataFrame, messages: DataFrame, publish: Publisher) -> DataFrame:
    """Publish one keyed message for every accepted observation that ``messages``, the topic, lacks; returns them.

    A publish that is not acknowledged fails the run. The next run reads the topic again and sends only what is
    still missing, so nothing is sent twice.
    """
    lost = _kept(lost_observations(responses, messages), "lost-observations")
    publish(lost.select(F.col("location_id").cast("string").cast("binary").alias("key"), "value"))
    return lost
