"""Streaming jobs that write to Parquet tables, and the current-conditions upsert."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isobar.operators.messages import keyed_observations
from isobar.sources.topic import TopicSource, topic_stream
from isobar.streaming.observations import (best_conditions, dedup_stream, enrich_with_locations,
                                           event_stream, finish_windows, hourly_window_stats,
                                           session_windows, sliding_window_stats)
from isobar.streaming.runner import run_queries
from isobar.streaming.tables import read_latest, write_version


def start_table_sink(stream: DataFrame, path: str, checkpoint_path: str, available_now: bool = True,
                     interval: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table (exactly once through the checkpoint)."""
    writer = (stream.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_to_table(stream: DataFrame, root: str, available_now: bool = True) -> str:
    """Run a bounded stream into ``<root>/table`` and return that path."""
    path, ckpt = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    run_queries([start_table_sink(stream, path, ckpt, available_now)])
    return path


def start_batch_folder_sink(stream: DataFrame, path: str, checkpoint_path: str,
                            finish: Callable[[DataFrame], DataFrame] | None = None,
                            available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Write each micro-batch's output, after ``finish``, to ``<path>/batch=<id>``.

    A batch replayed after a restart overwrites its own folder, so the table holds
    every emitted row exactly once. ``finish`` runs on the already planned batch,
    so its filters cannot be moved into the stateful streaming plan.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id:020d}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "10 seconds")
    return writer.start()


def read_batch_folders(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows written by ``start_batch_folder_sink`` (the batch column dropped)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def run_windows(spark: SparkSession, messages: DataFrame, root: str, kind: str = "hourly") -> DataFrame:
    """Run windowed statistics over a bounded stream of messages and read back every emitted window."""
    stream = window_stats(messages, kind)
    path, ckpt = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    run_queries([start_batch_folder_sink(stream, path, ckpt, finish=finish_windows)])
    return read_batch_folders(spark, path, stream.schema)


def window_stats(messages: DataFrame, kind: str = "hourly") -> DataFrame:
    events = event_stream(messages)
    if kind == "hourly":
        return hourly_window_stats(events)
    if kind == "sliding":
        return sliding_window_stats(events)
    if kind == "session":
        return session_windows(events)
    raise ValueError(kind)


def dedup_observations_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Each observation once. A null event time would drop its dedup state at the next batch, so none is left null."""
    return dedup_stream(event_stream(topic_stream(spark, source), or_created=True))


def enriched_stream(spark: SparkSession, source: TopicSource, locations: DataFrame) -> DataFrame:
    return enrich_with_locations(topic_stream(spark, source), locations)


CONDITIONS_COLUMNS = ("location_id", "obs_time", "temperature", "weathercode", "is_day", "timestamp")


def merge_conditions_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Merge one micro-batch into the current-conditions table (one row per place).

    A stored row is replaced only by a better-ranked one, so late arrivals never
    overwrite newer conditions. The merged table is written as version
    ``batch_id`` from the newest earlier version: a replayed batch rewrites the
    same version with the same content.
    """
    spark = batch.sparkSession
    rows = keyed_observations(batch).where(F.col("location_id").isNotNull() & F.col("obs_time").isNotNull())
    candidates = best_conditions(rows)
    previous = read_latest(spark, table_path, before=batch_id)
    if previous is not None:
        candidates = previous.unionByName(candidates)
    write_version(best_conditions(candidates), table_path, batch_id)


def start_current_conditions(spark: SparkSession, source: TopicSource, table_path: str,
                             checkpoint_path: str, available_now: bool = True,
                             interval: str = "10 seconds") -> StreamingQuery:
    """Keep a current-conditions table up to date from the topic, merging every micro-batch."""
    writer = (topic_stream(spark, source).writeStream
              .foreachBatch(lambda df, bid: merge_conditions_batch(df, bid, table_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_current_conditions(spark: SparkSession, table_path: str) -> DataFrame:
    table = read_latest(spark, table_path)
    if table is None:
        raise FileNotFoundError(f"no version of {table_path} has been written")
    return table.select(*CONDITIONS_COLUMNS)
