"""The archive job: topic -> parsed observations -> checkpointed CSV archive + console preview."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isobar.operators.archive import committed_offsets
from isobar.operators.messages import parse_observations
from isobar.sinks.archive import start_csv_archive
from isobar.sinks.console import start_console_preview
from isobar.sinks.topic import publish_file_topic
from isobar.sources.topic import TopicSource, file_topic, starting_offsets_json, topic_stream
from isobar.streaming.runner import run_queries
from isobar.operators.messages import KEYED_OBSERVATIONS_CTE


def parsed_stream(spark: SparkSession, source: TopicSource, keep: tuple[str, ...] = ()) -> DataFrame:
    """The topic parsed into observation records (the Kafka envelope dropped, ``keep`` columns kept)."""
    return parse_observations(topic_stream(spark, source), keep)


def start_archive(spark: SparkSession, source: TopicSource, output_path: str, checkpoint_path: str,
                  interval: str = "10 seconds", preview_rows: int = 20, available_now: bool = False,
                  keep: tuple[str, ...] = (), preview_counts: str | None = None) -> list[StreamingQuery]:
    """Start the CSV archive query and, unless ``preview_rows`` is 0, an independent console preview.

    Both read the same parsed stream but are separate queries with their own
    offsets and pace; the archive's checkpoint makes it exactly-once.
    """
    records = parsed_stream(spark, source, keep)
    queries = [start_csv_archive(records, output_path, checkpoint_path, interval=interval,
                                 available_now=available_now)]
    if preview_rows:
        queries.append(start_console_preview(records, num_rows=preview_rows, available_now=available_now,
                                             counts_path=preview_counts))
    return queries


def archive_job(spark: SparkSession, source: TopicSource, output_path: str, checkpoint_path: str,
                interval: str = "10 seconds", preview_rows: int = 20, available_now: bool = False,
                timeout: float | None = None, keep: tuple[str, ...] = ()) -> None:
    """Run the archive until stopped, the timeout expires, or (available_now) the backlog is archived.

    Both queries are stopped on exit and the first failure of either is raised.
    """
    run_queries(start_archive(spark, source, output_path, checkpoint_path, interval, preview_rows,
                              available_now, keep), timeout=timeout)


#: Kafka's offset number for the earliest retained message.
EARLIEST = -2


def resume_source(source: TopicSource, stream_commits: DataFrame) -> tuple[TopicSource, DataFrame]:
    """Where a restarted archive resumes, from a checkpoint's commit log.

    Returns the source positioned at the committed offsets (Kafka ``startingOffsets``)
    and the per-partition resume table. A partition without a committed batch resumes
    at its earliest message; the planned-but-uncommitted batch is read again. Kafka wants
    every partition named, so the source must say how many the topic has.
    """
    resume = committed_offsets(stream_commits).select("topic", "partition",
                                                      F.col("committed_offset").alias("resume_offset"))
    if source.kind != "kafka":
        return source, resume
    if not source.partitions:
        raise ValueError("a Kafka source needs its number of partitions to resume at given offsets")
    offsets = dict.fromkeys(range(source.partitions), EARLIEST)
    offsets |= {r["partition"]: r["resume_offset"] for r in resume.where(F.col("topic") == source.topic).collect()}
    return replace(source, starting_offsets=starting_offsets_json(source.topic, offsets)), resume


def start_resumed_archive(spark: SparkSession, source: TopicSource, stream_commits: DataFrame,
                          output_path: str, checkpoint_path: str, available_now: bool = True,
                          keep: tuple[str, ...] = ("partition", "offset")) -> StreamingQuery:
    """Archive every message at or after its partition's committed offset.

    On Kafka the start position is the source's ``startingOffsets``. On a file topic,
    which has no seek, the stream is joined with the (small: one row per topic
    partition) resume table and earlier offsets are filtered out.
    """
    positioned, resume = resume_source(source, stream_commits)
    stream = topic_stream(spark, positioned)
    if source.kind != "kafka":
        stream = (stream.join(F.broadcast(resume), ["topic", "partition"], "left")
                  .where(F.col("offset") >= F.coalesce(F.col("resume_offset"), F.lit(0)))
                  .drop("resume_offset"))
    records = parse_observations(stream, keep)
    return start_csv_archive(records, output_path, checkpoint_path, available_now=available_now)


def archive_across_restart(messages: DataFrame, stream_commits: DataFrame, root: str) -> DataFrame:
    """Archive a topic in two runs of one checkpoint, stopped at the committed offsets.

    The log first holds the messages below each partition's committed offset, then the rest, as a topic
    does when the query is down for a while. The second run resumes from the checkpoint and appends to the
    same archive. Returns the resume table (topic, partition, resume_offset); the archive is under ``root``.
    """
    spark = messages.sparkSession
    out, ckpt = archive_paths(root)
    resume = committed_offsets(stream_commits).select("topic", "partition", F.col("committed_offset").alias("resume_offset"))
    placed = messages.join(F.broadcast(resume), ["topic", "partition"], "left")
    is_new = F.col("offset") >= F.coalesce("resume_offset", F.lit(0))
    log = os.path.join(root, "log")
    for part in (placed.where(~is_new), placed.where(is_new)):
        publish_file_topic(part, log)
        archive_job(spark, file_topic(log), out, ckpt, preview_rows=0, available_now=True, keep=("topic", "partition", "offset"))
    return resume


def archive_paths(root: str) -> tuple[str, str]:
    """Output and checkpoint folders of one archive, as separate siblings."""
    return os.path.join(root, "archive"), os.path.join(root, "checkpoint")


# ---------------------------------------------------------------------------
# Result SQL (DuckDB): what the archive holds once the stream is drained.
# The CSV writer trims leading and trailing white space of text values.

_ARCHIVED_RAW_TIME = r"regexp_replace(raw_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

ARCHIVE_OBSERVATIONS_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + f"""
SELECT "timestamp", temperature, weathercode, is_day, {_ARCHIVED_RAW_TIME} AS raw_time FROM keyed"""

ARCHIVE_RESTART_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + f""", resume AS (
  SELECT partition, arg_max(end_offset, batch_id) AS resume_offset
  FROM stream_commits WHERE committed_at IS NOT NULL GROUP BY partition
)
SELECT k.partition, k."offset", k."timestamp", k.temperature, k.weathercode, k.is_day,
  {_ARCHIVED_RAW_TIME.replace('raw_time', 'k.raw_time', 1)} AS raw_time
FROM keyed k LEFT JOIN resume r ON r.partition = k.partition
WHERE k."offset" >= COALESCE(r.resume_offset, 0)"""
