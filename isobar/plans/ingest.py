"""The ingest side: poll places, record responses once, classify, publish observations."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isobar.operators.locations import DEFAULT_BASE_URL, build_request_urls
from isobar.operators.responses import (ATTEMPT_COLUMNS, attempt_order, classified_attempts, classify,
                                        encode_messages, project_observation, record_json)
from isobar.schemas import OUTCOMES
from isobar.sinks.storage import path_exists
from isobar.sources.http import Transport, http_fetch

Publisher = Callable[[DataFrame], None]
#: Answers requests (location_id, scheduled_at, attempt, url, not_before) with response rows.
Fetcher = Callable[[DataFrame], DataFrame]

REJECT_COLUMNS = ("response_id", "location_id", "scheduled_at", "attempt", "outcome", "status", "body", "error")


def record_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write fetched responses once and read them back, so later branches never refetch."""
    responses.write.mode("overwrite").parquet(path)
    return responses.sparkSession.read.parquet(path)


def over_http(transport: Transport | None = None, timeout: float = 10.0, partitions: int | None = None) -> Fetcher:
    """Answer requests by calling the service, from ``partitions`` tasks at a time (default: one per core)."""
    def fetch(requests: DataFrame) -> DataFrame:
        tasks = partitions or requests.sparkSession.sparkContext.defaultParallelism
        fetched = http_fetch(requests.where(F.col("url").isNotNull()), transport, timeout, partitions=tasks, not_before_col="not_before")
        new_id = F.xxhash64("location_id", "scheduled_at", "attempt", "fetched_at")
        return fetched.withColumn("response_id", new_id).drop("url", "not_before")
    return fetch


def from_log(responses: DataFrame) -> Fetcher:
    """Answer requests with the logged responses of the same place and poll slot, without any call.

    A request whose place and slot are not in the log gives no row.
    """
    def fetch(requests: DataFrame) -> DataFrame:
        wanted = requests.select(F.col("location_id").alias("_place"), F.col("scheduled_at").alias("_slot"))
        same = F.col("location_id").eqNullSafe(F.col("_place")) & F.col("scheduled_at").eqNullSafe(F.col("_slot"))
        return responses.join(wanted, same, "left_semi")
    return fetch


def ingest_job(responses: DataFrame, publish: Publisher, rejects_path: str,
               staged_path: str | None = None, rejects_mode: str = "append") -> DataFrame:
    """Classify every distinct attempt, write rejects apart, publish one message per usable one.

    ``publish`` receives key/value messages (``sinks.topic.publish_kafka`` or
    ``publish_file_topic``); a publish that is not acknowledged fails the job.
    Returns the accepted observations with their encoded message value.
    """
    if staged_path:
        responses = record_responses(responses, staged_path)
    classified = classify(responses)
    rejected = classified.where(F.col("outcome") != "ok").select(*REJECT_COLUMNS).dropDuplicates(["response_id"])
    rejected.write.mode(rejects_mode).parquet(rejects_path)
    observations = project_observation(classified.where(F.col("outcome") == "ok")).dropDuplicates(["response_id"])
    publish(encode_messages(observations, key_col="location_id"))
    return observations.withColumn("value", record_json().cast("binary"))


def refetch_failed(attempts: DataFrame, locations: DataFrame, fetch: Fetcher, path: str,
                   retry_on: tuple[str, ...] = tuple(o for o in OUTCOMES if o != "ok"),
                   delay_s: float = 300.0, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Request again, once, each poll slot whose latest attempt has an outcome in ``retry_on``.

    ``attempts`` are classified attempts (``classified_attempts`` with ``ATTEMPT_COLUMNS``); a slot that a
    later attempt recovered is left alone. A retry is sent no earlier than ``delay_s`` seconds after the
    failed attempt was fetched. The responses are written to ``path`` first, so using the result repeatedly
    causes no further calls. Returns the given attempts and the new ones.
    """
    latest = attempts.groupBy("location_id", "scheduled_at").agg(
        F.max_by(F.struct("attempt", "fetched_at", "outcome"), attempt_order()).alias("last"))
    urls = build_request_urls(locations, base_url).select("location_id", "url")
    due = (latest.where(F.col("last.outcome").isin(*retry_on))
           .select("location_id", "scheduled_at", (F.col("last.attempt") + 1).alias("attempt"),
                   (F.coalesce("last.fetched_at", F.lit(0.0)) + F.lit(float(delay_s))).alias("not_before"))
           .join(urls, "location_id", "left"))
    fetched = record_responses(fetch(due), path)
    return attempts.unionByName(classified_attempts(fetched, *ATTEMPT_COLUMNS))


def replay_retries(responses: DataFrame, locations: DataFrame, attempts: DataFrame, path: str) -> DataFrame:
    """Run the retry step over a finished log: the later attempts of a failed slot answer its retry.

    ``attempts`` are the classified attempts of ``responses``. Returns every logged attempt.
    """
    slot = Window.partitionBy("location_id", "scheduled_at")
    marked = attempts.withColumn("_first", F.min_by(F.struct("response_id", "outcome"), attempt_order()).over(slot))
    is_retry = (F.col("_first.outcome") != "ok") & (F.col("response_id") != F.col("_first.response_id"))
    known = marked.where(~is_retry).drop("_first")
    answers = responses.join(marked.where(is_retry).select("response_id"), "response_id", "left_semi")
    return refetch_failed(known, locations, from_log(answers), path)


def poll_round(spark: SparkSession, locations: DataFrame, fetch: Fetcher, round_id: int, responses_path: str,
               base_url: str = DEFAULT_BASE_URL, slots: DataFrame | None = None) -> DataFrame:
    """Fetch every enabled, pollable place once per poll slot and record the responses under ``round=<id>``.

    ``slots`` lists the poll slots (column scheduled_at; default: the current hour). A round that is
    already recorded is read back, so a round repeated after a restart makes no second call.
    """
    path = os.path.join(responses_path, f"round={round_id}")
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    requests = (build_request_urls(locations, base_url).where(F.col("url").isNotNull())
                .select("location_id", "url", F.lit(1).alias("attempt"), F.lit(None).cast("double").alias("not_before")))
    if slots is None:
        requests = requests.withColumn("scheduled_at", F.date_trunc("hour", F.current_timestamp()))
    else:
        requests = requests.crossJoin(slots.select("scheduled_at"))
    return record_responses(fetch(requests), path)


def start_poll_stream(spark: SparkSession, locations: DataFrame, fetch: Fetcher, responses_path: str,
                      checkpoint_path: str, rejects_path: str, publish: Publisher, interval: str = "1 hour",
                      base_url: str = DEFAULT_BASE_URL, slots_of: Callable[[int], DataFrame] | None = None,
                      one_round: bool = False) -> StreamingQuery:
    """Poll every enabled place once per trigger and feed the responses into the ingest path.

    A ``rate-micro-batch`` source emits one tick per micro-batch; each batch polls one round (the batch id
    is the round id), records the responses and runs ``ingest_job`` on them. ``slots_of`` gives a round's
    poll slots (column scheduled_at). With ``one_round`` the stream stops after its next round. Messages of a round that is
    repeated after a restart are published again (at least once); its rejects are replaced.
    """
    ticks = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1)
             .option("advanceMillisPerBatch", 1000).load())

    def poll(tick: DataFrame, batch_id: int) -> None:
        responses = poll_round(spark, locations, fetch, batch_id, responses_path, base_url,
                               slots_of(batch_id) if slots_of else None)
        ingest_job(responses, publish, os.path.join(rejects_path, f"round={batch_id}"), rejects_mode="overwrite")

    writer = ticks.writeStream.foreachBatch(poll).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if one_round else writer.trigger(processingTime=interval)).start()
