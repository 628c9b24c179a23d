"""The ingest side: fetch, classify, publish, retry, and merges into keyed tables."""

import json
import os
import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from isobar.operators.messages import parse_observations
from isobar.operators.locations import build_request_urls
from isobar.operators.responses import classify, classify_responses, ingest_observations
from isobar.plans.ingest import ingest_job, over_http, refetch_failed
from isobar.plans.queries import poll_locations_stream
from isobar.plans.tables import (merge_ingested_observations, observations_by_day, read_observations_by_day,
                                 write_observations_by_day)
from isobar.sinks.topic import publish_file_topic
from isobar.sources.http import http_fetch
from isobar.sources.tables import read_table

CW = {"time": "2026-03-01T10:00", "temperature": 5.5, "windspeed": 4.2, "is_day": 1, "weathercode": 3}


class FlakyService:
    """Made-up weather service for the test: fails the first call per URL, answers the second."""

    def __init__(self):
        self.seen = set()

    def __call__(self, url, timeout):
        if "fail" in url:
            raise ConnectionError("unreachable")
        return 200, json.dumps({"current_weather": CW})


def test_http_fetch_turns_errors_into_rows(spark):
    df = spark.createDataFrame([(1, "http://x/ok"), (2, "http://x/fail"), (3, None)], "location_id bigint, url string")
    got = {r.location_id: r for r in http_fetch(df, FlakyService()).collect()}
    assert got[1].status == 200 and got[1].fetched_at is not None
    assert got[2].status is None and "unreachable" in got[2].error
    assert got[3].status is None and got[3].error is None


def test_ingest_job_publishes_accepted_and_writes_rejects(spark, tmp_dir, sf0001):
    responses = read_table(spark, sf0001, "responses")
    topic, rejects = os.path.join(tmp_dir, "topic"), os.path.join(tmp_dir, "rejects")
    accepted = ingest_job(responses, lambda m: publish_file_topic(m, topic), rejects,
                          staged_path=os.path.join(tmp_dir, "staged"))
    published = parse_observations(spark.read.parquet(topic), keep=("key",))
    expected = ingest_observations(responses)
    assert published.count() == expected.count() == accepted.count()
    assert (published.select(F.col("key").cast("string").cast("bigint").alias("location_id"), "timestamp",
                             "temperature", "weathercode", "is_day", "raw_time")
            .exceptAll(expected.select("location_id", "timestamp", "temperature", "weathercode", "is_day",
                                       "raw_time")).count() == 0)
    distinct = responses.dropDuplicates(["response_id"]).count()
    assert spark.read.parquet(rejects).count() + expected.count() == distinct


class CountedService:
    """Made-up weather service for the test: answers every call and notes it in a file."""

    def __init__(self, path):
        self.path = path

    def __call__(self, url, timeout):
        with open(self.path, "a") as calls:
            calls.write(url + "\n")
        return 200, json.dumps({"current_weather": CW})


PLACES = ("location_id bigint, name string, latitude string, longitude string, timezone string, enabled boolean, "
          "created_at timestamp")


def test_refetch_failed_asks_once_for_slots_still_failing(spark, tmp_dir):
    now = time.time()
    slot = datetime(2026, 3, 1, tzinfo=timezone.utc)
    attempts = spark.createDataFrame(
        [(10, 1, slot, 1, now, "network_error"), (20, 2, slot, 1, now, "ok"),
         (30, 3, slot, 1, now, "http_error"), (31, 3, slot, 2, now, "ok")],
        "response_id bigint, location_id bigint, scheduled_at timestamp, attempt int, fetched_at double, outcome string")
    places = spark.createDataFrame([(i, "x", "1.0", "2.0", "UTC", True, slot) for i in (1, 2, 3)], PLACES)
    calls = os.path.join(tmp_dir, "calls")
    out = refetch_failed(attempts, places, over_http(CountedService(calls)), os.path.join(tmp_dir, "retries"), delay_s=2.0)
    assert time.time() - now >= 2.0
    for _ in range(2):
        assert sorted((r.location_id, r.attempt, r.outcome) for r in out.collect()) == [
            (1, 1, "network_error"), (1, 2, "ok"), (2, 1, "ok"), (3, 1, "http_error"), (3, 2, "ok")]
    assert len(open(calls).readlines()) == 1


def test_poll_stream_replays_the_logged_rounds(spark, sf0001):
    got = poll_locations_stream(spark, sf0001, rounds=2)
    log = read_table(spark, sf0001, "responses").where("attempt = 1")
    first = log.agg(F.date_trunc("hour", F.min("scheduled_at"))).first()[0]
    places = build_request_urls(read_table(spark, sf0001, "locations")).where("url is not null")
    expected = (log.where(F.col("scheduled_at").isin(first, first + timedelta(hours=1)))
                .join(places.select("location_id"), "location_id", "left_semi"))
    ids = sorted(r.response_id for r in got.select("response_id").collect())
    assert ids and ids == sorted(r.response_id for r in expected.select("response_id").collect())
    hours = (F.unix_seconds("scheduled_at") - int(first.timestamp())) / 3600
    assert got.where(F.col("round") != hours).count() == 0


def test_poll_stream_covers_the_whole_log(spark, sf0001):
    log = read_table(spark, sf0001, "responses").where("attempt = 1")
    places = build_request_urls(read_table(spark, sf0001, "locations")).where("url is not null")
    expected = log.join(places.select("location_id"), "location_id", "left_semi")
    ids = sorted(r.response_id for r in poll_locations_stream(spark, sf0001).select("response_id").collect())
    assert len(set(ids)) > 10 and ids == sorted(r.response_id for r in expected.select("response_id").collect())


def test_response_bodies_stay_out_of_the_shuffle(spark, sf0001):
    plan = classify_responses(read_table(spark, sf0001, "responses"))._jdf.queryExecution().executedPlan().toString()
    assert "body" not in plan[:plan.index("Exchange")]


def test_merge_ingested_is_idempotent_and_order_free(spark, tmp_dir, sf001):
    accepted = ingest_observations(read_table(spark, sf001, "responses")).drop("value").cache()
    once = merge_ingested_observations(spark, accepted, os.path.join(tmp_dir, "a"), 0).collect()
    part1 = accepted.where(F.col("response_id") % 2 == 0)
    part2 = accepted.where(F.col("response_id") % 2 == 1)
    path = os.path.join(tmp_dir, "b")
    merge_ingested_observations(spark, part2, path, 0)
    after_two = sorted(merge_ingested_observations(spark, part1, path, 1).collect())
    merge_ingested_observations(spark, part1, path, 2)
    split = merge_ingested_observations(spark, accepted, path, 3).collect()
    assert sorted(once) == sorted(split)
    replayed = sorted(merge_ingested_observations(spark, part1, path, 1).collect())
    assert replayed == after_two == sorted(once)


def test_observations_by_day_rerun_replaces(spark, tmp_dir, sf0001):
    rows = observations_by_day(read_table(spark, sf0001, "messages"))
    path = os.path.join(tmp_dir, "by_day")
    write_observations_by_day(rows, path)
    write_observations_by_day(rows, path)
    assert read_observations_by_day(spark, path).count() == rows.count()
    assert read_observations_by_day(spark, path).where(F.col("day").isNull()).count() == \
        rows.where(F.col("day").isNull()).count()


def test_loads_that_share_days_keep_every_row(spark, tmp_dir, sf0001):
    rows = observations_by_day(read_table(spark, sf0001, "messages"))
    path = os.path.join(tmp_dir, "by_day")
    early, late = rows.where("offset < 200"), rows.where("offset >= 200")
    for load in (early, late, early):
        write_observations_by_day(load, path)
    assert read_observations_by_day(spark, path).count() == rows.count() > early.count()


def test_filter_has_current_and_ingest_clock(spark):
    from isobar.operators.responses import filter_has_current, stamp_ingest_time
    bodies = [(1, 200, json.dumps({"current_weather": CW}), 5.0), (2, 200, '{"current_weather": 0}', 6.0),
              (3, 200, "[1]", 7.0), (4, 200, '{"current_weather": [1]}', 8.0)]
    df = classify(spark.createDataFrame(bodies, "response_id bigint, status int, body string, fetched_at double"))
    assert sorted(r.response_id for r in filter_has_current(df).collect()) == [1, 4]
    assert [r.timestamp for r in stamp_ingest_time(df).orderBy("response_id").collect()] == [5.0, 6.0, 7.0, 8.0]


def test_fan_out_starts_independent_queries(spark, tmp_dir):
    from isobar.streaming.runner import fan_out, run_queries
    src = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 5).load()
    seen = {"a": 0, "b": 0}

    def sink(name):
        def start(stream):
            return (stream.writeStream.foreachBatch(lambda df, bid: seen.__setitem__(name, seen[name] + df.count()))
                    .option("checkpointLocation", os.path.join(tmp_dir, name)).trigger(availableNow=True).start())
        return start

    queries = fan_out(src, [sink("a"), sink("b")])
    run_queries(queries, timeout=60)
    assert len({q.id for q in queries}) == 2 and seen["a"] == seen["b"] > 0
