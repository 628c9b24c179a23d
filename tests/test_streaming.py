"""Streaming behaviour: archive round trip, restart, throttling, failures, windows, upserts."""

import json
import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from isobar.sinks.archive import CheckpointMismatch
from isobar.sinks.topic import publish_file_topic
from isobar.sources.archive import read_archive
from isobar.sources.topic import file_topic, topic_stream
from isobar.streaming import archive as SA
from isobar.streaming import jobs as SJ
from isobar.streaming.runner import run_queries
from tests.helpers import multiset

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _message(i, loc, ts, temp, code=1, is_day=1, raw_time=None):
    raw = raw_time if raw_time is not None else f"2026-03-01T{(i // 4) % 24:02d}:{(i % 4) * 15:02d}"
    value = json.dumps({"timestamp": ts, "temperature": temp, "weathercode": code, "is_day": is_day, "raw_time": raw})
    return (str(loc).encode() if loc is not None else None, value.encode(), "weather_data", 0, i,
            T0 + timedelta(seconds=ts - 1772323200), 0)


def _write_topic(spark, path, rows, records_per_file=None):
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
    publish_file_topic(df, path, records_per_file=records_per_file)


def _rows(n=40):
    # made-up messages for the test, including odd values
    out = [_message(i, 1 + i % 3, 1772323200.0 + 600 * i, round(10 + (i % 7) * 0.5, 1)) for i in range(n)]
    out.append(_message(n, 1, 1772323200.0, None, raw_time=" padded "))
    out.append(_message(n + 1, None, 1772323200.5, float("nan"), raw_time='a,"b"'))
    out.append((b"2", b"not json", "weather_data", 0, n + 2, T0, 0))
    out.append((b"2", None, "weather_data", 0, n + 3, T0, 0))
    out.append(_message(n + 4, 2, 1772323201.0, 3.0, raw_time=""))
    return out


def test_archive_round_trip(spark, tmp_dir):
    topic_path = os.path.join(tmp_dir, "topic")
    _write_topic(spark, topic_path, _rows())
    out, ckpt = SA.archive_paths(tmp_dir)
    SA.archive_job(spark, file_topic(topic_path), out, ckpt, preview_rows=0, available_now=True)
    got = read_archive(spark, out).collect()
    assert len(got) == 45
    by_raw = Counter(r.raw_time for r in got)
    assert by_raw["padded"] == 1 and by_raw['a,"b"'] == 1 and by_raw[""] == 1 and by_raw[None] == 2
    assert sum(1 for r in got if r.temperature is not None and math.isnan(r.temperature)) == 1


def test_restart_archives_every_message_once(spark, tmp_dir):
    topic_path = os.path.join(tmp_dir, "topic")
    rows = _rows(60)
    _write_topic(spark, topic_path, [r for r in rows if r[4] % 2 == 0])
    out, ckpt = SA.archive_paths(tmp_dir)
    SA.archive_job(spark, file_topic(topic_path), out, ckpt, preview_rows=0, available_now=True)
    first = read_archive(spark, out).count()
    _write_topic(spark, topic_path, [r for r in rows if r[4] % 2 == 1])
    SA.archive_job(spark, file_topic(topic_path), out, ckpt, preview_rows=0, available_now=True)
    assert first == len([r for r in rows if r[4] % 2 == 0])
    assert read_archive(spark, out).count() == len(rows)


def test_fresh_checkpoint_over_archive_is_refused(spark, tmp_dir):
    topic_path = os.path.join(tmp_dir, "topic")
    _write_topic(spark, topic_path, _rows(5))
    out, ckpt = SA.archive_paths(tmp_dir)
    SA.archive_job(spark, file_topic(topic_path), out, ckpt, preview_rows=0, available_now=True)
    with pytest.raises(CheckpointMismatch):
        SA.archive_job(spark, file_topic(topic_path), out, os.path.join(tmp_dir, "other"), preview_rows=0,
                       available_now=True)


def test_throttled_replay_respects_cap(spark, tmp_dir):
    topic_path = os.path.join(tmp_dir, "topic")
    rows = _rows(95)
    _write_topic(spark, topic_path, rows, records_per_file=10)
    topic = file_topic(topic_path, max_offsets_per_trigger=30, records_per_file=10)
    out, ckpt = SA.archive_paths(tmp_dir)
    queries = SA.start_archive(spark, topic, out, ckpt, preview_rows=0, available_now=True)
    run_queries(queries)
    sizes = [p["numInputRows"] for p in queries[0].recentProgress if p["numInputRows"]]
    assert max(sizes) <= 30 and sum(sizes) == len(rows) and len(sizes) >= 4
    assert read_archive(spark, out).count() == len(rows)


def test_run_queries_raises_first_failure(spark, tmp_dir):
    topic_path = os.path.join(tmp_dir, "topic")
    _write_topic(spark, topic_path, _rows(3))

    def boom(df, batch_id):
        raise ValueError("sink down")

    q = (topic_stream(spark, file_topic(topic_path)).writeStream.foreachBatch(boom)
         .option("checkpointLocation", os.path.join(tmp_dir, "c")).trigger(availableNow=True).start())
    with pytest.raises(Exception, match="sink down"):
        run_queries([q])
    assert not q.isActive


def test_console_preview_prints_batches(spark, tmp_dir, capsys):
    from isobar.sinks.console import start_console_preview
    topic_path = os.path.join(tmp_dir, "topic")
    _write_topic(spark, topic_path, _rows(30))
    records = SA.parsed_stream(spark, file_topic(topic_path))
    counts = os.path.join(tmp_dir, "counts")
    run_queries([start_console_preview(records, num_rows=5, available_now=True, counts_path=counts)])
    printed = capsys.readouterr().out
    assert [(r.batch_id, r.rows, r.shown) for r in spark.read.parquet(counts).collect()] == [(0, 35, 5)]
    assert "Batch: 0" in printed and "only showing top 5 rows" in printed


def test_resume_from_commit_log(spark, tmp_dir):
    topic_path = os.path.join(tmp_dir, "topic")
    rows = _rows(20)
    _write_topic(spark, topic_path, rows)
    commits = spark.createDataFrame(
        [(0, "weather_data", 0, 0, 5, T0, T0), (1, "weather_data", 0, 5, 12, T0, T0), (2, "weather_data", 0, 12, 18, T0, None)],
        "batch_id bigint, topic string, partition int, start_offset bigint, end_offset bigint, "
        "planned_at timestamp, committed_at timestamp")
    out, ckpt = SA.archive_paths(tmp_dir)
    run_queries([SA.start_resumed_archive(spark, file_topic(topic_path), commits, out, ckpt)])
    from pyspark.sql.types import IntegerType, LongType, StructField, StructType
    keep = StructType([StructField("partition", IntegerType()), StructField("offset", LongType())])
    offsets = sorted(r.offset for r in read_archive(spark, out, keep).collect())
    assert offsets == [r[4] for r in rows if r[4] >= 12]


def test_restart_appends_to_the_same_archive(spark, tmp_dir):
    rows = _rows(20)
    _write_topic(spark, os.path.join(tmp_dir, "topic"), rows)
    commits = spark.createDataFrame(
        [(0, "weather_data", 0, 0, 12, T0, T0), (1, "weather_data", 0, 12, 18, T0, None)],
        "batch_id bigint, topic string, partition int, start_offset bigint, end_offset bigint, "
        "planned_at timestamp, committed_at timestamp")
    root = os.path.join(tmp_dir, "run")
    resume = SA.archive_across_restart(spark.read.parquet(os.path.join(tmp_dir, "topic")), commits, root)
    assert [tuple(r) for r in resume.collect()] == [("weather_data", 0, 12)]
    from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType
    keep = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()), StructField("offset", LongType())])
    offsets = sorted(r.offset for r in read_archive(spark, SA.archive_paths(root)[0], keep).collect())
    assert offsets == [r[4] for r in rows]


def test_kafka_resume_names_every_partition(spark):
    from isobar.sources.topic import kafka_topic
    commits = spark.createDataFrame(
        [(0, "weather_data", 0, 0, 12, T0, T0), (0, "weather_data", 1, 0, 7, T0, None)],
        "batch_id bigint, topic string, partition int, start_offset bigint, end_offset bigint, "
        "planned_at timestamp, committed_at timestamp")
    source, _ = SA.resume_source(kafka_topic(partitions=3), commits)
    assert json.loads(source.starting_offsets) == {"weather_data": {"0": 12, "1": -2, "2": -2}}
    with pytest.raises(ValueError, match="number of partitions"):
        SA.start_resumed_archive(spark, kafka_topic(), commits, "out", "checkpoint")


def _heartbeat(spark, path, ts):
    _write_topic(spark, path, [(None, json.dumps({"timestamp": ts}).encode(), "weather_data", 0, None, T0, 0)])


def test_hourly_windows_match_brute_force(spark, tmp_dir):
    topic_path = os.path.join(tmp_dir, "topic")
    rows = _rows(50)
    _write_topic(spark, topic_path, rows)
    _heartbeat(spark, topic_path, 1772323200.0 + 10 * 86400)
    got = SJ.run_windows(spark, topic_stream(spark, file_topic(topic_path)), os.path.join(tmp_dir, "w"), "hourly")
    expected = defaultdict(list)
    for key, value, *_ in rows:
        try:
            rec = json.loads(value)
        except (TypeError, ValueError):
            continue
        if key is None or not key.isdigit() or rec.get("timestamp") is None:
            continue
        start = int(rec["timestamp"] // 3600 * 3600)
        expected[(int(key), start)].append(rec["temperature"])
    out = {(r.location_id, int(r.window_start.timestamp())): (r.messages, r.temp_n) for r in got.collect()}
    assert out == {k: (len(v), sum(1 for t in v if t is not None and not math.isnan(t))) for k, v in expected.items()}


def test_session_windows_close_after_gap(spark, tmp_dir):
    topic_path = os.path.join(tmp_dir, "topic")
    base = 1772323200.0
    times = [0, 3000, 7000, 20000, 20100, 40000]
    rows = [_message(i, 7, base + t, 1.0) for i, t in enumerate(times)]
    _write_topic(spark, topic_path, rows)
    _heartbeat(spark, topic_path, base + 10 * 86400)
    got = SJ.run_windows(spark, topic_stream(spark, file_topic(topic_path)), os.path.join(tmp_dir, "s"), "session").collect()
    sessions = sorted((int(r.session_start.timestamp() - base), int(r.session_end.timestamp() - base), r.messages)
                      for r in got)
    assert sessions == [(0, 7000 + 7200, 3), (20000, 20100 + 7200, 2), (40000, 40000 + 7200, 1)]


def test_current_conditions_merge_is_replay_safe(spark, tmp_dir):
    table = os.path.join(tmp_dir, "cc")
    newer = [_message(0, 1, 1772323200.0, 5.0, raw_time="2026-03-01T10:00")]
    older = [_message(1, 1, 1772323300.0, 9.0, raw_time="2026-03-01T09:00")]
    schema = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
              "timestampType int")
    SJ.merge_conditions_batch(spark.createDataFrame(newer, schema), 0, table)
    SJ.merge_conditions_batch(spark.createDataFrame(older, schema), 1, table)
    first = SJ.read_current_conditions(spark, table).collect()
    SJ.merge_conditions_batch(spark.createDataFrame(older, schema), 1, table)
    again = SJ.read_current_conditions(spark, table).collect()
    assert first == again and len(first) == 1 and first[0].temperature == 5.0


def test_dedup_stream_forwards_each_key_once(spark, tmp_dir):
    topic_path = os.path.join(tmp_dir, "topic")
    rows = _rows(30) + [_message(100 + i, 1 + i % 3, 1772323200.0 + 600 * i, 0.0) for i in range(30)]
    _write_topic(spark, topic_path, rows)
    stream = SJ.dedup_observations_stream(spark, file_topic(topic_path))
    out = spark.read.parquet(SJ.run_to_table(stream, os.path.join(tmp_dir, "d")))
    keys = [(r.location_id, r.obs_time) for r in out.collect()]
    assert len(keys) == len(set(keys))
    assert multiset(out.select("location_id", "obs_time").collect()) == multiset(
        SJ.keyed_observations(spark.read.parquet(topic_path))
        .where(F.col("location_id").isNotNull() & F.col("obs_time").isNotNull())
        .select("location_id", "obs_time").distinct().collect())


def test_dedup_stream_keeps_keys_without_ingest_time(spark, tmp_dir):
    """Copies without an ingest time arrive in later batches, after the watermark has moved."""
    topic_path, root = os.path.join(tmp_dir, "topic"), os.path.join(tmp_dir, "d")
    for i in range(3):
        copy = _message(2 * i, 1, 1772323200.0 + i, 5.0, raw_time="2026-03-01T10:00")
        no_time = copy[:1] + (copy[1].replace(str(1772323200.0 + i).encode(), b"null"),) + copy[2:]
        _write_topic(spark, topic_path, [no_time, _message(2 * i + 1, 2, 1772323200.0 + 3600 * i, 5.0, raw_time=f"2026-03-01T1{i}:00")])
        SJ.run_to_table(SJ.dedup_observations_stream(spark, file_topic(topic_path)), root)
    got = spark.read.parquet(os.path.join(root, "table")).groupBy("location_id").count().collect()
    assert {r.location_id: r["count"] for r in got} == {1: 1, 2: 3}
