"""Repairs and audits between topic, archive and service log, on small made-up logs."""

import json
import os
from collections import Counter
from datetime import datetime

import pytest

from isobar.operators.recovery import topic_archive_audit
from isobar.plans import recovery
from isobar.sinks.topic import publish_file_topic
from isobar.sources.topic import file_topic, topic_batch
from tests.helpers import multiset

T0 = datetime(2026, 3, 1)
COMMITS = "batch_id long, topic string, partition int, start_offset long, end_offset long, planned_at timestamp, committed_at timestamp"


def record(i, raw_time="2026-03-01T10:00"):
    return json.dumps({"timestamp": 1.5 + i, "temperature": float(i), "weathercode": i, "is_day": 1, "raw_time": raw_time})


def topic(spark, values, name="weather_data", partition=0):
    rows = [(b"1", None if v is None else v.encode(), name, partition, i, T0, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


def commits(spark, ranges):
    """(batch, partition, start, end, committed) for each range."""
    return spark.createDataFrame([(b, "weather_data", p, s, e, T0, T0 if done else None) for b, p, s, e, done in ranges], COMMITS)


def files(spark, batches):
    return spark.createDataFrame([(f"f{i}", b) for i, b in enumerate(batches)], "file_name string, batch_id long")


@pytest.fixture(scope="module")
def log(spark):
    """10,000 messages. Batches 2, 4 and 5 have no files; 4 overlaps 2 and 3; 6 was never committed."""
    values = [record(i) for i in range(10_000)]
    values[3000] = values[3001] = None
    values[3002] = record(3002, " \t2026 ")
    ranges = [(1, 0, 0, 3000, True), (2, 0, 3000, 5000, True), (3, 0, 5000, 5000, True), (3, 0, 5000, 9000, True),
              (4, 0, 4000, 5002, True), (5, 0, 9000, 9001, False), (5, 1, 0, 2, True), (6, 0, 9001, 10_000, False), (7, 0, 4999, 5000, True)]
    other = topic(spark, [record(1)] * 3, partition=1)
    return topic(spark, values).union(other).union(topic(spark, values[:10], "another topic")), commits(spark, ranges), files(spark, [1, 3, None, 7])


def test_restores_what_only_batches_without_files_read(spark, log, tmp_dir):
    messages, ranges, kept = log
    rows = recovery.restore_missing_batches(messages, ranges, kept, tmp_dir).collect()
    got = {(r.partition, r.offset): r.batch_id for r in rows}
    want = {(0, i): 2 for i in range(3000, 4999)} | {(0, 9000): 5, (1, 0): 5, (1, 1): 5}
    assert got == want and len(rows) == len(want)
    by_offset = {r.offset: r for r in rows if r.partition == 0}
    assert by_offset[3000].timestamp is None and by_offset[3002].raw_time == "2026" and by_offset[9000].temperature == 9000.0
    archived = recovery.restored_records(spark, tmp_dir).collect()
    assert multiset(archived) == multiset([tuple(r)[3:] for r in rows])


def test_second_restore_adds_nothing_and_failed_runs_do_not_count(spark, log, tmp_dir, monkeypatch):
    messages, ranges, kept = log
    assert recovery.restored_records(spark, tmp_dir) is None
    with monkeypatch.context() as m:
        m.setattr(recovery.F, "lit", lambda *_: 1 / 0)  # the run fails after its records are written
        m.setattr(recovery, "lost_records", lambda *_: messages.selectExpr("1L batch_id", "partition", "offset", "1D timestamp", "1D temperature",
                                                                          "1 weathercode", "1 is_day", "'' raw_time"))
        m.setattr(recovery, "missing_batches", lambda *_: kept.select("batch_id"))
        with pytest.raises(ZeroDivisionError):
            recovery.restore_missing_batches(messages, ranges, kept, tmp_dir)
    assert recovery.restored_records(spark, tmp_dir) is None
    first = recovery.restore_missing_batches(messages, ranges, kept, tmp_dir).count()
    assert recovery.restore_missing_batches(messages, ranges, kept, tmp_dir).count() == 0
    assert recovery.restored_records(spark, tmp_dir).count() == first > 0
    later = ranges.union(commits(spark, [(8, 0, 9001, 9005, True)]))
    assert recovery.restore_missing_batches(messages, later, kept, tmp_dir).count() == 4


def test_audit_lists_records_with_different_counts(spark):
    nan = '{"timestamp": 1.0, "temperature": NaN, "weathercode": 0, "is_day": 0, "raw_time": " a "}'
    zero = '{"timestamp": 2.0, "temperature": -0.0, "weathercode": 0, "is_day": 0, "raw_time": ""}'
    values = [nan, nan, zero, None, "[]", record(5), record(6), record(6), record(7)]
    ranges = commits(spark, [(0, 0, 0, 5, True), (1, 0, 3, 8, True), (2, 0, 8, 9, False)])
    lines = ["1.0,NaN,0,0,a", '1.0,NaN,0,0," a\t"', '2.0,0.0,0,0,""', ",,,,", "6.5,5.0,5,1,2026-03-01T10:00", "7.5,6.0,6,1,2026-03-01T10:00", "9.0,,,,"]
    archive = spark.createDataFrame([("f0", i, line) for i, line in enumerate(lines)] + [("f1", 1, ",,,,")],
                                    "file_name string, line_no long, line string")
    got = topic_archive_audit(topic(spark, values), ranges, files(spark, [0, None]), archive).collect()
    want = [(None,) * 5 + (2, 1), (7.5, 6.0, 6, 1, "2026-03-01T10:00", 2, 1), (9.0, None, None, None, None, 0, 1)]
    assert multiset(got) == multiset(want)


def test_audit_of_stored_tables_equals_counting(spark, sf001):
    from isobar.operators.archive import archive_read_committed
    from isobar.plans import queries
    from isobar.sources.tables import read_table

    def strip(row):
        return tuple(v.strip() if isinstance(v, str) else v for v in row)

    t = {n: read_table(spark, sf001, n) for n in ("messages", "stream_commits", "archive_files", "archive_lines")}
    done = {r.batch_id for r in t["stream_commits"].collect() if r.committed_at}
    read = {(r.partition, i) for r in t["stream_commits"].collect() if r.batch_id in done for i in range(r.start_offset, r.end_offset)}
    topic_side = multiset(strip(r[4:9]) for r in queries.keyed_observations(spark, sf001).collect() if (r.partition, r.offset) in read)
    archive = multiset(strip(r[2:]) for r in archive_read_committed(t["archive_files"], t["archive_lines"]).collect())
    want = Counter({(*k, topic_side[k], archive[k]): 1 for k in topic_side | archive if topic_side[k] != archive[k]})
    assert multiset(queries.topic_archive_audit(spark, sf001).collect()) == want


def test_republishes_once(spark, tmp_dir):
    body = '{{"current_weather": {{"time": "{}", "temperature": {}, "weathercode": 1, "is_day": 1}}}}'
    attempts = [(1, 7, 5.0, 200, body.format("a", 1)), (2, 7, 4.0, 200, body.format("a", 2)), (2, 7, 4.0, 200, body.format("a", 2)),
                (3, 8, 1.0, 200, body.format("a", 3)), (4, 7, 1.0, 500, body.format("b", 4)), (5, 7, 1.0, 200, body.format("c", 5))]
    responses = spark.createDataFrame(attempts, "response_id long, location_id long, fetched_at double, status int, body string")
    path = os.path.join(tmp_dir, "topic")
    publish_file_topic(topic(spark, [record(0, "a"), record(0, "c")]), path)  # both from place 1

    def run():
        return recovery.republish_lost_observations(responses, topic_batch(spark, file_topic(path)), lambda m: publish_file_topic(m, path)).collect()

    assert sorted((r.location_id, r.raw_time, r.response_id, r.temperature) for r in run()) == [(7, "a", 2, 2.0), (7, "c", 5, 5.0), (8, "a", 3, 3.0)]
    assert run() == []

    def refused(messages):
        raise ConnectionError("not acknowledged")

    with pytest.raises(ConnectionError):
        recovery.republish_lost_observations(responses, topic(spark, []), refused)
