"""Reports by run time and poll round, forecasts and tolerant readings, on small made-up rows."""

import json
from datetime import datetime, timedelta, timezone

from isobar.operators.forecasts import forecasts, hourly_values, missed_hours
from isobar.operators.repairs import repaired_messages
from isobar.operators.reports import conditions_at_runs, stale_feeds

START = datetime(2026, 3, 1, tzinfo=timezone.utc).timestamp()
KEYED = ("partition int, offset long, location_id long, timestamp double, temperature double, weathercode int, is_day int, "
         "obs_time timestamp_ntz")


def keyed(spark, rows):
    """(location, ingest hours after the start, observation hours after the start) for each message."""
    out = [(0, i, place, START + ingest * 3600 if ingest is not None else None, float(i), None, 1,
            None if obs is None else datetime(2026, 3, 1) + timedelta(hours=obs)) for i, (place, ingest, obs) in enumerate(rows)]
    return spark.createDataFrame(out, KEYED)


def test_conditions_know_only_what_was_ingested(spark):
    rows = [(1, 8, 7), (1, 8.001, 6), (1, 19, 5), (1, 21, 9), (1, 30, 9), (2, -500, -600), (2, 2157, 2156), (2, float("nan"), 3000),
            (3, 2157, 1), (None, 1, 1), (4, None, 1), (5, 1, None), (2, float("inf"), 3000), (6, 31, 9), (6, 31, 9)]
    got = conditions_at_runs(keyed(spark, rows)).collect()
    runs = [START + day * 86400 + h * 3600 for day in range(90) for h in (8, 20)]
    want = set()
    for run in runs:
        for place in (1, 2, 3, 6):
            known = [(-obs, ingest, i) for i, (p, ingest, obs) in enumerate(rows) if p == place and START + ingest * 3600 <= run]
            if known:
                want.add((run, place, min(known)[2]))
    assert {(r.run_at.replace(tzinfo=timezone.utc).timestamp(), r.location_id, int(r.temperature)) for r in got} == want
    assert len(got) == len(want) and sum(p == 2 for _, p, _ in want) == 180


def test_stale_places_are_listed_until_they_recover(spark):
    places = spark.createDataFrame([(1, "UTC"), (2, "Asia/Kolkata"), (3, None)], "location_id long, timezone string")
    rows = [(1, h + 0.5, h) for h in range(0, 100)] + [(2, 3, 8.5), (2, 40, 8), (2, 60, 65.5), (3, 5, -90), (9, 5, -90)]
    got = {(int(r.round_start.replace(tzinfo=timezone.utc).timestamp() - START) // 3600, r.location_id, r.lag_s) for r in
           stale_feeds(keyed(spark, rows), places).collect()}
    # the newest observation of place 2 is of hour 3 UTC, and from round 60 on of hour 60
    want = {(h, 2, (h + 0.5 - 3) * 3600) for h in range(27, 60)} | {(h, 2, (h + 0.5 - 60) * 3600) for h in range(84, 100)}
    assert got == want


def test_hourly_values_pair_lists_by_position(spark):
    def body(hourly, issued="2026-03-01T10:15"):
        return json.dumps({"current_weather": {"time": issued, "temperature": 1, "weathercode": 0, "is_day": 1}, "hourly": hourly})

    lists = {"time": ["2026-03-01T10:00", "2026-03-01T11:00", "2026-03-01T13:00", "2026-03-01", 5, "2026-03-01T15:00"],
             "temperature_2m": [1, 2.5, "3", 4, 5]}
    bodies = [body(lists), body({"time": "x", "temperature_2m": [1]}), body([]), body(lists, "never"), "{}"]
    responses = spark.createDataFrame([(i, 7, 1.0 + i, 200, b) for i, b in enumerate(bodies)] * 2,
                                      "response_id long, location_id long, fetched_at double, status int, body string")
    hourly = hourly_values(responses)
    assert sorted((r.response_id, r.position, r.temperature) for r in hourly.collect()) == [(0, 0, 1.0), (0, 1, 2.5), (3, 0, 1.0), (3, 1, 2.5)]
    assert [(r.response_id, r.lead_hours) for r in forecasts(hourly).collect()] == [(0, 0)]
    measured = spark.createDataFrame([(7, datetime(2026, 3, 1, 9)), (7, datetime(2026, 3, 1, 11))], "location_id long, hour timestamp_ntz")
    assert [(r.hour.hour, r.temperature, r.response_id) for r in missed_hours(hourly, measured).collect()] == [(10, 1.0, 3)]


def test_tolerant_reading_gains_fields(spark):
    full = {"timestamp": 1.0, "temperature": 2.0, "weathercode": 3, "is_day": 0, "raw_time": "t"}
    cases = [(full, None), ({**full, "temperature": " -21.5 "}, "temperature"), ({**full, "temperature": "warm"}, None),
             ({**full, "weathercode": 3.0, "is_day": True}, "weathercode,is_day"), ({**full, "weathercode": 3000000000}, None),
             ({**full, "weathercode": "3.5", "is_day": "+1.0"}, "is_day"), ({**full, "temperature": None, "Temperature": 5}, None),
             ({"Timestamp": "7", "TEMPERATURE": 2, "Temperature": 3, "Raw_Time": 5}, "timestamp,raw_time"), ([full], None), ({}, None)]
    rows = [(b"7", json.dumps(value).encode(), 0, i) for i, (value, _) in enumerate(cases)] + [(b"7", None, 0, 90), (b"7", b"{", 0, 91)]
    got = {r.offset: r for r in repaired_messages(spark.createDataFrame(rows, "key binary, value binary, partition int, offset long")).collect()}
    assert {i: got[i].repaired if i in got else None for i in range(len(cases))} == dict(enumerate(names for _, names in cases))
    assert got[1].temperature == -21.5 and got[1].raw_time == "t" and (got[3].weathercode, got[3].is_day) == (3, 1)
    assert (got[7].timestamp, got[7].temperature, got[7].raw_time, got[7].location_id) == (7.0, None, "5", 7)
