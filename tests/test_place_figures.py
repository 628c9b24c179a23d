"""Wind, UTC clocks, restated days, delivery losses and corrected forecasts on small made-up rows."""

import json
from datetime import datetime, timedelta, timezone
from zoneinfo import available_timezones

from isobar.operators.clocks import NO_CLOCK, observations_in_utc
from isobar.operators.forecasts import corrected_forecasts
from isobar.operators.recovery import delivery_losses_daily
from isobar.operators.restatements import arrivals, restated_daily_temperatures
from isobar.operators.wind import wind_readings, wind_rose
from isobar.plans import queries

RESPONSES = "response_id long, location_id long, scheduled_at timestamp, fetched_at double, status int, body string"
MESSAGES = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
SLOT = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


def responses(spark, bodies, hours=None):
    """One usable attempt at place 7 for each body: (current_weather fields, top-level fields)."""
    base = {"time": "2026-03-01T12:00", "temperature": 1.5, "weathercode": 0, "is_day": 1}
    rows = [(i, 7, SLOT + timedelta(hours=(hours or [0] * len(bodies))[i]), float(i), 200, json.dumps({"current_weather": base | now, **top}))
            for i, (now, top) in enumerate(bodies)]
    return spark.createDataFrame(rows + rows[:1], RESPONSES)


def messages(spark, rows):
    """(create time, raw_time, temperature) for each offset, all of place 7."""
    return spark.createDataFrame([(b"7", json.dumps({"timestamp": made.timestamp(), "temperature": temperature, "weathercode": 0, "is_day": 1,
                                                     "raw_time": raw}).encode(), "weather", 0, i, made)
                                  for i, (made, raw, temperature) in enumerate(rows)], MESSAGES)


def test_wind_sectors_meet_clockwise(spark):
    directions = [(0, "N"), (22.4, "N"), (22.5, "NE"), (67.5, "E"), (337.4, "NW"), (337.5, "N"), (360, "N")]
    bodies = [({"time": f"t{i}", "windspeed": 2 + i, "winddirection": d}, {}) for i, (d, _) in enumerate(directions)]
    bodies += [({"time": "t0", "windspeed": 90, "winddirection": 90}, {}), ({"time": "c", "windspeed": 0, "winddirection": 90}, {})]
    bodies += [({"time": f"x{i}"} | bad, {}) for i, bad in enumerate([
        {"windspeed": -1, "winddirection": 5}, {"windspeed": "3", "winddirection": 5}, {"windspeed": 3, "winddirection": 361}, {"windspeed": 3},
        {"time": 5, "windspeed": 3, "winddirection": 5}])]
    got = {r.sector: r for r in wind_rose(wind_readings(responses(spark, bodies))).collect()}
    want = [name for _, name in directions] + ["calm"]
    assert {name: r.readings for name, r in got.items()} == {name: want.count(name) for name in want}
    assert got["N"].share == 0.5 and got["N"].max_speed == 8 and got["calm"].mean_speed == 0


def test_every_zone_name_can_be_read(spark):
    names = sorted(available_timezones() - NO_CLOCK)
    places = spark.createDataFrame(list(enumerate(names)), "location_id long, timezone string")
    noon = datetime(2026, 1, 15, 12)
    obs = spark.createDataFrame([(i, noon, 1.0, 0, 1) for i in range(len(names))],
                                "location_id long, obs_time timestamp_ntz, temperature double, weathercode int, is_day int")
    got = observations_in_utc(obs, places, responses(spark, [({}, {})])).collect()
    assert len(got) == len(names) and all(r.zone_source == "listed" and r.obs_utc is not None for r in got)


def test_clock_comes_from_list_then_responses(spark):
    obs = spark.createDataFrame([(7, datetime(2026, 3, 1, 12), None, None, None)],
                                "location_id long, obs_time timestamp_ntz, temperature double, weathercode int, is_day int")

    def clock(zone, *offsets):
        places = spark.createDataFrame([(7, zone), (7, zone)], "location_id long, timezone string")
        row, = observations_in_utc(obs, places, responses(spark, [({}, {"utc_offset_seconds": o}) for o in offsets])).collect()
        return row.zone_source, row.obs_utc and row.obs_utc.astimezone(timezone.utc).hour

    assert clock("Asia/Tokyo", 3600) == ("listed", 3)
    assert clock("asia/tokyo", 3600, 3600, "x", 7200.5, 90000, None) == ("echoed", 11)
    assert clock("+09:00", 3600, 7200) == ("unknown", None)
    assert clock(None, "3600") == ("unknown", None)


def test_only_late_changes_restate_a_day(spark):
    def at(day, hour):
        return datetime(2026, 3, day, hour, tzinfo=timezone.utc)

    rows = [(at(1, 10), "2026-03-01T10:00", 5.0), (at(1, 11), "2026-03-01T11:00", None), (at(2, 12), "2026-03-02T09:00", 1.0),
            (at(1, 12), "2026-03-01T12:00", 9.0),   # created in time, but behind a message of the report's own moment
            (at(2, 13), "2026-03-01T11:00", 8.0),   # a later poll of a known observation changes nothing
            (at(4, 13), "2026-03-03T01:00", 2.0), (at(4, 13), "2026-03-02T09:00", 1.0)]
    for block in (1, 2, 1 << 20):
        got = {r.day.day: tuple(r)[2:] for r in restated_daily_temperatures(arrivals(messages(spark, rows), block)).collect()}
        assert got == {1: (1, 5.0, 5.0, 5.0, 2, 5.0, 9.0, 7.0), 3: (0, None, None, None, 1, 2.0, 2.0, 2.0)}


def test_losses_count_each_observation_once(spark):
    times = ["a", "b", "c", "d", "e"]
    polled = responses(spark, [({"time": t}, {}) for t in times + ["a"]], hours=[0, 0, 0, 0, 24, 48])
    topic = messages(spark, [(SLOT, t, 1.0) for t in ("a", "b", "c", "a", "unknown", "e")])
    commits = spark.createDataFrame([(0, "weather", 0, 0, 1, SLOT), (1, "weather", 0, 1, 2, SLOT), (2, "weather", 0, 2, 3, None),
                                     (3, "weather", 0, 0, 4, SLOT), (4, "other", 0, 0, 9, SLOT)],
                                    "batch_id long, topic string, partition int, start_offset long, end_offset long, committed_at timestamp")
    for filed, archived in (([0, None], 1), ([2, 4], 0), ([3, 3], 3)):
        files = spark.createDataFrame([(b,) for b in filed], "batch_id long")
        got = {r.day.day: tuple(r)[1:] for r in delivery_losses_daily(polled, topic, commits, files).collect()}
        assert got == {1: (4, 3, 3, archived), 2: (1, 1, 0, 0)}


def test_corrections_learn_only_from_the_past(spark):
    cutoff = datetime(2026, 5, 12)
    # forecasts for 06:00 are 4 degrees too warm before the cut-off and 100 afterwards
    rows = [(i, 0, 7, cutoff + timedelta(days=i - 20), cutoff + timedelta(days=i - 20, hours=6), 14.0 if i < 20 else 110.0) for i in range(22)]
    issued = spark.createDataFrame(rows, "response_id long, position int, location_id long, issue_time timestamp_ntz, time timestamp_ntz, temperature double")
    obs = spark.createDataFrame([(7, r[4], 10.0) for r in rows[:21]] + [(7, rows[21][4], float("nan"))],
                                "location_id long, obs_time timestamp_ntz, temperature double")
    got = sorted(corrected_forecasts(issued, obs).collect())
    assert [(r.response_id, r.forecast, r.observed) for r in got] == [(20, 110.0, 10.0), (21, 110.0, None)]
    assert all(abs(r.corrected - (110 - 4 * 20 / 25)) < 1e-9 for r in got)


def test_corrections_lower_the_error(spark, data_root):
    rows = queries.correct_forecasts(spark, f"{data_root}/sf0.1").where("observed is not null")
    n, before, after = rows.selectExpr("count(*)", "avg(abs(forecast - observed))", "avg(abs(corrected - observed))").first()
    assert n >= 100 and after < 0.9 * before
