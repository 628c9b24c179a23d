"""Edge payloads: message parsing, keys, observation times, CSV records, response bodies."""

import math

import pytest
from pyspark.sql import functions as F

from isobar.functions.csv_fields import parse_csv_record
from isobar.functions.fields import key_status, location_id_from_key, obs_time_from_raw
from isobar.functions.json_values import parse_record, parse_record_frame
from isobar.operators.archive import archive_line_errors
from isobar.operators.locations import build_request_urls, validate_locations
from isobar.operators.messages import message_fault_report, parse_observations
from isobar.operators.responses import classify
from isobar.schemas import MESSAGE

BASE = {"timestamp": "1704067207.25", "temperature": "21.5", "weathercode": "3", "is_day": "1",
        "raw_time": '"2023-12-31T21:00"'}


def message(**changes):
    fields = dict(BASE)
    for k, v in changes.items():
        if v is None:
            fields.pop(k, None)
        else:
            fields[k] = v
    return "{" + ", ".join(f'"{k}": {v}' for k, v in fields.items()) + "}"


PARSE_CASES = [
    (message(), (1704067207.25, 21.5, 3, 1, "2023-12-31T21:00")),
    (message(wind="4.2"), (1704067207.25, 21.5, 3, 1, "2023-12-31T21:00")),
    (message(temperature="21"), (1704067207.25, 21.0, 3, 1, "2023-12-31T21:00")),
    (message(temperature="null"), (1704067207.25, None, 3, 1, "2023-12-31T21:00")),
    (message(temperature='"warm"'), (1704067207.25, None, 3, 1, "2023-12-31T21:00")),
    (message(temperature='"21.5"'), (1704067207.25, None, 3, 1, "2023-12-31T21:00")),
    (message(temperature='"NaN"'), (1704067207.25, None, 3, 1, "2023-12-31T21:00")),
    (message(temperature="NaN"), (1704067207.25, "NaN", 3, 1, "2023-12-31T21:00")),
    (message(weathercode="3.0"), (1704067207.25, 21.5, None, 1, "2023-12-31T21:00")),
    (message(weathercode="3000000000"), (1704067207.25, 21.5, None, 1, "2023-12-31T21:00")),
    (message(weathercode="-2147483648"), (1704067207.25, 21.5, -2147483648, 1, "2023-12-31T21:00")),
    (message(is_day=None), (1704067207.25, 21.5, 3, None, "2023-12-31T21:00")),
    (message(is_day="true"), (1704067207.25, 21.5, 3, None, "2023-12-31T21:00")),
    (message(raw_time="1704067200"), (1704067207.25, 21.5, 3, 1, "1704067200")),
    (message(raw_time="true"), (1704067207.25, 21.5, 3, 1, None)),
    (message(raw_time='{"a": 1}'), (1704067207.25, 21.5, 3, 1, None)),
    (message(raw_time='" x "'), (1704067207.25, 21.5, 3, 1, " x ")),
    (message(raw_time='""'), (1704067207.25, 21.5, 3, 1, "")),
    ('{"Temperature": 1.0, "timestamp": 2.5}', (2.5, None, None, None, None)),
    ("not json", (None, None, None, None, None)),
    ('{"timestamp": 1.5, "temper', (None, None, None, None, None)),
    ("[" + message() + "]", (None, None, None, None, None)),
    ("{}", (None, None, None, None, None)),
    (message() + " x", (None, None, None, None, None)),
    (message() + " \n", (1704067207.25, 21.5, 3, 1, "2023-12-31T21:00")),
    ("", (None, None, None, None, None)),
    (None, (None, None, None, None, None)),
]


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@pytest.mark.parametrize("text,expected", PARSE_CASES)
def test_parse_record(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(parse_record(F.col("s")).alias("r")).select("r.*").first()
    assert tuple(_norm(v) for v in row) == expected


def test_parse_record_frame_agrees_with_expression(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PARSE_CASES)], "i int, s string")
    rows = parse_record_frame(df, F.col("s"), ["i"]).orderBy("i").collect()
    assert [tuple(_norm(v) for v in r[1:]) for r in rows] == [e for _, e in PARSE_CASES]


def test_rows_out_equal_rows_in_and_invalid_utf8_is_null(spark):
    rows = [(b"\xff\xfe\x00garbage",), (None,), (b"",), (message().encode(),)]
    df = spark.createDataFrame(rows, "value binary")
    out = parse_observations(df).collect()
    assert len(out) == 4
    assert [r.timestamp for r in out] == [None, None, None, 1704067207.25]


@pytest.mark.parametrize("key,expected,status", [
    (b"7000000000", 7000000000, "ok"), (b"007", 7, "ok"), (None, None, "null_key"), (b"", None, "malformed"),
    (b" 12 ", None, "malformed"), (b"loc-12", None, "malformed"), (b"12\n", None, "malformed"),
    (b"99999999999999999999", None, "malformed"), ("١٢".encode(), None, "malformed"),
])
def test_location_key(spark, key, expected, status):
    df = spark.createDataFrame([(key,)], "key binary")
    row = df.select(location_id_from_key(F.col("key")).alias("id"), key_status(F.col("key")).alias("s")).first()
    assert (row.id, row.s) == (expected, status)


@pytest.mark.parametrize("raw,ok", [
    ("2026-03-01T10:15", True), ("2026-02-30T10:00", False), ("2026-03-01T24:00", False),
    (" 2026-03-01T10:15", False), ("2026-03-01T10:15\n", False), ("2026‑03-01T10:15", False),
    ("2026-03-01 10:15", False), ("2026-03-01T10:15:00", False), (None, False),
])
def test_obs_time(spark, raw, ok):
    df = spark.createDataFrame([(raw,)], "raw string")
    value = df.select(obs_time_from_raw(F.col("raw")).alias("t")).first().t
    assert (value is not None) == ok


CSV_CASES = [
    ("1.70406720725E9,21.5,3,1,2023-12-31T21:00", (1704067207.25, 21.5, 3, 1, "2023-12-31T21:00")),
    ("1.70406720725E9,,3,1,2023-12-31T21:00", (1704067207.25, None, 3, 1, "2023-12-31T21:00")),
    ("1.70406720725E9,NaN,3,1,2023-12-31T21:00", (1704067207.25, "NaN", 3, 1, "2023-12-31T21:00")),
    ('1.70406720725E9,21.5,3,1,"a,b"', (1704067207.25, 21.5, 3, 1, "a,b")),
    ('1.70406720725E9,21.5,3,1,""', (1704067207.25, 21.5, 3, 1, "")),
    ('1.70406720725E9,21.5,3,1,"a\\"b"', (1704067207.25, 21.5, 3, 1, 'a"b')),
    ('1.70406720725E9,21.5,3,1,"a\nb"', (1704067207.25, 21.5, 3, 1, "a\nb")),
    (",,,,", (None, None, None, None, None)),
    (" 1.5 , 2.5 , 3 , 4 , x ", (1.5, 2.5, 3, 4, "x")),
    ("1.5,warm,3000000000,1", (1.5, None, None, 1, None)),
]


@pytest.mark.parametrize("line,expected", CSV_CASES)
def test_parse_csv_record(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(parse_csv_record(F.col("line")).alias("r")).select("r.*").first()
    assert tuple(_norm(v) for v in row) == expected


def test_archive_line_errors(spark):
    lines = [("f", 1, "1.5,2.5,3,4,x"), ("f", 2, ",,,,"), ("f", 3, "1.5,2.5,3,4"), ("f", 4, "1.5,2.5,3,4,x,y"),
             ("f", 5, "1.5,warm,3,4,x"), ("f", 6, "1.5,2.5,3.0,4,x"), ("f", 7, "1.5,2.5,3000000000,4,x"),
             ("f", 8, '1.5,2.5,3,4,"a,b"'), ("f", 9, ',,,,""'), ("f", 10, "NaN,NaN,,,"), ("f", 11, ",,,,,"), ("g", 1, "x,x,x,x,x")]
    files = spark.createDataFrame([("f", 0), ("g", None)], "file_name string, batch_id bigint")
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {(r.line_no): r.problem for r in archive_line_errors(files, df).collect()}
    assert got == {2: "all_null", 3: "field_count", 4: "field_count", 5: "bad_value", 6: "bad_value",
                   7: "bad_value", 11: "field_count"}


def test_fault_report(spark):
    rows = [(b"1", None), (b"1", b""), (b"1", b"not json"), (b"1", b"[1]"), (b"1", b'{"timestamp": 1}'),
            (b"1", message(weathercode="3.0").encode()), (b"1", message(temperature="NaN").encode()),
            (b"1", message(extra="1").encode()), (None, message().encode()), (b"x1", message().encode()),
            (b"1", b"\xff\xfe"), (b"1", (message() + " x").encode()), (b"1", message(extra='{"a": 1, "a": 2}').encode()),
            (b"1", message(temperature='{"a": 1, "a": 2}').encode())]
    df = spark.createDataFrame([(k, v, "weather_data", 0, i) for i, (k, v) in enumerate(rows)],
                               "key binary, value binary, topic string, partition int, offset bigint")
    got = [(r.fault, r.key_status) for r in message_fault_report(df).orderBy("offset").collect()]
    assert got == [("null_value", "ok"), ("null_value", "ok"), ("not_json", "ok"), ("not_object", "ok"),
                   ("missing_field", "ok"), ("wrong_type", "ok"), ("ok", "ok"), ("extra_field", "ok"),
                   ("ok", "null_key"), ("ok", "malformed"), ("not_json", "ok"), ("not_json", "ok"),
                   ("extra_field", "ok"), ("wrong_type", "ok")]


NORMAL = ('{"latitude": -34.6, "current_weather": {"time": "2023-12-31T21:00", "temperature": 5.5, '
          '"windspeed": 4.2, "is_day": 0, "weathercode": 95}}')

RESPONSE_CASES = [
    (None, None, "network_error"), (500, '{"error": true}', "http_error"), (203, NORMAL, "http_error"),
    (200, "<html>", "invalid_json"), (200, "", "invalid_json"), (200, None, "invalid_json"),
    (200, '{"latitude": -34.6}', "no_current_weather"), (200, '{"current_weather": {}}', "no_current_weather"),
    (200, '{"current_weather": null}', "no_current_weather"), (200, '{"current_weather": false}', "no_current_weather"),
    (200, '{"current_weather": 0}', "no_current_weather"), (200, '{"current_weather": ""}', "no_current_weather"),
    (200, '{"current_weather": []}', "no_current_weather"), (200, '{"current_weather": "n/a"}', "bad_shape"),
    (200, '{"current_weather": 5}', "bad_shape"), (200, '{"current_weather": [1, 2]}', "bad_shape"),
    (200, NORMAL.replace('"is_day": 0, ', ""), "bad_shape"), (200, "[1]", "bad_shape"), (200, "42", "bad_shape"),
    (200, '"ok"', "bad_shape"), (200, "[" + NORMAL + "]", "bad_shape"),
    (200, NORMAL.replace("5.5", "null"), "ok"), (200, NORMAL.replace("5.5", '"5.5"'), "ok"), (200, NORMAL, "ok"),
    (200, NORMAL[:-10], "invalid_json"),
    (200, NORMAL + " trailing", "invalid_json"), (200, "[1] x", "invalid_json"), (200, NORMAL + "\n", "ok"),
]


def test_response_outcomes(spark):
    # bodies are made up for the test, in the API's response shape
    df = spark.createDataFrame([(i, s, b) for i, (s, b, _) in enumerate(RESPONSE_CASES)],
                               "response_id bigint, status int, body string")
    got = [r.outcome for r in classify(df).orderBy("response_id").collect()]
    assert got == [c[2] for c in RESPONSE_CASES]


def test_locations_validation_and_urls(spark):
    rows = [(1, " A ", "-34.6037", "-58.3816", "America/Argentina/Buenos_Aires", True),
            (2, "B", None, "1.0", "UTC", True), (3, "C", "46,3978", "1.0", "UTC", True),
            (4, "D", "91.0", "1.0", "UTC", True), (5, "E", " -2.4847 ", " -67.7219 ", None, True),
            (6, "F", "1.0", "n/a", "UTC", True), (7, "G", "1.0", "1.0", "UTC", False), (8, "H", "1e1", "1.0", "UTC", True)]
    df = spark.createDataFrame(rows, "location_id bigint, name string, latitude string, longitude string, "
                                     "timezone string, enabled boolean")
    status = {r.location_id: (r.status, r.lat, r.name) for r in validate_locations(df).collect()}
    assert status[1] == ("ok", -34.6037, "A")
    assert [status[i][0] for i in range(2, 9)] == ["missing_coordinate", "bad_number", "out_of_range", "ok",
                                                   "bad_number", "ok", "bad_number"]
    urls = {r.location_id: (r.url, r.reason) for r in build_request_urls(df, "http://api/v1/forecast").collect()}
    assert urls[1][0] == ("http://api/v1/forecast?latitude=-34.6037&longitude=-58.3816&current_weather=True"
                          "&timezone=America%2FArgentina%2FBuenos_Aires")
    assert urls[5][0] == "http://api/v1/forecast?latitude=-2.4847&longitude=-67.7219&current_weather=True"
    assert urls[7] == (None, "disabled") and urls[3] == (None, "bad_coordinates")


def test_message_schema_is_kafkas():
    assert [f.name for f in MESSAGE.fields] == ["key", "value", "topic", "partition", "offset", "timestamp",
                                                "timestampType"]


def test_exactly_one_json_value(spark):
    from isobar.functions.json_values import document_kind
    cases = {'{"a": 1}': "object", '{"a": {"b": 1}}': "object", ' {"a": "}{"} ': "object", '{"a": {"b": 1, "b": 2}}': "object",
             '{"a": 1}{"a": 2}': None, '{"a": {}}}': None, "{'timestamp': 1.5}": None, "1 2": None, "5 abc": None, "[1] x": None,
             "[1, [2]]": "array", '"it\'s"': "string", "": None, '{"a": 1': None, "1, 2": None, "{": None}
    got = {r[0]: r[1] for r in spark.createDataFrame([(c,) for c in cases], "t string").select("t", document_kind(F.col("t"))).collect()}
    assert got == cases


def test_local_hours_do_not_depend_on_the_session_zone(spark):
    from isobar.functions.fields import hour_of, ntz_from_seconds, ntz_seconds
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = F.lit("2026-03-08 02:30:15").cast("timestamp_ntz")
        hour, back = spark.range(1).select(hour_of(local).cast("string"), ntz_from_seconds(ntz_seconds(local)).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (hour, back) == ("2026-03-08 02:00:00", "2026-03-08 02:30:15")


def test_bodies_that_repeat_a_key_read_as_clients_read_them(spark):
    """The last of equal keys counts, as in the service's own clients."""
    from isobar.operators.responses import classify_responses, ingest_observations
    bodies = ['{"current_weather": {"time": "t", "temperature": 1.5, "temperature": 2.5, "is_day": 0, "weathercode": 3}}',
              '{"current_weather": {"time": "t", "temperature": null, "is_day": 1, "is_day": 1, "weathercode": 3}}',
              '{"current_weather": {"time": "t", "time": "u", "temperature": 1.5}}', '{"current_weather": {"x": 1, "x": 2}}',
              '{"a": {"x": 1, "x": 2}}', '{"a": {"x": 1, "x": 2}, "current_weather": 0}']
    df = spark.createDataFrame([(i, 7, 1.0, 200, b) for i, b in enumerate(bodies)],
                               "response_id long, location_id long, fetched_at double, status int, body string")
    got = [r.outcome for r in classify_responses(df).orderBy("response_id").collect()]
    assert got == ["ok", "ok", "bad_shape", "bad_shape", "no_current_weather", "no_current_weather"]
    rows = [(r.temperature, r.weathercode, r.is_day, r.raw_time) for r in ingest_observations(df).orderBy("response_id").collect()]
    assert rows == [(2.5, 3, 0, "t"), (None, 3, 1, "t")]
