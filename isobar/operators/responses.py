"""Classifying logged API responses and turning usable ones into observations.

A body is parsed once with ``from_json`` into a struct holding only
``current_weather`` as a variant; everything else in the body (a long hourly
block, for instance) is skipped by the parser, not materialised. The outcome
is a ``CASE`` over that struct, first match wins:

network_error, http_error, invalid_json, bad_shape (not an object),
no_current_weather (absent or falsy), bad_shape (not an object or a key
missing), ok.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.fields import epoch_seconds, utc_date
from isobar.functions.json_values import (as_double, as_int32, as_text, document_kind, json_kind, object_text,
                                          parse_once)
from isobar.schemas import CURRENT_WEATHER_KEYS, RECORD_FIELDS


def distinct_attempts(responses: DataFrame) -> DataFrame:
    """One row per response_id (rows equal in it are logged copies of one attempt)."""
    return responses.dropDuplicates(["response_id"])


_NEEDED = f"current_weather struct<{', '.join(f'{key}: variant' for key in CURRENT_WEATHER_KEYS)}>"


def _with_repeated_keys(body: Column) -> Column:
    """current_weather of a body in which an object repeats a key, reduced to the needed keys (the last of equal ones).

    Such an object cannot become a variant as it is, but the service's clients accept it. One without any of the
    needed keys still counts as an object with content.
    """
    text = F.to_json(F.from_json(object_text(body), _NEEDED)["current_weather"])
    return F.try_parse_json(F.when(text == "{}", '{"other":0}').otherwise(text))


def extract_current(responses: DataFrame) -> DataFrame:
    """Add ``current``: the body's current_weather as a variant (null when absent or unparsable)."""
    parsed = F.from_json(object_text(F.col("body")), "current_weather variant")
    staged = responses.withColumn("current", parsed["current_weather"])
    return staged.withColumn("current", F.coalesce("current", _with_repeated_keys(F.col("body"))))


def _falsy(cw: Column, kind: Column) -> Column:
    """Python-style falsiness of a JSON value: null, false, 0, "", {} and []."""
    text = F.to_json(cw)
    return ((kind == "null")
            | ((kind == "boolean") & (text == "false"))
            | (kind.isin("integer", "decimal", "double") & (F.variant_get(cw, "$", "double") == 0))
            | ((kind == "string") & (F.variant_get(cw, "$", "string") == ""))
            | ((kind == "object") & (text == "{}"))
            | ((kind == "array") & (text == "[]")))


def outcome_column(status: Column, cw: Column, cw_kind: Column, top_kind: Column) -> Column:
    """The outcome of one attempt.

    ``cw`` is the body's current_weather as a variant (SQL null when the body is not
    a JSON object holding that key) and ``cw_kind`` its JSON type; ``top_kind`` is
    the JSON type of the whole body (see ``body_kind``), only needed when ``cw`` is null.
    """
    has_all_keys = F.lit(True)
    for key in CURRENT_WEATHER_KEYS:
        has_all_keys = has_all_keys & F.variant_get(cw, f"$.{key}", "variant").isNotNull()
    return (F.when(status.isNull(), "network_error")
            .when(status != 200, "http_error")
            .when(cw.isNull() & top_kind.isNull(), "invalid_json")
            .when(cw.isNull() & (top_kind != "object"), "bad_shape")
            .when(cw.isNull() | _falsy(cw, cw_kind), "no_current_weather")
            .when((cw_kind != "object") | ~has_all_keys, "bad_shape")
            .otherwise("ok"))


def body_kind(status: Column, body: Column, cw: Column) -> Column:
    """JSON type of the whole body, computed only for usable-status bodies without current_weather.

    Parsing the whole body into a variant is the expensive step, so it runs only for
    the rare bodies the cheap ``current_weather`` extraction cannot place.
    """
    return F.when((status == 200) & cw.isNull(), document_kind(body))


def classify(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``current`` to each attempt row (no deduplication).

    Only ``current_weather`` is extracted from the body; the parser skips the rest
    of the document without building it. Its JSON type is read once per row.
    """
    cw = F.from_json(object_text(F.col("body")), "current_weather variant")["current_weather"]
    parsed = parse_once(responses, [F.col(c) for c in responses.columns], F.struct(cw.alias("first_read")))
    again = F.when(F.col("first_read").isNull() & (F.col("status") == 200), _with_repeated_keys(F.col("body")))
    parsed = parsed.withColumn("current", F.coalesce("first_read", again)).drop("first_read")
    staged = (parsed.withColumn("_cw_kind", json_kind(F.col("current")))
              .withColumn("_body_kind", body_kind(F.col("status"), F.col("body"), F.col("current"))))
    return (staged.withColumn("outcome", outcome_column(F.col("status"), F.col("current"), F.col("_cw_kind"),
                                                        F.col("_body_kind")))
            .drop("_cw_kind", "_body_kind"))


def classified_attempts(responses: DataFrame, *columns: str) -> DataFrame:
    """response_id, ``columns`` and outcome of each distinct attempt.

    Copies of an attempt are exact repeats, so rows are classified first and copies
    removed after: the response bodies then never pass through the shuffle.
    """
    return classify(responses).select("response_id", *columns, "outcome").dropDuplicates(["response_id"])


def classify_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct attempt with its outcome."""
    return classified_attempts(responses, "location_id")


def filter_status_ok(responses: DataFrame) -> DataFrame:
    return responses.where(F.col("status") == 200)


def filter_has_current(classified: DataFrame) -> DataFrame:
    """Attempts whose body holds a present, truthy current_weather (any shape).

    Expects the output of ``classify``; the object/keys check is ``outcome == 'ok'``.
    """
    return classified.where(F.col("outcome").isin("ok", "bad_shape") & F.col("current").isNotNull())


def stamp_ingest_time(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Set ``timestamp`` to the ingest clock: the fetch time when present, else the batch's current time.

    ``current_timestamp()`` is one value per query or micro-batch, so the fetch time
    taken per request is the preferred clock.
    """
    if clock is None:
        clock = (F.col("fetched_at") if "fetched_at" in df.columns
                 else F.unix_micros(F.current_timestamp()) / F.lit(1e6))
    return df.withColumn("timestamp", clock.cast("double"))


def project_observation(accepted: DataFrame, keep: tuple[str, ...] = ("response_id", "location_id"),
                        clock: Column | None = None) -> DataFrame:
    """The five record fields of accepted attempts; timestamp is the fetch time (ingest clock).

    A present key with a null or mistyped value gives a null field.
    """
    stamp = clock if clock is not None else F.col("fetched_at")
    source = {"temperature": "temperature", "weathercode": "weathercode", "is_day": "is_day", "raw_time": "time"}
    values = accepted.select(*keep, stamp.cast("double").alias("timestamp"),
                             *[F.variant_get(F.col("current"), f"$.{src}", "variant").alias(f"_v_{name}")
                               for name, src in source.items()])
    kinds = values.select("*", *[json_kind(F.col(f"_v_{name}")).alias(f"_k_{name}") for name in source])
    v = {n: F.col(f"_v_{n}") for n in source}
    k = {n: F.col(f"_k_{n}") for n in source}
    return kinds.select(*keep, "timestamp",
                        as_double(v["temperature"], k["temperature"]).alias("temperature"),
                        as_int32(v["weathercode"], k["weathercode"]).alias("weathercode"),
                        as_int32(v["is_day"], k["is_day"]).alias("is_day"),
                        as_text(v["raw_time"], k["raw_time"]).alias("raw_time"))


def record_json(cols=RECORD_FIELDS) -> Column:
    """The five record fields as one JSON object, nulls written out.

    ``to_json`` quotes non-finite doubles ("NaN"), which would read back as text;
    for the two double fields they are written as the bare tokens NaN, Infinity and
    -Infinity, as Python's json module writes them, so they parse back as numbers.
    """
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return F.regexp_replace(text, r'"(timestamp|temperature)":"(NaN|Infinity|-Infinity)"', '"$1":$2')


def encode_messages(observations: DataFrame, key_col: str | None = "location_id",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Observation records as Kafka messages: JSON value with nulls written out, decimal key."""
    value = record_json().cast("binary")
    key = F.col(key_col).cast("string").cast("binary") if key_col else F.lit(None).cast("binary")
    return observations.select(*keep, key.alias("key"), value.alias("value"))


def ingest_observations(responses: DataFrame) -> DataFrame:
    """Accepted attempts as observation rows plus their encoded message value."""
    obs = project_observation(classify(responses).where(F.col("outcome") == "ok")).dropDuplicates(["response_id"])
    value = record_json().cast("binary")
    return obs.select("response_id", "location_id", *RECORD_FIELDS, value.alias("value"))


def quarantine_rejected_responses(responses: DataFrame) -> DataFrame:
    """Every distinct attempt whose outcome is not ok, with its raw fields copied unchanged."""
    rejected = classify(responses).where(F.col("outcome") != "ok")
    return rejected.select("response_id", "location_id", "scheduled_at", "attempt", "outcome",
                           "status", "body", "error").dropDuplicates(["response_id"])


ATTEMPT_COLUMNS = ("location_id", "scheduled_at", "attempt", "fetched_at")


def attempt_order() -> Column:
    """Order of the attempts of one poll slot."""
    return F.struct("attempt", "fetched_at", "response_id")


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """Per fetch (location_id, scheduled_at): attempts, first and final outcome, recovered.

    ``attempts`` are classified attempts with ``ATTEMPT_COLUMNS``.
    """
    return (attempts.groupBy("location_id", "scheduled_at")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.min_by("outcome", attempt_order()).alias("first_outcome"),
                 F.max_by("outcome", attempt_order()).alias("final_outcome"))
            .withColumn("recovered", (F.col("first_outcome") != "ok") & (F.col("final_outcome") == "ok")))


def retry_effectiveness(fetches: DataFrame) -> DataFrame:
    """Per first outcome: fetches, how many were retried and how many a retry recovered."""
    return (fetches.groupBy("first_outcome")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count(F.when(F.col("attempts") > 1, 1)).alias("retried"),
                 F.count(F.when(F.col("recovered"), 1)).alias("recovered"))
            .withColumn("recovery_rate",
                        F.when(F.col("retried") > 0, F.col("recovered") / F.col("retried"))))


def response_outcome_rollup(responses: DataFrame) -> DataFrame:
    """Distinct attempts by UTC day of the poll slot and outcome, with subtotals (ROLLUP + CUBE rows)."""
    classified = classified_attempts(responses, "scheduled_at").select(
        utc_date(F.col("scheduled_at")).alias("day"), "outcome")
    return classified.cube("day", "outcome").agg(F.count(F.lit(1)).alias("attempts"))


def location_error_rates(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Per polled location: attempts, failures, failure share and whether it is still listed."""
    per_loc = (classified_attempts(responses, "location_id")
               .groupBy("location_id")
               .agg(F.count(F.lit(1)).alias("attempts"),
                    F.count(F.when(F.col("outcome") != "ok", 1)).alias("failed")))
    listed = locations.select("location_id", F.lit(True).alias("listed"))
    return (per_loc.join(listed, "location_id", "left")
            .select("location_id", "attempts", "failed",
                    (F.col("failed") / F.col("attempts")).alias("failure_rate"),
                    F.coalesce(F.col("listed"), F.lit(False)).alias("listed")))


def top_failing_locations(responses: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` locations by failed attempts (ties by id), with all their attempts."""
    per_loc = (classified_attempts(responses, "location_id")
               .groupBy("location_id")
               .agg(F.count(F.when(F.col("outcome") != "ok", 1)).alias("failed"),
                    F.count(F.lit(1)).alias("attempts"))
               .where(F.col("failed") > 0))
    best = per_loc.orderBy(F.desc("failed"), F.asc("location_id")).limit(top)
    w = Window.orderBy(F.desc("failed"), F.asc("location_id"))
    return best.select(F.row_number().over(w).alias("rank"), "location_id", "failed", "attempts")


def poll_slot_coverage(responses: DataFrame, locations: DataFrame, span_start: str = "2026-03-01 00:00:00",
                       span_end: str = "2026-05-30 00:00:00") -> DataFrame:
    """Per enabled location: hourly slots polled and slots that produced an observation.

    The span is filtered on the stored column with timestamp literals, so the Parquet
    scan skips what lies outside it; slots are counted in two aggregation stages
    (per slot, then per place) instead of distinct counts.
    """
    from datetime import datetime, timezone
    start = datetime.fromisoformat(span_start).replace(tzinfo=timezone.utc)
    end = datetime.fromisoformat(span_end).replace(tzinfo=timezone.utc)
    slots = _span_hours(span_start, span_end)
    t = F.col("scheduled_at")
    in_span = (t >= F.lit(start)) & (t < F.lit(end)) & (F.unix_micros(t) % F.lit(3_600_000_000) == 0)
    per_slot = (classify(responses.where(in_span))
                .groupBy("location_id", "scheduled_at")
                .agg(F.max((F.col("outcome") == "ok").cast("int")).alias("ok")))
    per_loc = per_slot.groupBy("location_id").agg(F.count(F.lit(1)).alias("polled"),
                                                  F.sum("ok").cast("bigint").alias("ok_slots"))
    enabled = locations.where(F.col("enabled")).select("location_id")
    return (enabled.join(per_loc, "location_id", "left")
            .select("location_id", F.coalesce("polled", F.lit(0)).alias("polled"),
                    F.coalesce("ok_slots", F.lit(0)).alias("ok_slots"),
                    (F.coalesce("ok_slots", F.lit(0)) / F.lit(slots)).alias("coverage")))


def _utc_micros(text: str) -> int:
    from datetime import datetime, timezone
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1_000_000)


def _span_hours(start: str, end: str) -> int:
    return (_utc_micros(end) - _utc_micros(start)) // 3_600_000_000


def fetch_latency_quantiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of the poll slot: exact count and approximate p50/p95/p99 of fetch delay (s)."""
    delay = F.col("fetched_at") - epoch_seconds(F.col("scheduled_at"))
    rows = distinct_attempts(responses).select(utc_date(F.col("scheduled_at")).alias("day"),
                                               delay.alias("delay_s"))
    q = F.percentile_approx("delay_s", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB): the outcome rules stated with DuckDB's JSON functions.

CLASSIFIED_ATTEMPTS_CTE = r"""
attempts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY response_id) AS rn FROM responses) WHERE rn = 1
), attempts_json AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM attempts
), attempts_cw AS (
  SELECT *,
    CASE WHEN j IS NOT NULL THEN json_type(j) END AS jt,
    CASE WHEN j IS NOT NULL THEN CASE WHEN json_type(j) = 'OBJECT' THEN json_type(j, '$.current_weather') END END AS cwt,
    CASE WHEN j IS NOT NULL THEN CASE WHEN json_type(j) = 'OBJECT' THEN json_extract(j, '$.current_weather') END END AS cw
  FROM attempts_json
), classified AS (
  SELECT *,
    CASE
      WHEN status IS NULL THEN 'network_error'
      WHEN status <> 200 THEN 'http_error'
      WHEN j IS NULL THEN 'invalid_json'
      WHEN jt <> 'OBJECT' THEN 'bad_shape'
      WHEN cwt IS NULL OR cwt = 'NULL'
        OR (cwt = 'BOOLEAN' AND CAST(cw AS VARCHAR) = 'false')
        OR (cwt IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(cw AS DOUBLE) = 0)
        OR (cwt = 'VARCHAR' AND json_extract_string(j, '$.current_weather') = '')
        OR (cwt = 'OBJECT' AND len(json_keys(cw)) = 0)
        OR (cwt = 'ARRAY' AND json_array_length(cw) = 0) THEN 'no_current_weather'
      WHEN cwt <> 'OBJECT' OR NOT (json_exists(cw, '$.time') AND json_exists(cw, '$.temperature')
           AND json_exists(cw, '$.weathercode') AND json_exists(cw, '$.is_day')) THEN 'bad_shape'
      ELSE 'ok' END AS outcome
  FROM attempts_cw
), fetches AS (
  SELECT location_id, scheduled_at, COUNT(*) AS attempts,
    arg_min(outcome, (attempt, fetched_at, response_id)) AS first_outcome,
    arg_max(outcome, (attempt, fetched_at, response_id)) AS final_outcome
  FROM classified GROUP BY 1, 2
)"""

CLASSIFY_RESPONSES_SQL = "WITH " + CLASSIFIED_ATTEMPTS_CTE + "\nSELECT response_id, location_id, outcome FROM classified"

QUARANTINE_REJECTED_RESPONSES_SQL = "WITH " + CLASSIFIED_ATTEMPTS_CTE + r"""
SELECT response_id, location_id, scheduled_at, attempt, outcome, status, body, error
FROM classified WHERE outcome <> 'ok'"""

REFETCH_FAILED_RESPONSES_SQL = "WITH " + CLASSIFIED_ATTEMPTS_CTE + r"""
SELECT location_id, scheduled_at, attempts, first_outcome, final_outcome,
  first_outcome <> 'ok' AND final_outcome = 'ok' AS recovered
FROM fetches"""

RETRY_EFFECTIVENESS_SQL = "WITH " + CLASSIFIED_ATTEMPTS_CTE + r"""
SELECT first_outcome, COUNT(*) AS fetches, COUNT(*) FILTER (WHERE attempts > 1) AS retried,
  COUNT(*) FILTER (WHERE first_outcome <> 'ok' AND final_outcome = 'ok') AS recovered,
  CASE WHEN COUNT(*) FILTER (WHERE attempts > 1) > 0
       THEN COUNT(*) FILTER (WHERE first_outcome <> 'ok' AND final_outcome = 'ok')
            / COUNT(*) FILTER (WHERE attempts > 1) END AS recovery_rate
FROM fetches GROUP BY first_outcome"""

RESPONSE_OUTCOME_ROLLUP_SQL = "WITH " + CLASSIFIED_ATTEMPTS_CTE + r"""
SELECT CAST(timezone('UTC', scheduled_at) AS DATE) AS day, outcome, COUNT(*) AS attempts
FROM classified GROUP BY CUBE (1, 2)"""

LOCATION_ERROR_RATES_SQL = "WITH " + CLASSIFIED_ATTEMPTS_CTE + r"""
SELECT c.location_id, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE outcome <> 'ok') AS failed,
  COUNT(*) FILTER (WHERE outcome <> 'ok') / COUNT(*) AS failure_rate,
  c.location_id IN (SELECT location_id FROM locations) AS listed
FROM classified c GROUP BY c.location_id"""

TOP_FAILING_LOCATIONS_SQL = "WITH " + CLASSIFIED_ATTEMPTS_CTE + r""", f AS (
  SELECT location_id, COUNT(*) FILTER (WHERE outcome <> 'ok') AS failed, COUNT(*) AS attempts
  FROM classified GROUP BY 1 HAVING COUNT(*) FILTER (WHERE outcome <> 'ok') > 0
)
SELECT CAST(rank AS INTEGER) AS rank, location_id, failed, attempts FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY failed DESC, location_id) AS rank FROM f) WHERE rank <= 20"""

POLL_SLOT_COVERAGE_SQL = "WITH " + CLASSIFIED_ATTEMPTS_CTE + r""", s AS (
  SELECT location_id, COUNT(DISTINCT scheduled_at) AS polled,
    COUNT(DISTINCT scheduled_at) FILTER (WHERE outcome = 'ok') AS ok_slots
  FROM classified
  WHERE scheduled_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND scheduled_at < TIMESTAMPTZ '2026-05-30 00:00:00+00'
    AND date_trunc('hour', scheduled_at) = scheduled_at
  GROUP BY 1
)
SELECT l.location_id, COALESCE(s.polled, 0) AS polled, COALESCE(s.ok_slots, 0) AS ok_slots,
  COALESCE(s.ok_slots, 0) / 2160.0 AS coverage
FROM locations l LEFT JOIN s USING (location_id) WHERE l.enabled"""

# Accepted attempts with their typed fields.
ACCEPTED_OBSERVATIONS_CTE = CLASSIFIED_ATTEMPTS_CTE + r""", accepted AS (
  SELECT response_id, location_id, fetched_at AS "timestamp",
    CASE WHEN json_type(cw, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(cw, '$.temperature') AS DOUBLE) END AS temperature,
    CASE WHEN json_type(cw, '$.weathercode') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(cw, '$.weathercode') AS INTEGER) END AS weathercode,
    CASE WHEN json_type(cw, '$.is_day') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(cw, '$.is_day') AS INTEGER) END AS is_day,
    CASE WHEN json_type(cw, '$.time') = 'VARCHAR' THEN json_extract_string(cw, '$.time')
         WHEN json_type(cw, '$.time') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(cw, '$.time') AS VARCHAR)
         END AS raw_time
  FROM classified WHERE outcome = 'ok'
)"""

FILTER_STATUS_OK_SQL = r"""
SELECT response_id, location_id, scheduled_at, attempt, status FROM responses WHERE status = 200"""

FILTER_HAS_CURRENT_SQL = "WITH " + CLASSIFIED_ATTEMPTS_CTE + r"""
SELECT response_id, location_id, outcome FROM classified WHERE outcome IN ('ok', 'bad_shape') AND cwt IS NOT NULL"""

PROJECT_OBSERVATION_SQL = "WITH " + ACCEPTED_OBSERVATIONS_CTE + r"""
SELECT response_id, location_id, "timestamp", temperature, weathercode, is_day, raw_time FROM accepted"""

STAMP_INGEST_TIME_SQL = "WITH " + CLASSIFIED_ATTEMPTS_CTE + r"""
SELECT response_id, location_id, fetched_at AS "timestamp" FROM attempts"""
