"""Hourly forecasts that come with some API responses: how good they were, and what they can fill in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.fields import hour_of, is_finite_number, ntz_seconds, obs_time_from_raw
from isobar.functions.json_values import as_double, json_kind, object_text, parse_once
from isobar.operators.messages import DEDUP_OBSERVATIONS_CTE
from isobar.operators.observations import with_temperature
from isobar.operators.responses import CLASSIFIED_ATTEMPTS_CTE, classify

_LISTS = "hourly struct<time array<variant>, temperature_2m array<variant>>"


def hourly_values(responses: DataFrame) -> DataFrame:
    """The hourly values of every distinct usable attempt: one row for each position that both lists have.

    response_id, location_id, fetched_at, issue_time (the attempt's own observation time), position, time and
    temperature. Times that are not yyyy-MM-ddTHH:mm and values that are no finite number are left out.
    """
    accepted = classify(responses).where("outcome = 'ok'")
    kept = ["response_id", "location_id", "fetched_at", "current"]
    lists = parse_once(accepted, kept, F.from_json(object_text(F.col("body")), _LISTS)).where("hourly is not null")
    issued = F.variant_get("current", "$.time", "variant")
    pairs = lists.select("response_id", "location_id", "fetched_at", issued.alias("issued"),
                         F.least(F.size("hourly.time"), F.size("hourly.temperature_2m")).alias("length"),
                         F.posexplode(F.arrays_zip("hourly.time", "hourly.temperature_2m")).alias("position", "pair"))

    def local_time(value):
        return obs_time_from_raw(F.when(json_kind(value) == "string", F.variant_get(value, "$", "string")))

    value = F.col("pair.temperature_2m")
    return (pairs.where("position < length")
            .select("response_id", "location_id", "fetched_at", local_time(F.col("issued")).alias("issue_time"), "position",
                    local_time(F.col("pair.time")).alias("time"), as_double(value, json_kind(value)).alias("temperature"))
            .where(F.col("time").isNotNull() & is_finite_number(F.col("temperature"))).dropDuplicates(["response_id", "position"]))


def forecasts(hourly: DataFrame) -> DataFrame:
    """The hourly values for times after their issue, with the whole hours between (``lead_hours``)."""
    ahead = ntz_seconds(F.col("time")) - ntz_seconds(F.col("issue_time"))
    return hourly.where("time > issue_time").withColumn("lead_hours", F.floor(ahead / 3600).cast("int"))


def forecast_errors_by_lead(issued: DataFrame, obs: DataFrame) -> DataFrame:
    """Mean absolute error of forecasts by lead time, over those with an observation of the same place and time."""
    seen = with_temperature(obs).select("location_id", F.col("obs_time").alias("time"), F.col("temperature").alias("observed"))
    return (issued.join(seen, ["location_id", "time"]).groupBy("lead_hours")
            .agg(F.count("*").alias("forecasts"), F.avg(F.abs(F.col("temperature") - F.col("observed"))).alias("mean_abs_error"),
                 F.avg("temperature").alias("mean_forecast"), F.avg("observed").alias("mean_observed")))


def corrected_forecasts(issued: DataFrame, obs: DataFrame, cutoff: str = "2026-05-12 00:00:00", prior: float = 5.0) -> DataFrame:
    """Forecasts issued from ``cutoff`` on, less the mean error that earlier forecasts had at their hour of the day.

    Errors are learned only from forecasts and observations for times before the cut-off (local times as written).
    ``prior`` counts as so many errors of zero, so hours with few errors change little. ``observed`` is what was measured
    at the forecast time, null if nothing was. The table of errors has one row for each hour of the day.
    """
    start = F.lit(cutoff).cast("timestamp_ntz")
    seen = with_temperature(obs).select("location_id", F.col("obs_time").alias("time"), F.col("temperature").alias("observed"))
    rows = issued.join(seen, ["location_id", "time"], "left").withColumn("hour", F.hour("time"))
    error = F.col("temperature") - F.col("observed")
    learned = (rows.where((F.col("time") < start) & (F.abs(error) < float("inf"))).groupBy("hour")
               .agg((F.sum(error) / (F.count("*") + prior)).alias("usual_error")))
    corrected = F.col("temperature") - F.coalesce("usual_error", F.lit(0.0))
    return (rows.where(F.col("issue_time") >= start).join(F.broadcast(learned), "hour", "left")
            .select("response_id", "position", "location_id", "issue_time", F.col("time").alias("forecast_time"),
                    F.col("temperature").alias("forecast"), corrected.alias("corrected"), "observed"))


def missed_hours(hourly: DataFrame, measured: DataFrame) -> DataFrame:
    """A temperature for every hour between a place's first and last measured one that only API responses have.

    ``measured`` has the places' measured hours. The value comes from the last fetched attempt (ties by greatest
    response_id), and of its values in that hour from the earliest.
    """
    latest = F.struct(F.when(~F.isnan("fetched_at"), F.col("fetched_at")), "response_id", (-ntz_seconds(F.col("time"))).alias("t"),
                      (-F.col("position")).alias("p"), "temperature", "fetched_at")
    offered = (hourly.groupBy("location_id", hour_of(F.col("time")).alias("hour")).agg(F.max(latest).alias("r"))
               .join(measured.select("location_id", "hour"), ["location_id", "hour"], "left_anti"))
    spans = measured.groupBy("location_id").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    return (offered.join(spans, "location_id").where("hour > first and hour < last")
            .select("location_id", "hour", "r.temperature", "r.response_id", "r.fetched_at"))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB)

_TIME = "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST(replace({0}, 'T', ' ') AS TIMESTAMP) END"

_HOURLY_CTE = DEDUP_OBSERVATIONS_CTE + ", " + CLASSIFIED_ATTEMPTS_CTE + r""", lists AS (
  SELECT response_id, location_id, fetched_at, json_extract_string(cw, '$.time') AS issued,
    json_extract(j, '$.hourly.time') AS times, json_extract(j, '$.hourly.temperature_2m') AS temps
  FROM classified WHERE outcome = 'ok' AND json_type(j, '$.hourly.time') = 'ARRAY' AND json_type(j, '$.hourly.temperature_2m') = 'ARRAY'
), pairs AS (
  SELECT *, unnest(range(CAST(least(json_array_length(times), json_array_length(temps)) AS BIGINT))) AS position FROM lists
), texts AS (
  SELECT response_id, location_id, fetched_at, position, issued, json_extract_string(times, '$[' || position || ']') AS valid,
    CASE WHEN json_type(temps, '$[' || position || ']') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(temps, '$[' || position || ']') AS DOUBLE) END AS temperature
  FROM pairs
), hourly AS (
  SELECT *, """ + _TIME.format("issued") + " AS issue_time, " + _TIME.format("valid") + r""" AS time FROM texts
)"""

FORECAST_ERRORS_BY_LEAD_SQL = "WITH " + _HOURLY_CTE + r"""
SELECT CAST(floor((epoch(h.time) - epoch(issue_time)) / 3600) AS INTEGER) AS lead_hours, COUNT(*) AS forecasts,
  AVG(abs(h.temperature - o.temperature)) AS mean_abs_error, AVG(h.temperature) AS mean_forecast, AVG(o.temperature) AS mean_observed
FROM hourly h JOIN obs_temp o ON o.location_id = h.location_id AND o.obs_time = h.time
WHERE h.time > issue_time AND h.temperature IS NOT NULL GROUP BY 1"""

BACKFILL_MISSED_HOURS_SQL = "WITH " + _HOURLY_CTE + r""", measured AS (
  SELECT DISTINCT location_id, date_trunc('hour', obs_time) AS hour FROM obs_temp
), spans AS (
  SELECT location_id, MIN(hour) AS first, MAX(hour) AS last FROM measured GROUP BY 1
), offered AS (
  SELECT *, date_trunc('hour', time) AS hour,
    ROW_NUMBER() OVER (PARTITION BY location_id, date_trunc('hour', time) ORDER BY fetched_at DESC, response_id DESC, time, position) AS rk
  FROM hourly WHERE time IS NOT NULL AND temperature IS NOT NULL
)
SELECT location_id, hour, temperature, response_id, fetched_at
FROM offered JOIN spans USING (location_id) ANTI JOIN measured USING (location_id, hour)
WHERE rk = 1 AND hour > first AND hour < last"""
