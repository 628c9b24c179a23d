"""Observations of all places on one UTC clock."""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.fields import epoch_to_timestamp, ntz_epoch_seconds_in_zone, ntz_seconds
from isobar.functions.json_values import json_kind, object_text, parse_once
from isobar.operators.joins import join_places
from isobar.operators.messages import DEDUP_OBSERVATIONS_CTE
from isobar.operators.responses import CLASSIFIED_ATTEMPTS_CTE, classify

DAY = 86_400
#: Listed by Python among the zones, but without a clock of their own; ROC is an old name that Java does not know.
NO_CLOCK = {"Factory", "localtime"}
RENAMED = {"ROC": "Asia/Taipei"}


def listed_zones(locations: DataFrame) -> DataFrame:
    """location_id and zone of the places listed with an exact IANA zone name (the first by name if several)."""
    named = locations.where(F.col("timezone").isin(*sorted(available_timezones() - NO_CLOCK)))
    return named.groupBy("location_id").agg(F.min("timezone").alias("zone")).replace(RENAMED, subset="zone")


def echoed_offsets(responses: DataFrame) -> DataFrame:
    """location_id and offset_s of the places whose usable responses all name one and the same UTC offset.

    Offsets that are no whole number of seconds within a day are passed over.
    """
    accepted = classify(responses).where("outcome = 'ok'")
    echoed = parse_once(accepted, ["location_id"], F.from_json(object_text(F.col("body")), "utc_offset_seconds variant"))
    value = F.col("utc_offset_seconds")
    seconds = F.when(json_kind(value) == "integer", F.variant_get(value, "$", "bigint"))
    return (echoed.select("location_id", seconds.alias("offset_s")).where(F.col("offset_s").between(-DAY, DAY))
            .groupBy("location_id").agg(F.min("offset_s").alias("offset_s"), F.max("offset_s").alias("greatest"))
            .where("offset_s = greatest").drop("greatest"))


def observations_in_utc(obs: DataFrame, locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Every observation with the instant of its local time, and where the place's clock is known from.

    ``zone_source`` is listed (the place list names the zone), echoed (responses name the offset) or unknown;
    obs_utc is null for unknown. The places' clocks are joined over salts, so a busy place spreads over tasks.
    """
    clocks = listed_zones(locations).join(echoed_offsets(responses), "location_id", "full")
    rows = join_places(obs.select("location_id", "obs_time", "temperature", "weathercode", "is_day"), clocks)
    listed, echoed = F.col("zone").isNotNull(), F.col("offset_s").isNotNull()
    instant = (F.when(listed, epoch_to_timestamp(ntz_epoch_seconds_in_zone(F.col("obs_time"), F.col("zone"))))
               .when(echoed, F.timestamp_seconds(ntz_seconds(F.col("obs_time")) - F.col("offset_s"))))
    return rows.select("location_id", "obs_time", instant.alias("obs_utc"),
                       F.when(listed, "listed").when(echoed, "echoed").otherwise("unknown").alias("zone_source"),
                       "temperature", "weathercode", "is_day")


# ---------------------------------------------------------------------------
# Result SQL (DuckDB)

OBSERVATIONS_IN_UTC_SQL = "WITH " + DEDUP_OBSERVATIONS_CTE + ", " + CLASSIFIED_ATTEMPTS_CTE + r""", listed AS (
  SELECT location_id, MIN(timezone) AS zone FROM locations WHERE timezone IN (SELECT name FROM pg_timezone_names()) GROUP BY 1
), echoed AS (
  SELECT location_id, MIN(s) AS offset_s FROM (
    SELECT location_id, CASE WHEN json_type(j, '$.utc_offset_seconds') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract(j, '$.utc_offset_seconds') AS BIGINT) END AS s FROM classified WHERE outcome = 'ok')
  WHERE s BETWEEN -86400 AND 86400 GROUP BY 1 HAVING COUNT(DISTINCT s) = 1
)
SELECT location_id, obs_time,
  CASE WHEN zone IS NOT NULL THEN timezone(zone, obs_time) ELSE timezone('UTC', obs_time - to_seconds(offset_s)) END AS obs_utc,
  CASE WHEN zone IS NOT NULL THEN 'listed' WHEN offset_s IS NOT NULL THEN 'echoed' ELSE 'unknown' END AS zone_source,
  temperature, weathercode, is_day
FROM dedup LEFT JOIN listed USING (location_id) LEFT JOIN echoed USING (location_id)"""
