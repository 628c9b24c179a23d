"""Wind at each place, from the fields that API responses carry beside the observation record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.json_values import as_double, json_kind
from isobar.operators.responses import CLASSIFIED_ATTEMPTS_CTE, classify

#: Directions that the wind blows from, clockwise from north in steps of 45 degrees.
SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def wind_readings(responses: DataFrame) -> DataFrame:
    """location_id, time, speed and direction: one reading for each place and local time text.

    Only usable attempts with a text time, a speed of at least 0 and a direction from 0 to 360 count. Of several
    attempts for one reading the first fetched one is taken, ties by response_id; a missing fetch time comes last.
    A current_weather object that repeats a key has no wind fields.
    """
    accepted = classify(responses).where("outcome = 'ok'")
    fields = {"time": "time", "speed": "windspeed", "direction": "winddirection"}
    values = accepted.select("response_id", "location_id", "fetched_at", *[
        F.variant_get("current", f"$.{key}", "variant").alias(name) for name, key in fields.items()])
    speed, direction = (as_double(F.col(name), json_kind(F.col(name))) for name in ("speed", "direction"))
    typed = values.select("response_id", "location_id", "fetched_at", speed.alias("speed"), direction.alias("direction"),
                          F.when(json_kind(F.col("time")) == "string", F.variant_get("time", "$", "string")).alias("time"))
    usable = typed.where("time is not null and speed >= 0 and speed < double('infinity') and direction between 0 and 360")
    first = F.struct(F.col("fetched_at").isNull(), "fetched_at", "response_id")
    return (usable.groupBy("location_id", "time").agg(F.min_by(F.struct("speed", "direction"), first).alias("r"))
            .select("location_id", "time", "r.speed", "r.direction"))


def wind_rose(readings: DataFrame) -> DataFrame:
    """Readings, their share and the mean and greatest speed for each place and sector; without wind the sector is calm.

    A direction midway between two sectors belongs to the next one clockwise.
    """
    nearest = F.floor(F.pmod(F.col("direction") + 22.5, F.lit(360.0)) / 45).cast("int") + 1
    sector = F.when(F.col("speed") == 0, "calm").otherwise(F.element_at(F.array(*map(F.lit, SECTORS)), nearest))
    counted = (readings.groupBy("location_id", sector.alias("sector"))
               .agg(F.count("*").alias("readings"), F.avg("speed").alias("mean_speed"), F.max("speed").alias("max_speed")))
    share = F.col("readings") / F.sum("readings").over(Window.partitionBy("location_id"))
    return counted.select("location_id", "sector", "readings", share.alias("share"), "mean_speed", "max_speed")


# ---------------------------------------------------------------------------
# Result SQL (DuckDB)

WIND_ROSE_SQL = "WITH " + CLASSIFIED_ATTEMPTS_CTE + r""", fields AS (
  SELECT response_id, location_id, fetched_at,
    CASE WHEN json_type(cw, '$.time') = 'VARCHAR' THEN json_extract_string(cw, '$.time') END AS time,
    CASE WHEN json_type(cw, '$.windspeed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(cw, '$.windspeed') AS DOUBLE) END AS speed,
    CASE WHEN json_type(cw, '$.winddirection') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(cw, '$.winddirection') AS DOUBLE) END AS direction
  FROM classified WHERE outcome = 'ok'
), readings AS (
  SELECT *, CASE WHEN speed = 0 THEN 'calm'
    ELSE ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][CAST(floor((direction + 22.5) / 45) AS INTEGER) % 8 + 1] END AS sector
  FROM fields WHERE time IS NOT NULL AND speed >= 0 AND direction BETWEEN 0 AND 360
  QUALIFY ROW_NUMBER() OVER (PARTITION BY location_id, time ORDER BY fetched_at NULLS LAST, response_id) = 1
)
SELECT location_id, sector, COUNT(*) AS readings, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY location_id) AS share,
  AVG(speed) AS mean_speed, MAX(speed) AS max_speed
FROM readings GROUP BY 1, 2"""
