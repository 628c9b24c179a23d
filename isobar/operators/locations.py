"""The place list: validation, request URLs, duplicate registrations and spatial jobs.

Spatial neighbours are found with an equi-join on a 3-D grid: each place's
point on the unit sphere falls in a cube cell whose side is the chord of the
search radius, so every neighbour lies in the same or one of the 26 adjacent
cells. Candidate pairs come only from nearby cells (no cross join), the grid
has no seams at the poles or the antimeridian, and the exact great-circle
test then keeps the true neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.operators.graph import connected_components
from isobar.functions.coords import (canonical_decimal, chord_for_km, coordinate_status, form_encode,
                                     haversine_km, strip_blanks, unit_vector)
from isobar.functions.fields import is_finite_number

DEFAULT_BASE_URL = "https://weather-api.invalid/v1/forecast"
from isobar.operators.messages import DEDUP_OBSERVATIONS_CTE
from isobar.operators.observations import HOURLY_TEMPERATURE_CTE


def validate_locations(locations: DataFrame) -> DataFrame:
    """Coordinate status of every place, with typed lat/lon when usable."""
    lat_t, lon_t = strip_blanks(F.col("latitude")), strip_blanks(F.col("longitude"))
    status = coordinate_status(lat_t, lon_t)
    ok = status == "ok"
    return locations.select(
        "location_id", strip_blanks(F.col("name")).alias("name"),
        F.when(ok, lat_t.cast("double")).alias("lat"), F.when(ok, lon_t.cast("double")).alias("lon"),
        "timezone", "enabled", status.alias("status"))


def usable_places(locations: DataFrame) -> DataFrame:
    """location_id, lat, lon of places whose coordinates validate."""
    return validate_locations(locations).where(F.col("status") == "ok").select("location_id", "lat", "lon")


def build_request_urls(locations: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The current-weather request URL of each place, or the reason it cannot be polled."""
    lat_t, lon_t = strip_blanks(F.col("latitude")), strip_blanks(F.col("longitude"))
    reason = (F.when(~F.col("enabled"), "disabled")
              .when(coordinate_status(lat_t, lon_t) != "ok", "bad_coordinates"))
    tz_t = strip_blanks(F.col("timezone"))
    query = F.concat(
        F.lit("?latitude="), form_encode(lat_t), F.lit("&longitude="), form_encode(lon_t),
        F.lit("&current_weather=True"),
        F.when(tz_t.isNotNull(), F.concat(F.lit("&timezone="), form_encode(tz_t))).otherwise(F.lit("")))
    url = F.when(reason.isNull(), F.concat(F.lit(base_url), query))
    return locations.select("location_id", url.alias("url"), reason.alias("reason"))


def duplicate_locations(locations: DataFrame) -> DataFrame:
    """Places sharing numerically equal coordinates, with the group's smallest id as canonical.

    A grouped aggregate joined back on the coordinate key: a coordinate shared by
    very many places is combined map-side instead of landing in one window task.
    """
    lat_t, lon_t = strip_blanks(F.col("latitude")), strip_blanks(F.col("longitude"))
    valid = (locations.where(coordinate_status(lat_t, lon_t) == "ok")
             .select("location_id", canonical_decimal(lat_t).alias("lat_k"),
                     canonical_decimal(lon_t).alias("lon_k")))
    groups = (valid.groupBy("lat_k", "lon_k")
              .agg(F.min("location_id").alias("canonical_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return valid.join(groups, ["lat_k", "lon_k"]).select("location_id", "canonical_id", "group_size")


def _grid(places: DataFrame, radius_km: float) -> DataFrame:
    side = chord_for_km(radius_km)
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    return places.select("*", F.floor(x / side).alias("cx"), F.floor(y / side).alias("cy"),
                         F.floor(z / side).alias("cz"))


def neighbor_pairs(places: DataFrame, radius_km: float) -> DataFrame:
    """(a, b) for distinct places within ``radius_km`` of each other, both directions.

    ``places`` has location_id, lat, lon. One side is replicated into the 27 cells
    around it; the join on cell keys yields only nearby candidates.
    """
    grid = _grid(places, radius_km)
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    probe = (grid.select(F.col("location_id").alias("a"), F.col("lat").alias("a_lat"),
                         F.col("lon").alias("a_lon"), "cx", "cy", "cz")
             .withColumn("dx", F.explode(offsets)).withColumn("dy", F.explode(offsets))
             .withColumn("dz", F.explode(offsets))
             .select("a", "a_lat", "a_lon", (F.col("cx") + F.col("dx")).alias("cx"),
                     (F.col("cy") + F.col("dy")).alias("cy"), (F.col("cz") + F.col("dz")).alias("cz")))
    build = grid.select(F.col("location_id").alias("b"), F.col("lat").alias("b_lat"),
                        F.col("lon").alias("b_lon"), "cx", "cy", "cz")
    pairs = probe.join(build, ["cx", "cy", "cz"]).where(F.col("a") != F.col("b"))
    dist = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    return pairs.where(dist <= radius_km).select("a", "b", dist.alias("km"))


def grid_cell_daily_mean(obs: DataFrame, locations: DataFrame) -> DataFrame:
    """Daily mean temperature per one-degree cell, pooling the cell's valid places."""
    cells = usable_places(locations).select(
        "location_id", F.floor("lat").cast("int").alias("cell_lat"), F.floor("lon").cast("int").alias("cell_lon"))
    rows = obs.where(is_finite_number(F.col("temperature"))).join(cells, "location_id")
    per_place = (rows.groupBy("cell_lat", "cell_lon", F.to_date("obs_time").alias("day"), "location_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("total")))
    return (per_place.groupBy("cell_lat", "cell_lon", "day")
            .agg(F.count(F.lit(1)).alias("places"), F.sum("n").cast("bigint").alias("observations"),
                 (F.sum("total") / F.sum("n")).alias("mean_temp")))


def neighbor_outliers(hourly: DataFrame, locations: DataFrame, radius_km: float = 50.0,
                      min_neighbors: int = 2, max_diff: float = 10.0) -> DataFrame:
    """Hourly means that differ by more than ``max_diff`` from the plain mean of nearby places' means."""
    pairs = neighbor_pairs(usable_places(locations), radius_km).select("a", "b")
    means = hourly.select("location_id", "hour", "mean_temp")
    valid = usable_places(locations).select("location_id")
    mine = means.join(valid, "location_id")
    theirs = (pairs.join(means.withColumnRenamed("location_id", "b"), "b")
              .groupBy(F.col("a").alias("location_id"), "hour")
              .agg(F.count(F.lit(1)).alias("neighbors"), F.avg("mean_temp").alias("neighbor_mean")))
    return (mine.join(theirs, ["location_id", "hour"])
            .where(F.col("neighbors") >= min_neighbors)
            .withColumn("diff", F.col("mean_temp") - F.col("neighbor_mean"))
            .where(F.abs("diff") > max_diff)
            .select("location_id", "hour", "mean_temp", "neighbors", "neighbor_mean", "diff"))


def nearby_location_components(locations: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Places chained by distances of at most ``radius_km``; one row per place in a component of 2+."""
    pairs = neighbor_pairs(usable_places(locations), radius_km).select("a", "b")
    comps = connected_components(pairs)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("location_id"), F.col("component").alias("component_id"), "size"))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB). Neighbour searches here compare every pair of places,
# which is fine for a check over a small place list and is exactly what the
# grid join above avoids at scale.

VALIDATED_LOCATIONS_CTE = r"""
loc_trim AS (
  SELECT location_id, name, timezone, enabled,
    regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS lat_t, regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS lon_t
  FROM locations
), loc_status AS (
  SELECT *,
    CASE WHEN lat_t IS NULL OR lat_t = '' OR lon_t IS NULL OR lon_t = '' THEN 'missing_coordinate'
         WHEN NOT regexp_full_match(lat_t, '[+-]?[0-9]+(\.[0-9]+)?')
           OR NOT regexp_full_match(lon_t, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
         WHEN abs(CAST(lat_t AS DOUBLE)) > 90 OR abs(CAST(lon_t AS DOUBLE)) > 180 THEN 'out_of_range'
         ELSE 'ok' END AS status
  FROM loc_trim
), places AS (
  SELECT location_id, CAST(lat_t AS DOUBLE) AS lat, CAST(lon_t AS DOUBLE) AS lon FROM loc_status WHERE status = 'ok'
)"""

VALIDATE_LOCATIONS_SQL = "WITH " + VALIDATED_LOCATIONS_CTE + r"""
SELECT location_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
  CASE WHEN status = 'ok' THEN CAST(lat_t AS DOUBLE) END AS lat,
  CASE WHEN status = 'ok' THEN CAST(lon_t AS DOUBLE) END AS lon,
  timezone, enabled, status
FROM loc_status"""

BUILD_REQUEST_URLS_SQL = "WITH " + VALIDATED_LOCATIONS_CTE + r"""
SELECT location_id,
  CASE WHEN enabled AND status = 'ok' THEN
    'https://weather-api.invalid/v1/forecast?latitude=' || url_encode(lat_t) || '&longitude=' || url_encode(lon_t)
    || '&current_weather=True'
    || COALESCE('&timezone=' || url_encode(regexp_replace(timezone, '^\s+|\s+$', '', 'g')), '') END AS url,
  CASE WHEN NOT enabled THEN 'disabled' WHEN status <> 'ok' THEN 'bad_coordinates' END AS reason
FROM loc_status"""

DUPLICATE_LOCATIONS_SQL = "WITH " + VALIDATED_LOCATIONS_CTE + r""", k AS (
  SELECT location_id, CAST(lat_t AS DECIMAL(38, 30)) AS la, CAST(lon_t AS DECIMAL(38, 30)) AS lo
  FROM loc_status WHERE status = 'ok'
), g AS (
  SELECT location_id, MIN(location_id) OVER (PARTITION BY la, lo) AS canonical_id,
    COUNT(*) OVER (PARTITION BY la, lo) AS group_size FROM k
)
SELECT location_id, canonical_id, group_size FROM g WHERE group_size >= 2"""

_HAVERSINE = ("2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + "
              "cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))")

NEARBY_LOCATION_COMPONENTS_SQL = "WITH RECURSIVE " + VALIDATED_LOCATIONS_CTE + f""", edges AS (
  SELECT a.location_id AS a, b.location_id AS b FROM places a JOIN places b ON a.location_id <> b.location_id
  WHERE {_HAVERSINE} <= 1.0
), reach(node, other) AS (
  SELECT DISTINCT a, a FROM edges
  UNION
  SELECT r.node, e.b FROM reach r JOIN edges e ON r.other = e.a
), comp AS (
  SELECT node AS location_id, MIN(other) AS component_id FROM reach GROUP BY node
)
SELECT location_id, component_id, COUNT(*) OVER (PARTITION BY component_id) AS size FROM comp"""

GRID_CELL_DAILY_MEAN_SQL = "WITH " + DEDUP_OBSERVATIONS_CTE + ", " + VALIDATED_LOCATIONS_CTE + r"""
SELECT CAST(floor(p.lat) AS INTEGER) AS cell_lat, CAST(floor(p.lon) AS INTEGER) AS cell_lon,
  CAST(o.obs_time AS DATE) AS day, COUNT(DISTINCT o.location_id) AS places, COUNT(*) AS observations,
  AVG(o.temperature) AS mean_temp
FROM obs_temp o JOIN places p USING (location_id) GROUP BY 1, 2, 3"""

NEIGHBOR_OUTLIERS_SQL = "WITH " + HOURLY_TEMPERATURE_CTE + ", " + VALIDATED_LOCATIONS_CTE + f""", pairs AS (
  SELECT a.location_id AS a, b.location_id AS b FROM places a JOIN places b ON a.location_id <> b.location_id
  WHERE {_HAVERSINE} <= 50.0
), nb AS (
  SELECT p.a AS location_id, h.hour, COUNT(*) AS neighbors, AVG(h.mean_temp) AS neighbor_mean
  FROM pairs p JOIN hourly h ON h.location_id = p.b GROUP BY 1, 2
)
SELECT h.location_id, h.hour, h.mean_temp, nb.neighbors, nb.neighbor_mean, h.mean_temp - nb.neighbor_mean AS diff
FROM hourly h JOIN nb USING (location_id, hour) JOIN places USING (location_id)
WHERE nb.neighbors >= 2 AND abs(h.mean_temp - nb.neighbor_mean) > 10.0"""
