"""Aggregates over deduplicated observations: hourly and daily statistics, codes, samples.

Inputs are the rows of ``dedup_observations`` (one per place and local
observation time). Every job here is a grouped aggregation with map-side
partial aggregation, so no place's rows are ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.fields import (hour_of, is_finite_number, location_id_from_key,
                                     ntz_epoch_seconds_in_zone, utc_date)

WET_CODE_RANGES = ((51, 67), (71, 77), (80, 86), (95, 99))  # drizzle/rain, snow, showers, thunderstorm
from isobar.operators.messages import DEDUP_OBSERVATIONS_CTE as _D


def with_temperature(obs: DataFrame) -> DataFrame:
    """Observations whose temperature is neither null nor NaN."""
    return obs.where(is_finite_number(F.col("temperature")))


def hourly_temperature(obs: DataFrame) -> DataFrame:
    """Per place and local hour: count, min, max and mean temperature."""
    return (with_temperature(obs).groupBy("location_id", hour_of(F.col("obs_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("temperature").alias("min_temp"),
                 F.max("temperature").alias("max_temp"), F.avg("temperature").alias("mean_temp")))


def daily_temperature_summary(obs: DataFrame) -> DataFrame:
    """Per place and local date: observations, temperature count, min, max, mean."""
    t = F.when(is_finite_number(F.col("temperature")), F.col("temperature"))
    return (obs.groupBy("location_id", F.to_date("obs_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("observations"), F.count(t).alias("temp_n"),
                 F.min(t).alias("min_temp"), F.max(t).alias("max_temp"), F.avg(t).alias("mean_temp")))


def day_night_spread(obs: DataFrame) -> DataFrame:
    """Per place and local date: mean daytime minus mean night-time temperature."""
    rows = with_temperature(obs)
    day_t = F.when(F.col("is_day") == 1, F.col("temperature"))
    night_t = F.when(F.col("is_day") == 0, F.col("temperature"))
    return (rows.groupBy("location_id", F.to_date("obs_time").alias("day"))
            .agg(F.avg(day_t).alias("day_mean"), F.avg(night_t).alias("night_mean"))
            .where(F.col("day_mean").isNotNull() & F.col("night_mean").isNotNull())
            .withColumn("spread", F.col("day_mean") - F.col("night_mean")))


def weathercode_daily_mode(obs: DataFrame) -> DataFrame:
    """Per place and local date: the most frequent code (ties to the smaller code)."""
    counts = (obs.where(F.col("weathercode").isNotNull())
              .groupBy("location_id", F.to_date("obs_time").alias("day"), "weathercode")
              .agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("weathercode").alias("code")))
    return (counts.groupBy("location_id", "day")
            .agg(best.alias("best"), F.sum("n").alias("coded"))
            .select("location_id", "day", F.col("best.code").alias("mode_code"),
                    (-F.col("best.neg_n")).alias("mode_count"), F.col("coded").cast("bigint").alias("coded")))


def weathercode_frequency(obs: DataFrame) -> DataFrame:
    """Per place and code: count and share of the place's coded observations."""
    counts = (obs.where(F.col("weathercode").isNotNull())
              .groupBy("location_id", "weathercode").agg(F.count(F.lit(1)).alias("n")))
    per_loc = Window.partitionBy("location_id")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_loc))


def temperature_zscore_anomalies(obs: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from the place's monthly mean."""
    rows = with_temperature(obs).select(
        "location_id", "obs_time", "temperature",
        F.trunc(F.to_date("obs_time"), "month").alias("month"))
    stats = rows.groupBy("location_id", "month").agg(
        F.avg("temperature").alias("month_mean"), F.stddev_pop("temperature").alias("month_sd"))
    return (rows.join(stats, ["location_id", "month"])
            .where(F.col("month_sd") > 0)
            .withColumn("z", (F.col("temperature") - F.col("month_mean")) / F.col("month_sd"))
            .where(F.abs("z") > threshold)
            .select("location_id", "obs_time", "temperature", "month", "month_mean", "month_sd", "z"))


def frost_days_monthly(daily: DataFrame) -> DataFrame:
    """Per place and month: days with temperature data and frost days (min below 0)."""
    days = daily.where(F.col("temp_n") > 0)
    return (days.groupBy("location_id", F.trunc("day", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("days_observed"),
                 F.count(F.when(F.col("min_temp") < 0.0, 1)).alias("frost_days")))


def top_hottest_places_daily(daily: DataFrame, top: int = 10) -> DataFrame:
    """Per local date, the ``top`` places by daily maximum (ties by id).

    The rank filter over ``row_number`` is planned as a window group limit, so each
    task keeps only its top rows per day before the shuffle.
    """
    w = Window.partitionBy("day").orderBy(F.desc("max_temp"), F.asc("location_id"))
    return (daily.where(F.col("max_temp").isNotNull())
            .select("day", F.row_number().over(w).alias("rank"), "location_id", "max_temp")
            .where(F.col("rank") <= top))


def approx_temperature_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per place: exact count and approximate 10th, 50th and 90th temperature percentiles.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a place with a third of all rows costs no more memory.
    """
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    return (with_temperature(obs).groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("location_id", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def approx_distinct_reporting_places(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of the message time: HyperLogLog++ estimate of distinct reporting places."""
    rows = messages.select(utc_date(F.col("timestamp")).alias("day"),
                           location_id_from_key(F.col("key")).alias("location_id"))
    return (rows.where(F.col("location_id").isNotNull()).groupBy("day")
            .agg(F.approx_count_distinct("location_id", rsd).cast("double").alias("approx_places")))


def observation_sample(obs: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of observations, reproducible from the seed.

    Each row's draw is a hash of its key and the seed, so the sample does not
    depend on partitioning or row order, unlike a sequential sampler.
    """
    draw = F.xxhash64(F.lit(seed), "location_id", "obs_time").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return (obs.where(draw < fraction)
            .select("location_id", "obs_time", "temperature", "weathercode", "is_day", "timestamp"))


def observation_freshness(obs: DataFrame, locations: DataFrame, off_low_s: float = -900.0,
                          off_high_s: float = 7200.0) -> DataFrame:
    """Per place with a time zone: delay between observation instant and ingest, and off-clock count."""
    zones = locations.where(F.col("timezone").isNotNull()).select("location_id", "timezone")
    rows = (obs.where(is_finite_number(F.col("timestamp")))
            .join(zones, "location_id")
            .select("location_id",
                    (F.col("timestamp") - ntz_epoch_seconds_in_zone(F.col("obs_time"), F.col("timezone")))
                    .alias("delay_s")))
    off = F.when((F.col("delay_s") < off_low_s) | (F.col("delay_s") > off_high_s), 1)
    return rows.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("observations"), F.min("delay_s").alias("min_delay_s"),
        F.avg("delay_s").alias("mean_delay_s"), F.max("delay_s").alias("max_delay_s"),
        F.count(off).alias("off_clock"))


def location_last_seen(obs: DataFrame, keyed: DataFrame, locations: DataFrame) -> DataFrame:
    """Every listed place: observations, last observation time, last ingest and hours silent."""
    per_obs = obs.groupBy("location_id").agg(F.count(F.lit(1)).alias("observations"),
                                             F.max("obs_time").alias("last_obs_time"))
    ingest = (keyed.where(F.col("location_id").isNotNull() & F.col("obs_time").isNotNull()
                          & is_finite_number(F.col("timestamp")))
              .groupBy("location_id").agg(F.max("timestamp").alias("last_ingest")))
    newest = ingest.select(F.max("last_ingest")).scalar()
    return (locations.select("location_id")
            .join(per_obs, "location_id", "left").join(ingest, "location_id", "left")
            .select("location_id", F.coalesce("observations", F.lit(0)).alias("observations"),
                    "last_obs_time", "last_ingest",
                    ((newest - F.col("last_ingest")) / F.lit(3600.0)).alias("silent_hours")))


def poll_redundancy(keyed: DataFrame) -> DataFrame:
    """Per place: messages spent, distinct observations, and their ratio."""
    rows = keyed.where(F.col("location_id").isNotNull() & F.col("obs_time").isNotNull())
    per_time = rows.groupBy("location_id", "obs_time").agg(F.count(F.lit(1)).alias("n"))
    return (per_time.groupBy("location_id")
            .agg(F.sum("n").cast("bigint").alias("messages"), F.count(F.lit(1)).alias("observations"))
            .withColumn("ratio", F.col("messages") / F.col("observations")))


def daily_coverage(times: DataFrame, slots_per_day: int = 96) -> DataFrame:
    """Per place and local date: distinct quarter-hour slots reported and their share of the day.

    ``times`` holds distinct (location_id, obs_time) rows, so a row count is the slot count.
    """
    slot = times.where(F.minute("obs_time").isin(0, 15, 30, 45))
    return (slot.groupBy("location_id", F.to_date("obs_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("slots"))
            .withColumn("coverage", F.col("slots") / F.lit(float(slots_per_day))))


def is_wet_code(code):
    cond = F.lit(False)
    for lo, hi in WET_CODE_RANGES:
        cond = cond | code.between(lo, hi)
    return cond


# ---------------------------------------------------------------------------
# Result SQL (DuckDB) over the deduplicated observations of the stored topic.

HOURLY_TEMPERATURE_CTE = _D + r""", hourly AS (
  SELECT location_id, date_trunc('hour', obs_time) AS hour, COUNT(*) AS n, MIN(temperature) AS min_temp,
    MAX(temperature) AS max_temp, AVG(temperature) AS mean_temp
  FROM obs_temp GROUP BY 1, 2
)"""

DAILY_SUMMARY_CTE = _D + r""", daily AS (
  SELECT location_id, CAST(obs_time AS DATE) AS day, COUNT(*) AS observations,
    COUNT(*) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature)) AS temp_n,
    MIN(temperature) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature)) AS min_temp,
    MAX(temperature) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature)) AS max_temp,
    AVG(temperature) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature)) AS mean_temp
  FROM dedup GROUP BY 1, 2
)"""

HOURLY_TEMPERATURE_SQL = "WITH " + HOURLY_TEMPERATURE_CTE + "\nSELECT * FROM hourly"

DAILY_TEMPERATURE_SUMMARY_SQL = "WITH " + DAILY_SUMMARY_CTE + "\nSELECT * FROM daily"

DAY_NIGHT_SPREAD_SQL = "WITH " + _D + r"""
SELECT location_id, day, day_mean, night_mean, day_mean - night_mean AS spread FROM (
  SELECT location_id, CAST(obs_time AS DATE) AS day,
    AVG(temperature) FILTER (WHERE is_day = 1) AS day_mean, AVG(temperature) FILTER (WHERE is_day = 0) AS night_mean
  FROM obs_temp GROUP BY 1, 2)
WHERE day_mean IS NOT NULL AND night_mean IS NOT NULL"""

WEATHERCODE_DAILY_MODE_SQL = "WITH " + _D + r""", c AS (
  SELECT location_id, CAST(obs_time AS DATE) AS day, weathercode, COUNT(*) AS n
  FROM dedup WHERE weathercode IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY location_id, day ORDER BY n DESC, weathercode) AS rk,
    SUM(n) OVER (PARTITION BY location_id, day) AS coded FROM c
)
SELECT location_id, day, weathercode AS mode_code, n AS mode_count, CAST(coded AS BIGINT) AS coded FROM r WHERE rk = 1"""

WEATHERCODE_FREQUENCY_SQL = "WITH " + _D + r""", c AS (
  SELECT location_id, weathercode, COUNT(*) AS n FROM dedup WHERE weathercode IS NOT NULL GROUP BY 1, 2
)
SELECT location_id, weathercode, n, n / SUM(n) OVER (PARTITION BY location_id) AS share FROM c"""

TEMPERATURE_ZSCORE_ANOMALIES_SQL = "WITH " + _D + r""", m AS (
  SELECT location_id, obs_time, temperature, CAST(date_trunc('month', obs_time) AS DATE) AS month FROM obs_temp
), s AS (
  SELECT location_id, month, AVG(temperature) AS month_mean, STDDEV_POP(temperature) AS month_sd FROM m GROUP BY 1, 2
)
SELECT m.location_id, m.obs_time, m.temperature, m.month, s.month_mean, s.month_sd,
  (m.temperature - s.month_mean) / s.month_sd AS z
FROM m JOIN s USING (location_id, month)
WHERE s.month_sd > 0 AND abs((m.temperature - s.month_mean) / s.month_sd) > 3"""

FROST_DAYS_MONTHLY_SQL = "WITH " + DAILY_SUMMARY_CTE + r"""
SELECT location_id, CAST(date_trunc('month', day) AS DATE) AS month, COUNT(*) AS days_observed,
  COUNT(*) FILTER (WHERE min_temp < 0.0) AS frost_days
FROM daily WHERE temp_n > 0 GROUP BY 1, 2"""

TOP_HOTTEST_PLACES_DAILY_SQL = "WITH " + DAILY_SUMMARY_CTE + r"""
SELECT day, CAST(rank AS INTEGER) AS rank, location_id, max_temp FROM (
  SELECT day, location_id, max_temp,
    ROW_NUMBER() OVER (PARTITION BY day ORDER BY max_temp DESC, location_id) AS rank
  FROM daily WHERE max_temp IS NOT NULL)
WHERE rank <= 10"""

OBSERVATION_FRESHNESS_SQL = "WITH " + _D + r""", d AS (
  SELECT o.location_id, o."timestamp" - epoch(timezone(l.timezone, o.obs_time)) AS delay_s
  FROM dedup o JOIN locations l USING (location_id)
  WHERE l.timezone IS NOT NULL AND o."timestamp" IS NOT NULL AND NOT isnan(o."timestamp")
)
SELECT location_id, COUNT(*) AS observations, MIN(delay_s) AS min_delay_s, AVG(delay_s) AS mean_delay_s,
  MAX(delay_s) AS max_delay_s, COUNT(*) FILTER (WHERE delay_s < -900 OR delay_s > 7200) AS off_clock
FROM d GROUP BY location_id"""

LOCATION_LAST_SEEN_SQL = "WITH " + _D + r""", o AS (
  SELECT location_id, COUNT(*) AS observations, MAX(obs_time) AS last_obs_time FROM dedup GROUP BY 1
), i AS (
  SELECT location_id, MAX("timestamp") AS last_ingest FROM keyed
  WHERE location_id IS NOT NULL AND obs_time IS NOT NULL AND "timestamp" IS NOT NULL AND NOT isnan("timestamp")
  GROUP BY 1
)
SELECT l.location_id, COALESCE(o.observations, 0) AS observations, o.last_obs_time, i.last_ingest,
  ((SELECT MAX(last_ingest) FROM i) - i.last_ingest) / 3600.0 AS silent_hours
FROM locations l LEFT JOIN o USING (location_id) LEFT JOIN i USING (location_id)"""

POLL_REDUNDANCY_SQL = "WITH " + _D + r"""
SELECT location_id, COUNT(*) AS messages, COUNT(DISTINCT obs_time) AS observations,
  COUNT(*) / COUNT(DISTINCT obs_time) AS ratio
FROM keyed WHERE location_id IS NOT NULL AND obs_time IS NOT NULL GROUP BY location_id"""

DAILY_COVERAGE_SQL = "WITH " + _D + r"""
SELECT location_id, CAST(obs_time AS DATE) AS day, COUNT(DISTINCT obs_time) AS slots,
  COUNT(DISTINCT obs_time) / 96.0 AS coverage
FROM times WHERE minute(obs_time) IN (0, 15, 30, 45) GROUP BY 1, 2"""

LATEST_OBSERVATION_PER_LOCATION_SQL = "WITH " + _D + r"""
SELECT location_id, obs_time, temperature, weathercode, is_day, "timestamp" FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY location_id ORDER BY obs_time DESC) AS rk FROM dedup)
WHERE rk = 1"""
