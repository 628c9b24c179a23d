"""Per-place sequence analysis over observation time: lags, runs, gaps and rolling means.

Each place's series is cut into day buckets. Windows run per (place, day), so a
place with a large share of all observations still spreads over as many tasks
as it has days. What crosses a day boundary comes from small per-day summaries:

* the previous row of a day's first row is the last row of the place's previous
  non-empty day (``with_previous``), and symmetrically for the next row;
* a run's number is the count of run starts in earlier days plus the running
  count within the day (``label_runs``), so a run spanning days gets one id;
* a 24-hour rolling window sees the day itself plus the previous day's rows as
  context (``rolling_24h_mean``).

The per-day summaries hold one row per place and day and are windowed per place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.fields import ntz_from_seconds, ntz_seconds
from isobar.operators.observations import is_wet_code, with_temperature
from isobar.operators.messages import DEDUP_OBSERVATIONS_CTE as _D
from isobar.operators.observations import DAILY_SUMMARY_CTE as _DAILY
from isobar.operators.observations import HOURLY_TEMPERATURE_CTE as _HOURLY

KEY = "location_id"


def _bucketed(df: DataFrame, order: str) -> DataFrame:
    return df.withColumn("_b", F.to_date(order))


def with_neighbor(df: DataFrame, order: str, cols: list[str], direction: str = "previous",
                  key: str = KEY, prefix: str | None = None) -> DataFrame:
    """Add the previous (or next) row's ``cols`` in ``order`` within each ``key``, as ``prev_<c>``/``next_<c>``."""
    prefix = prefix or ("prev_" if direction == "previous" else "next_")
    ascending = direction == "previous"
    b = _bucketed(df, order)
    sort = F.col(order).asc() if ascending else F.col(order).desc()
    w = Window.partitionBy(key, "_b").orderBy(sort)
    local = b.select("*", F.row_number().over(w).alias("_rn"), *[F.lag(c).over(w).alias(f"_n_{c}") for c in cols])
    edge = F.max_by if ascending else F.min_by
    per_day = b.groupBy(key, "_b").agg(edge(F.struct(*cols), F.col(order)).alias("_edge"))
    day_order = F.col("_b").asc() if ascending else F.col("_b").desc()
    carry = per_day.select(key, "_b", F.lag("_edge").over(Window.partitionBy(key).orderBy(day_order)).alias("_carry"))
    joined = local.join(carry, [key, "_b"], "left")
    neighbor = [F.when(F.col("_rn") == 1, F.col("_carry")[c]).otherwise(F.col(f"_n_{c}")).alias(f"{prefix}{c}")
                for c in cols]
    return joined.select(*df.columns, *neighbor)


def label_runs(df: DataFrame, order: str, starts: Column, key: str = KEY) -> DataFrame:
    """Add ``run_id``: the number of run starts (``starts`` true) up to and including each row, per ``key``."""
    b = _bucketed(df, order).withColumn("_s", starts.cast("int"))
    w = Window.partitionBy(key, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("_cum", F.sum("_s").over(w))
    per_day = b.groupBy(key, "_b").agg(F.sum("_s").alias("_n"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(key, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, [key, "_b"]).withColumn("run_id", F.col("_off") + F.col("_cum"))
            .drop("_b", "_s", "_cum", "_off"))


def temperature_spikes(obs: DataFrame, max_gap_minutes: int = 60, min_jump: float = 8.0) -> DataFrame:
    """Readings that jump at least ``min_jump`` degrees from a predecessor at most ``max_gap_minutes`` earlier."""
    rows = with_neighbor(with_temperature(obs).select(KEY, "obs_time", "temperature"), "obs_time",
                         ["obs_time", "temperature"])
    gap_s = ntz_seconds(F.col("obs_time")) - ntz_seconds(F.col("prev_obs_time"))
    return (rows.where(F.col("prev_obs_time").isNotNull() & (gap_s <= max_gap_minutes * 60))
            .withColumn("change", F.col("temperature") - F.col("prev_temperature"))
            .where(F.abs("change") >= min_jump)
            .select(KEY, "obs_time", "prev_obs_time", "temperature", "prev_temperature", "change"))


def stuck_readings(obs: DataFrame, min_length: int = 8) -> DataFrame:
    """Runs of at least ``min_length`` consecutive observations with equal temperature and code."""
    rows = with_temperature(obs).where(F.col("weathercode").isNotNull()).select(
        KEY, "obs_time", "temperature", "weathercode")
    rows = with_neighbor(rows, "obs_time", ["temperature", "weathercode"])
    same = F.coalesce((F.col("prev_temperature") == F.col("temperature"))
                      & (F.col("prev_weathercode") == F.col("weathercode")), F.lit(False))
    return (label_runs(rows, "obs_time", ~same).groupBy(KEY, "run_id")
            .agg(F.min("obs_time").alias("run_start"), F.max("obs_time").alias("run_end"),
                 F.count(F.lit(1)).alias("length"), F.first("temperature").alias("temperature"),
                 F.first("weathercode").alias("weathercode"))
            .where(F.col("length") >= min_length).drop("run_id"))


def reporting_gaps(times: DataFrame, min_gap_hours: float = 3.0) -> DataFrame:
    """Silences longer than ``min_gap_hours`` between consecutive observation times of a place."""
    rows = with_neighbor(times.select(KEY, "obs_time"), "obs_time", ["obs_time"])
    hours = (ntz_seconds(F.col("obs_time")) - ntz_seconds(F.col("prev_obs_time"))) / F.lit(3600.0)
    return (rows.where(F.col("prev_obs_time").isNotNull()).withColumn("gap_hours", hours)
            .where(F.col("gap_hours") > min_gap_hours)
            .select(KEY, F.col("prev_obs_time").alias("gap_start"), F.col("obs_time").alias("gap_end"), "gap_hours"))


def reporting_sessions(times: DataFrame, max_silence_hours: float = 2.0) -> DataFrame:
    """Sessions of observation times whose consecutive times are at most ``max_silence_hours`` apart."""
    rows = with_neighbor(times.select(KEY, "obs_time"), "obs_time", ["obs_time"])
    gap = ntz_seconds(F.col("obs_time")) - ntz_seconds(F.col("prev_obs_time"))
    same = F.coalesce(gap <= int(max_silence_hours * 3600), F.lit(False))
    return (label_runs(rows, "obs_time", ~same).groupBy(KEY, "run_id")
            .agg(F.min("obs_time").alias("session_start"), F.max("obs_time").alias("session_end"),
                 F.count(F.lit(1)).alias("observations"))
            .drop("run_id"))


def rolling_24h_mean(obs: DataFrame, hours: int = 24) -> DataFrame:
    """For each reading, the place's mean temperature over (t - 24 h, t] of observation time.

    Each day's window sees that day's rows and, as context only, the previous
    day's rows; (t - 24 h, t] never reaches further back.
    """
    if hours > 24:
        raise ValueError("the day-bucketed rolling window covers at most 24 hours")
    rows = with_temperature(obs).select(KEY, "obs_time", "temperature", ntz_seconds(F.col("obs_time")).alias("_s"),
                                        F.to_date("obs_time").alias("_day"))
    own = rows.withColumn("_b", F.col("_day")).withColumn("_own", F.lit(True))
    context = rows.withColumn("_b", F.date_add(F.col("_day"), 1)).withColumn("_own", F.lit(False))
    w = Window.partitionBy(KEY, "_b").orderBy("_s").rangeBetween(-(hours * 3600 - 1), 0)
    both = own.unionByName(context)
    return (both.select(KEY, "obs_time", "temperature", "_own", F.count(F.lit(1)).over(w).alias("n"),
                        F.avg("temperature").over(w).alias("mean_24h"))
            .where("_own").drop("_own"))


def gap_fill_hourly(hourly: DataFrame) -> DataFrame:
    """A complete hourly series per place; missing hours are linearly interpolated.

    Each measured hour and the next measured hour of the place bound a segment;
    the segment's hours are generated and interpolated in one pass, so no
    per-place calendar is built and joined.
    """
    seg = with_neighbor(hourly.select(KEY, "hour", F.col("mean_temp").alias("v0")), "hour", ["hour", "v0"],
                        direction="next")
    seg = seg.select(KEY, "hour", "v0", F.col("next_hour").alias("h1"), F.col("next_v0").alias("v1"))
    s0 = ntz_seconds(F.col("hour"))
    s1 = ntz_seconds(F.col("h1"))
    last = F.coalesce(s1 - 3600, s0)
    filled = seg.select(KEY, "v0", "v1", s0.alias("s0"), s1.alias("s1"),
                        F.explode(F.sequence(s0, last, F.lit(3600).cast("bigint"))).alias("s"))
    temp = F.when(F.col("s") == F.col("s0"), F.col("v0")).otherwise(
        F.col("v0") + (F.col("v1") - F.col("v0")) * (F.col("s") - F.col("s0")) / (F.col("s1") - F.col("s0")))
    return filled.select(KEY, ntz_from_seconds(F.col("s")).alias("hour"), temp.alias("temp"),
                         (F.col("s") != F.col("s0")).alias("filled"))


def heat_wave_runs(daily: DataFrame, hot: float = 30.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive hot days (max at least ``hot``) per place.

    Input is one row per place and day, so a per-place window is bounded by the
    number of days observed.
    """
    days = daily.where(F.col("max_temp") >= hot).select(KEY, "day", "max_temp")
    # consecutive dates share day - row_number, the classic gaps-and-islands key
    w = Window.partitionBy(KEY).orderBy("day")
    keyed = days.withColumn("grp", F.date_sub(F.col("day"), F.row_number().over(w)))
    return (keyed.groupBy(KEY, "grp")
            .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"),
                 F.count(F.lit(1)).cast("int").alias("days"), F.max("max_temp").alias("peak_temp"))
            .where(F.col("days") >= min_days).drop("grp"))


def code_transition_counts(obs: DataFrame) -> DataFrame:
    """Counts and shares of code-to-code transitions between consecutive observations, pooled."""
    rows = with_neighbor(obs.where(F.col("weathercode").isNotNull()).select(KEY, "obs_time", "weathercode"),
                         "obs_time", ["weathercode"])
    pairs = rows.select(F.col("prev_weathercode").alias("from_code"), F.col("weathercode").alias("to_code")).where(
        F.col("from_code").isNotNull())
    counts = pairs.groupBy("from_code", "to_code").agg(F.count(F.lit(1)).alias("transitions"))
    return counts.withColumn("probability",
                             F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_code")))


def precipitation_episodes(obs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive wet-code observations per place."""
    rows = obs.where(F.col("weathercode").isNotNull()).select(
        KEY, "obs_time", "weathercode", is_wet_code(F.col("weathercode")).alias("wet"))
    rows = with_neighbor(rows, "obs_time", ["wet"])
    same = F.coalesce(F.col("prev_wet") == F.col("wet"), F.lit(False))
    return (label_runs(rows, "obs_time", ~same).where("wet").groupBy(KEY, "run_id")
            .agg(F.min("obs_time").alias("start_time"), F.max("obs_time").alias("end_time"),
                 F.count(F.lit(1)).alias("observations"), F.max("weathercode").alias("max_code"))
            .drop("run_id"))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB) for the sequence jobs, written with plain windows and
# self-joins over the deduplicated observations.

TEMPERATURE_SPIKES_SQL = "WITH " + _D + r""", l AS (
  SELECT location_id, obs_time, temperature,
    LAG(obs_time) OVER w AS prev_obs_time, LAG(temperature) OVER w AS prev_temperature
  FROM obs_temp WINDOW w AS (PARTITION BY location_id ORDER BY obs_time)
)
SELECT location_id, obs_time, prev_obs_time, temperature, prev_temperature, temperature - prev_temperature AS change
FROM l WHERE prev_obs_time IS NOT NULL AND obs_time - prev_obs_time <= INTERVAL 60 MINUTE
  AND abs(temperature - prev_temperature) >= 8.0"""

STUCK_READINGS_SQL = "WITH " + _D + r""", s AS (
  SELECT location_id, obs_time, temperature, weathercode,
    CASE WHEN LAG(temperature) OVER w = temperature AND LAG(weathercode) OVER w = weathercode THEN 0 ELSE 1 END AS new_run
  FROM obs_temp WHERE weathercode IS NOT NULL WINDOW w AS (PARTITION BY location_id ORDER BY obs_time)
), r AS (
  SELECT *, SUM(new_run) OVER (PARTITION BY location_id ORDER BY obs_time ROWS UNBOUNDED PRECEDING) AS run_id FROM s
)
SELECT location_id, MIN(obs_time) AS run_start, MAX(obs_time) AS run_end, COUNT(*) AS length,
  ANY_VALUE(temperature) AS temperature, ANY_VALUE(weathercode) AS weathercode
FROM r GROUP BY location_id, run_id HAVING COUNT(*) >= 8"""

REPORTING_GAPS_SQL = "WITH " + _D + r""", g AS (
  SELECT location_id, LAG(obs_time) OVER (PARTITION BY location_id ORDER BY obs_time) AS gap_start, obs_time AS gap_end
  FROM times
)
SELECT location_id, gap_start, gap_end, epoch(gap_end - gap_start) / 3600.0 AS gap_hours
FROM g WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 3 HOUR"""

REPORTING_SESSIONS_SQL = "WITH " + _D + r""", s AS (
  SELECT location_id, obs_time,
    CASE WHEN obs_time - LAG(obs_time) OVER (PARTITION BY location_id ORDER BY obs_time) <= INTERVAL 2 HOUR
         THEN 0 ELSE 1 END AS new_session
  FROM times
), r AS (
  SELECT *, SUM(new_session) OVER (PARTITION BY location_id ORDER BY obs_time ROWS UNBOUNDED PRECEDING) AS sid FROM s
)
SELECT location_id, MIN(obs_time) AS session_start, MAX(obs_time) AS session_end, COUNT(*) AS observations
FROM r GROUP BY location_id, sid"""

ROLLING_24H_MEAN_SQL = "WITH " + _D + r"""
SELECT a.location_id, a.obs_time, a.temperature, COUNT(*) AS n, AVG(b.temperature) AS mean_24h
FROM obs_temp a JOIN obs_temp b ON a.location_id = b.location_id
  AND b.obs_time > a.obs_time - INTERVAL 24 HOUR AND b.obs_time <= a.obs_time
GROUP BY a.location_id, a.obs_time, a.temperature"""

GAP_FILL_HOURLY_SQL = "WITH " + _HOURLY + r""", bounds AS (
  SELECT location_id, MIN(hour) AS lo, MAX(hour) AS hi FROM hourly GROUP BY 1
), grid AS (
  SELECT location_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds
), j AS (
  SELECT g.location_id, g.hour, h.mean_temp FROM grid g LEFT JOIN hourly h USING (location_id, hour)
), f AS (
  SELECT *,
    last_value(CASE WHEN mean_temp IS NOT NULL THEN hour END IGNORE NULLS) OVER pre AS h0,
    last_value(mean_temp IGNORE NULLS) OVER pre AS v0,
    first_value(CASE WHEN mean_temp IS NOT NULL THEN hour END IGNORE NULLS) OVER post AS h1,
    first_value(mean_temp IGNORE NULLS) OVER post AS v1
  FROM j
  WINDOW pre AS (PARTITION BY location_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         post AS (PARTITION BY location_id ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT location_id, hour,
  CASE WHEN mean_temp IS NOT NULL THEN mean_temp
       ELSE v0 + (v1 - v0) * epoch(hour - h0) / epoch(h1 - h0) END AS temp,
  mean_temp IS NULL AS filled
FROM f"""

HEAT_WAVE_RUNS_SQL = "WITH " + _DAILY + r""", hot AS (
  SELECT location_id, day, max_temp,
    day - CAST(ROW_NUMBER() OVER (PARTITION BY location_id ORDER BY day) AS INTEGER) AS grp
  FROM daily WHERE max_temp >= 30.0
)
SELECT location_id, MIN(day) AS start_day, MAX(day) AS end_day, CAST(COUNT(*) AS INTEGER) AS days,
  MAX(max_temp) AS peak_temp
FROM hot GROUP BY location_id, grp HAVING COUNT(*) >= 3"""

CODE_TRANSITION_COUNTS_SQL = "WITH " + _D + r""", t AS (
  SELECT LAG(weathercode) OVER (PARTITION BY location_id ORDER BY obs_time) AS from_code, weathercode AS to_code
  FROM dedup WHERE weathercode IS NOT NULL
), c AS (
  SELECT from_code, to_code, COUNT(*) AS transitions FROM t WHERE from_code IS NOT NULL GROUP BY 1, 2
)
SELECT from_code, to_code, transitions, transitions / SUM(transitions) OVER (PARTITION BY from_code) AS probability
FROM c"""

PRECIPITATION_EPISODES_SQL = "WITH " + _D + r""", w AS (
  SELECT location_id, obs_time, weathercode,
    (weathercode BETWEEN 51 AND 67 OR weathercode BETWEEN 71 AND 77 OR weathercode BETWEEN 80 AND 86
     OR weathercode BETWEEN 95 AND 99) AS wet
  FROM dedup WHERE weathercode IS NOT NULL
), s AS (
  SELECT *, CASE WHEN LAG(wet) OVER (PARTITION BY location_id ORDER BY obs_time) = wet THEN 0 ELSE 1 END AS new_run FROM w
), r AS (
  SELECT *, SUM(new_run) OVER (PARTITION BY location_id ORDER BY obs_time ROWS UNBOUNDED PRECEDING) AS run_id FROM s
)
SELECT location_id, MIN(obs_time) AS start_time, MAX(obs_time) AS end_time, COUNT(*) AS observations,
  MAX(weathercode) AS max_code
FROM r WHERE wet GROUP BY location_id, run_id"""
