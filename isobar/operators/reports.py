"""Reports that follow the clock: conditions at fixed run times, stale feeds in every poll round, hourly code shares."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.fields import epoch_to_timestamp, is_finite_number, ntz_epoch_seconds_in_zone
from isobar.operators.messages import DEDUP_OBSERVATIONS_CTE, KEYED_OBSERVATIONS_CTE
from isobar.operators.observations import is_wet_code

HOUR, DAY = 3600, 86_400
CLOUDY_CODES, CLEAR_CODES = (2, 3, 45, 48), (0, 1)


def _epoch(text: str) -> int:
    """Epoch seconds of a UTC time such as "2026-03-01 00:00"."""
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp())


def conditions_at_runs(keyed: DataFrame, first_day: str = "2026-03-01", days: int = 90, hours: tuple[int, ...] = (8, 20)) -> DataFrame:
    """The newest observation of every place that was ingested by each run time (UTC ``hours`` of each day).

    A message belongs to the first run at or after its ingest time. The best one of each place and run is carried on to the
    runs that follow, until a newer observation comes, so the topic is read once for all runs. Of polls of one
    observation the first ingested counts.
    """
    start, hours = _epoch(first_day), sorted(hours)
    ingest = F.col("timestamp")
    in_day = F.pmod(ingest - start, F.lit(float(DAY)))
    earlier = sum((F.when(in_day > h * HOUR, 1).otherwise(0) for h in hours), F.lit(0))
    runs = days * len(hours)
    run = F.when(ingest <= start, 0).otherwise((F.floor((ingest - start) / DAY) * len(hours) + earlier).cast("int"))
    last = start + (days - 1) * DAY + hours[-1] * HOUR
    rows = keyed.where(F.col("location_id").isNotNull() & F.col("obs_time").isNotNull() & is_finite_number(ingest) & (ingest <= last))
    newest = F.struct("obs_time", (-ingest).alias("ingest"), (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o"),
                      "temperature", "weathercode", "is_day")
    best = rows.groupBy("location_id", run.alias("run")).agg(F.max(newest).alias("r"))
    order = Window.partitionBy("location_id").orderBy("run")
    spans = best.select("location_id", "run", F.max("r").over(order).alias("r"), F.lead("run", 1, runs).over(order).alias("next"))
    every = spans.select("location_id", "r", F.explode(F.expr("sequence(run, next - 1)")).alias("run"))
    of_day = F.element_at(F.array(*[F.lit(h * HOUR) for h in hours]), (F.col("run") % len(hours) + 1).cast("int"))
    run_at = F.timestamp_seconds(F.lit(start) + F.floor(F.col("run") / len(hours)) * DAY + of_day)
    return every.select(run_at.alias("run_at"), "location_id", "r.obs_time", (-F.col("r.ingest")).alias("timestamp"),
                        "r.temperature", "r.weathercode", "r.is_day")


def stale_feeds(keyed: DataFrame, locations: DataFrame, threshold_s: int = DAY, start: str = "2026-03-01", end: str = "2026-05-30") -> DataFrame:
    """For every poll round (UTC hour with messages), the places whose newest observation lags the newest ingest.

    A place's newest observation only changes in rounds in which it reports. Between two of these, rows are made
    only for rounds late enough to be over the threshold, so the work follows the alerts, not places times hours.
    Places not listed or listed without a time zone are left out.
    """
    zones = locations.where("timezone is not null").select("location_id", "timezone")
    begin, stop = _epoch(start), _epoch(end)
    rows = (keyed.where(F.col("obs_time").isNotNull() & (F.col("timestamp") >= begin) & (F.col("timestamp") < stop))
            .join(zones, "location_id")
            .select("location_id", "timestamp", F.floor(F.col("timestamp") / HOUR).alias("round"),
                    ntz_epoch_seconds_in_zone(F.col("obs_time"), F.col("timezone")).alias("observed")))
    reported = rows.groupBy("location_id", "round").agg(F.max("observed").alias("observed"), F.max("timestamp").alias("ingest"))
    rounds = reported.groupBy("round").agg(F.max("ingest").alias("newest_ingest"))
    order = Window.partitionBy("location_id").orderBy("round")
    spans = reported.select("location_id", F.max("observed").over(order).alias("observed"), F.col("round").alias("first"),
                            (F.lead("round", 1, stop // HOUR).over(order) - 1).alias("last"))
    late = spans.withColumn("first", F.greatest("first", F.floor((F.col("observed") + threshold_s) / HOUR))).where("first <= last")
    lag = F.col("newest_ingest") - F.col("observed")
    return (late.select("location_id", "observed", F.explode(F.sequence("first", "last")).alias("round")).join(rounds, "round")
            .where(lag > threshold_s)
            .select(F.timestamp_seconds(F.col("round") * HOUR).alias("round_start"), "location_id",
                    epoch_to_timestamp(F.col("observed")).alias("newest_obs"), "newest_ingest", lag.alias("lag_s")))


def weathercode_shares_hourly(obs: DataFrame) -> DataFrame:
    """Per UTC hour of ingest, how many coded observations all places sent and which share was wet, cloudy or clear."""
    code = F.col("weathercode")

    def share(condition: Column, name: str) -> Column:
        return (F.count(F.when(condition, 1)) / F.count("*")).alias(name)

    rows = obs.where(code.isNotNull() & is_finite_number(F.col("timestamp")) & (F.abs("timestamp") != float("inf")))
    return (rows.groupBy(F.timestamp_seconds(F.floor(F.col("timestamp") / HOUR) * HOUR).alias("hour"))
            .agg(F.count("*").alias("observations"), share(is_wet_code(code), "wet_share"),
                 share(code.isin(*CLOUDY_CODES), "cloudy_share"), share(code.isin(*CLEAR_CODES), "clear_share")))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB)

TWICE_DAILY_CONDITIONS_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + r""", runs AS (
  SELECT epoch(d) + h * 3600 AS run_s FROM range(TIMESTAMP '2026-03-01', TIMESTAMP '2026-05-30', INTERVAL 1 DAY) t(d), (VALUES (8), (20)) v(h)
), known AS (
  SELECT r.run_s, k.*, ROW_NUMBER() OVER (PARTITION BY r.run_s, location_id ORDER BY obs_time DESC, "timestamp", partition, "offset") AS rk
  FROM keyed k JOIN runs r ON k."timestamp" <= r.run_s
  WHERE location_id IS NOT NULL AND obs_time IS NOT NULL AND NOT isnan("timestamp")
)
SELECT to_timestamp(run_s) AS run_at, location_id, obs_time, "timestamp", temperature, weathercode, is_day FROM known WHERE rk = 1"""

STALE_FEED_ALERTS_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + r""", rows AS (
  SELECT k.location_id, k."timestamp", floor(k."timestamp" / 3600) AS round, timezone(l.timezone, k.obs_time) AS observed
  FROM keyed k JOIN locations l USING (location_id)
  WHERE l.timezone IS NOT NULL AND obs_time IS NOT NULL AND k."timestamp" >= epoch(TIMESTAMP '2026-03-01')
    AND k."timestamp" < epoch(TIMESTAMP '2026-05-30')
), rounds AS (
  SELECT round, MAX("timestamp") AS newest_ingest FROM rows GROUP BY 1
), newest AS (
  SELECT r.round, r.newest_ingest, w.location_id, MAX(w.observed) AS newest_obs
  FROM rounds r JOIN (SELECT location_id, round, MAX(observed) AS observed FROM rows GROUP BY 1, 2) w ON w.round <= r.round GROUP BY 1, 2, 3
)
SELECT to_timestamp(round * 3600) AS round_start, location_id, newest_obs, newest_ingest, newest_ingest - epoch(newest_obs) AS lag_s
FROM newest WHERE newest_ingest - epoch(newest_obs) > 86400"""

HOURLY_WEATHERCODE_SHARES_SQL = "WITH " + DEDUP_OBSERVATIONS_CTE + r"""
SELECT to_timestamp(floor("timestamp" / 3600) * 3600) AS hour, COUNT(*) AS observations,
  COUNT(*) FILTER (WHERE weathercode BETWEEN 51 AND 67 OR weathercode BETWEEN 71 AND 77 OR weathercode BETWEEN 80 AND 86
                   OR weathercode BETWEEN 95 AND 99) / COUNT(*) AS wet_share,
  COUNT(*) FILTER (WHERE weathercode IN (2, 3, 45, 48)) / COUNT(*) AS cloudy_share,
  COUNT(*) FILTER (WHERE weathercode IN (0, 1)) / COUNT(*) AS clear_share
FROM dedup WHERE weathercode IS NOT NULL AND "timestamp" IS NOT NULL AND NOT isnan("timestamp") GROUP BY 1"""
