"""Published daily figures that late messages changed afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.fields import is_finite_number
from isobar.operators.messages import (KEYED_OBSERVATIONS_CTE, create_times_before, first_ingest_order,
                                       keyed_observations)

PLACE = ["topic", "partition"]
#: A day's first report is made so many seconds after its start: at 12:00 UTC on the next date.
REPORT_AFTER_S = 36 * 3600


def arrivals(messages: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Keyed observations with ``arrival``: the greatest create time in their topic partition up to their offset."""
    rows = keyed_observations(messages, keep=("topic",)).withColumn("block", F.floor(F.col("offset") / F.lit(block_size)))
    so_far = Window.partitionBy(*PLACE, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("in_block", F.max("message_ts").over(so_far))
            .join(create_times_before(messages, block_size), [*PLACE, "block"], "left")
            .withColumn("arrival", F.greatest("in_block", "before_block")).drop("block", "in_block", "before_block"))


def restated_daily_temperatures(arrived: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Places and days whose temperature figures differ between the first report and the whole topic.

    Each report deduplicates the polls that it knows, both in one aggregation over place and observation time.
    A day that the first report lacks has first_n 0 and null temperatures there.
    """
    day = F.to_date("obs_time")
    reported_at = F.unix_date(day).cast("bigint") * 86_400 + REPORT_AFTER_S
    known = F.unix_micros("arrival") < reported_at * 1_000_000
    # struct: a first poll without temperature must win over a later one with it
    reading = F.struct("temperature")
    chosen = (arrived.where("location_id is not null and obs_time is not null").groupBy("location_id", "obs_time")
              .agg(F.min_by(reading, F.when(known, first_ingest_order())).alias("first"),
                   F.min_by(reading, first_ingest_order()).alias("final")))

    def figures(report: str) -> list[Column]:
        value = F.col(f"{report}.temperature")
        value = F.when(is_finite_number(value), value)
        return [how(value).alias(f"{report}_{name}")
                for how, name in ((F.count, "n"), (F.min, "min"), (F.max, "max"), (F.avg, "mean"))]

    days = chosen.groupBy("location_id", day.alias("day")).agg(*figures("first"), *figures("final"))
    same = F.lit(True)
    for name in ("n", "min", "max"):
        same = same & F.col(f"first_{name}").eqNullSafe(F.col(f"final_{name}"))
    moved = F.coalesce(F.abs(F.col("first_mean") - F.col("final_mean")) > tolerance, F.lit(False))
    return days.where(~same | moved)


# ---------------------------------------------------------------------------
# Result SQL (DuckDB)

RESTATED_DAILY_TEMPERATURES_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + r""", arrived AS (
  SELECT *, CAST(obs_time AS DATE) AS day, MAX(message_ts) OVER (PARTITION BY partition ORDER BY "offset") AS arrival FROM keyed
), polls AS (
  SELECT *, epoch(arrival) < epoch(day) + 129600 AS known FROM arrived WHERE location_id IS NOT NULL AND obs_time IS NOT NULL
), readings AS (
  SELECT 'first' AS report, * FROM polls WHERE known UNION ALL SELECT 'final', * FROM polls
), figures AS (
  SELECT report, location_id, day, COUNT(*) AS n, MIN(temperature) AS low, MAX(temperature) AS high, AVG(temperature) AS mean
  FROM (SELECT * FROM readings QUALIFY ROW_NUMBER() OVER (
    PARTITION BY report, location_id, obs_time ORDER BY "timestamp" NULLS LAST, partition, "offset") = 1)
  WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY 1, 2, 3
)
SELECT location_id, day, COALESCE(a.n, 0) AS first_n, a.low AS first_min, a.high AS first_max, a.mean AS first_mean,
  COALESCE(b.n, 0) AS final_n, b.low AS final_min, b.high AS final_max, b.mean AS final_mean
FROM (SELECT * FROM figures WHERE report = 'first') a FULL JOIN (SELECT * FROM figures WHERE report = 'final') b USING (location_id, day)
WHERE a.n IS DISTINCT FROM b.n OR a.low IS DISTINCT FROM b.low OR a.high IS DISTINCT FROM b.high OR abs(a.mean - b.mean) > 0.000001"""
