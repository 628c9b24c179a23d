"""Stateful and enriched observation streams: windows, sessions, dedup, enrichment, upserts.

Event time is the producer's ingest clock (the record's ``timestamp`` field).
Every stateful operator has a watermark, so its state holds only rows within
the lateness allowance and is dropped once the watermark passes.

Rows without a place (legacy producers, heartbeat records) still advance
event time. They are therefore grouped like any other rows and only dropped
from each emitted micro-batch (see ``finish_windows``): a filter on the key in
the streaming plan would be pushed below the watermark by the optimizer and
remove them before they count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.fields import epoch_to_timestamp, is_finite_number
from isobar.operators.joins import join_places
from isobar.operators.messages import keyed_observations

LATENESS = "3 days"
from isobar.operators.messages import KEYED_OBSERVATIONS_CTE


def event_stream(messages: DataFrame, lateness: str = LATENESS, or_created: bool = False) -> DataFrame:
    """Keyed observations with ``event_time`` (ingest instant) and a watermark on it.

    With ``or_created``, a record without an ingest time takes the topic's create time.
    """
    ingested = F.when(is_finite_number(F.col("timestamp")), epoch_to_timestamp(F.col("timestamp")))
    event_time = F.coalesce(ingested, F.col("message_ts")) if or_created else ingested
    return keyed_observations(messages).withColumn("event_time", event_time).withWatermark("event_time", lateness)


def _window_stats(events: DataFrame, window) -> DataFrame:
    t = F.when(is_finite_number(F.col("temperature")), F.col("temperature"))
    return (events.where(F.col("event_time").isNotNull())
            .groupBy(window.alias("w"), "location_id")
            .agg(F.count(F.lit(1)).alias("messages"), F.count(t).alias("temp_n"),
                 F.avg(t).alias("mean_temp"), F.max(t).alias("max_temp")))


def _window_columns(stats: DataFrame) -> DataFrame:
    return stats.select("location_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "messages", "temp_n", "mean_temp", "max_temp")


def finish_windows(emitted: DataFrame) -> DataFrame:
    """Drop emitted rows without a place; apply to each micro-batch's output."""
    return emitted.where(F.col("location_id").isNotNull())


def hourly_window_stats(events: DataFrame) -> DataFrame:
    """Per place and UTC hour of ingest time: messages, temperature count, mean and max.

    In append mode each window is emitted once, after the watermark passes its end.
    """
    return _window_columns(_window_stats(events, F.window("event_time", "1 hour")))


def sliding_window_stats(events: DataFrame, length: str = "3 hours", slide: str = "1 hour") -> DataFrame:
    """As ``hourly_window_stats`` over ``length`` windows starting every ``slide``."""
    return _window_columns(_window_stats(events, F.window("event_time", length, slide)))


def session_windows(events: DataFrame, gap: str = "2 hours") -> DataFrame:
    """Per place, sessions of messages whose consecutive ingest times are at most ``gap`` apart.

    session_end is the last event time plus the gap, as Spark's session windows define it.
    """
    stats = (events.where(F.col("event_time").isNotNull())
             .groupBy(F.session_window("event_time", gap).alias("s"), "location_id")
             .agg(F.count(F.lit(1)).alias("messages")))
    return stats.select("location_id", F.col("s.start").alias("session_start"),
                        F.col("s.end").alias("session_end"), "messages")


def dedup_stream(events: DataFrame) -> DataFrame:
    """Forward each (location_id, obs_time) once; dedup state expires with the watermark."""
    return (events.where(F.col("location_id").isNotNull() & F.col("obs_time").isNotNull())
            .dropDuplicatesWithinWatermark(["location_id", "obs_time"])
            .select("location_id", "obs_time", "raw_time", "temperature", "weathercode", "is_day"))


def enrich_with_locations(messages: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach name and time zone of the message's place (stream-static left join; rows out = rows in).

    The join is salted (see ``operators.joins``), so a hot place does not pin one task.
    """
    keyed = keyed_observations(messages)
    places = locations.select("location_id", "name", "timezone")
    return (join_places(keyed, places, how="left")
            .select("partition", "offset", "location_id", "name", "timezone",
                    "timestamp", "temperature", "weathercode", "is_day", "raw_time"))


def current_conditions_order():
    """Ranking of candidate rows for a place's current conditions (greater is better).

    Newest observation time first; then the earliest ingest (null or NaN last),
    then the lowest partition and offset.
    """
    ts_ok = is_finite_number(F.col("timestamp"))
    return F.struct(F.col("obs_time"), ts_ok.alias("has_ts"),
                    F.when(ts_ok, -F.col("timestamp")).alias("neg_ts"),
                    (-F.col("partition")).alias("neg_partition"), (-F.col("offset")).alias("neg_offset"))


CONDITION_VALUES = ("obs_time", "temperature", "weathercode", "is_day", "timestamp", "partition", "offset")


def best_conditions(rows: DataFrame) -> DataFrame:
    """Per place, the best-ranked row of ``rows`` (see ``current_conditions_order``)."""
    values = F.struct(*CONDITION_VALUES)
    return (rows.groupBy("location_id").agg(F.max_by(values, current_conditions_order()).alias("b"))
            .select("location_id", *[f"b.{c}" for c in CONDITION_VALUES]))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB): the final content of each stream's sink once every
# window has closed, computed in batch from the stored topic.

_EVENTS = r""", events AS (
  SELECT *, timezone('UTC', make_timestamp(CAST(round("timestamp" * 1e6) AS BIGINT))) AS event_time
  FROM keyed WHERE location_id IS NOT NULL AND "timestamp" IS NOT NULL AND NOT isnan("timestamp")
)"""

_WINDOW_AGG = r"""COUNT(*) AS messages,
  COUNT(*) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature)) AS temp_n,
  AVG(temperature) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature)) AS mean_temp,
  MAX(temperature) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature)) AS max_temp"""

STREAM_HOURLY_WINDOW_STATS_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + _EVENTS + f""", b AS (
  SELECT *, to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS window_start FROM events
)
SELECT location_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, {_WINDOW_AGG}
FROM b GROUP BY location_id, window_start"""

STREAM_SLIDING_WINDOW_STATS_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + _EVENTS + f""", b AS (
  SELECT *, to_timestamp((floor(epoch_us(event_time) / 3600000000) - k) * 3600) AS window_start
  FROM events, (SELECT unnest([0, 1, 2]) AS k)
)
SELECT location_id, window_start, window_start + INTERVAL 3 HOUR AS window_end, {_WINDOW_AGG}
FROM b GROUP BY location_id, window_start"""

STREAM_SESSION_WINDOWS_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + _EVENTS + r""", s AS (
  SELECT location_id, event_time,
    CASE WHEN event_time - LAG(event_time) OVER (PARTITION BY location_id ORDER BY event_time) <= INTERVAL 2 HOUR
         THEN 0 ELSE 1 END AS new_session
  FROM events
), r AS (
  SELECT *, SUM(new_session) OVER (PARTITION BY location_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM s
)
SELECT location_id, MIN(event_time) AS session_start, MAX(event_time) + INTERVAL 2 HOUR AS session_end,
  COUNT(*) AS messages
FROM r GROUP BY location_id, sid"""

STREAM_ENRICH_LOCATIONS_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + r"""
SELECT k.partition, k."offset", k.location_id, l.name, l.timezone, k."timestamp", k.temperature, k.weathercode,
  k.is_day, k.raw_time
FROM keyed k LEFT JOIN locations l ON l.location_id = k.location_id"""
