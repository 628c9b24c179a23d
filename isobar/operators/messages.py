"""Parsing and auditing the message topic.

All transforms here are narrow (no shuffle) except the ones that group: the
deduplication, duplicate and heavy-hitter reports. Those aggregate with
partial (map-side) aggregation, so a hot key - one place can send a third of
all messages - is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.fields import (epoch_seconds, key_status, location_id_from_key,
                                     obs_time_from_raw, utc_date)
from isobar.functions.json_values import (NUMBER_KINDS, is_int32, is_json, is_text, json_kind, object_text,
                                          parse_once, parse_record_frame, record_variants, top_level_keys,
                                          utf8_text)
from isobar.schemas import RECORD_FIELDS


def decode_value(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """CAST(value AS STRING) as json_str; invalid UTF-8 reads as null."""
    return messages.select(*keep, utf8_text(F.col("value")).alias("json_str"))


def parse_messages(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse json_str into the five typed record fields (one row per input row), after ``keep``."""
    return parse_record_frame(decoded, F.col("json_str"), list(keep))


def flatten_payload(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The record fields as top-level columns after any key columns (a ``data`` struct is expanded)."""
    if "data" in parsed.columns:
        return parsed.select(*keep, "data.*")
    return parsed.select(*keep, *RECORD_FIELDS)


def parse_observations(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages to observation records: decode, parse and flatten.

    Rows out equal rows in; a null, empty, non-JSON or non-object value gives five
    nulls. Works on batch and streaming DataFrames alike.
    """
    return flatten_payload(parse_messages(decode_value(messages, keep), keep), keep)


def keyed_observations(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message as a typed observation with its place (from the key) and topic position, after ``keep``."""
    base = messages.select(
        *keep, "partition", "offset",
        location_id_from_key(F.col("key")).alias("location_id"),
        F.col("timestamp").alias("message_ts"),
        utf8_text(F.col("value")).alias("_text"))
    parsed = parse_record_frame(base, F.col("_text"), [*keep, "partition", "offset", "location_id", "message_ts"])
    return parsed.withColumn("obs_time", obs_time_from_raw(F.col("raw_time")))


def first_ingest_order() -> Column:
    """Order of polls of one observation: earliest ingest first, null ingest last, then position."""
    return F.struct(F.col("timestamp").isNull(), F.col("timestamp"), F.col("partition"), F.col("offset"))


def dedup_observations(keyed: DataFrame) -> DataFrame:
    """One row per (location_id, obs_time): the earliest-ingested poll, with the poll count.

    A grouped ``min_by`` rather than a window: the aggregate is combined map-side,
    so a place with a third of all messages is reduced before the shuffle.
    """
    rows = keyed.where(F.col("location_id").isNotNull() & F.col("obs_time").isNotNull())
    values = F.struct("temperature", "weathercode", "is_day", "timestamp", "partition", "offset")
    return (rows.groupBy("location_id", "obs_time")
            .agg(F.min_by(values, first_ingest_order()).alias("r"), F.count(F.lit(1)).alias("polls"))
            .select("location_id", "obs_time", "r.temperature", "r.weathercode", "r.is_day",
                    "r.timestamp", "r.partition", "r.offset", "polls"))


def observation_times(keyed: DataFrame) -> DataFrame:
    """Distinct (location_id, obs_time) of keyed messages."""
    return (keyed.where(F.col("location_id").isNotNull() & F.col("obs_time").isNotNull())
            .select("location_id", "obs_time").distinct())


def message_fault_report(messages: DataFrame) -> DataFrame:
    """The first fault of every message and the state of its key.

    Each value is parsed once, into a map from top-level name to variant: the map's
    keys give missing and extra fields, its values the JSON type of each field.
    """
    base = messages.select("partition", "offset", "key", "value", utf8_text(F.col("value")).alias("_text"))
    fields = parse_once(base, ["partition", "offset", "key", "value", "_text"],
                        F.struct(F.from_json(object_text(F.col("_text")), "map<string,variant>").alias("_map")))
    # an object inside that repeats a key keeps the map from being read, not the names and the record's own fields
    again = F.when(F.col("_map").isNull(), F.col("_text"))
    staged = (fields.withColumn("_names", top_level_keys(again)).withColumn("_record", record_variants(again))
              .select("partition", "offset", "key", "value", "_text", F.coalesce(F.map_keys("_map"), "_names").alias("_keys"),
                      *[F.coalesce(F.try_element_at("_map", F.lit(n)), F.col("_record")[n]).alias(f"_v_{n}") for n in RECORD_FIELDS]))
    kinds = staged.select("*", *[json_kind(F.col(f"_v_{n}")).alias(f"_k_{n}") for n in RECORD_FIELDS])
    names = F.array(*[F.lit(n) for n in RECORD_FIELDS])
    keys = F.col("_keys")
    missing = F.exists(names, lambda n: ~F.array_contains(keys, n))

    def wrong(n: str, ok: Column) -> Column:
        kind = F.col(f"_k_{n}")
        return F.when(kind.isNull(), F.array_contains(keys, n)).otherwise((kind != "null") & ~ok)

    k = {n: F.col(f"_k_{n}") for n in RECORD_FIELDS}
    wrong_type = (wrong("timestamp", k["timestamp"].isin(*NUMBER_KINDS))
                  | wrong("temperature", k["temperature"].isin(*NUMBER_KINDS))
                  | wrong("weathercode", is_int32(F.col("_v_weathercode"), k["weathercode"]))
                  | wrong("is_day", is_int32(F.col("_v_is_day"), k["is_day"]))
                  | wrong("raw_time", is_text(k["raw_time"])))
    extra = F.size(F.array_except(keys, names)) > 0
    raw, text = F.col("value"), F.col("_text")
    fault = (F.when(raw.isNull() | (F.length(raw) == 0), "null_value")
             .when(text.isNull(), "not_json")
             .when(keys.isNull() & ~is_json(text), "not_json")
             .when(keys.isNull(), "not_object")
             .when(missing, "missing_field")
             .when(wrong_type, "wrong_type")
             .when(extra, "extra_field")
             .otherwise("ok"))
    return kinds.select("partition", "offset", fault.alias("fault"), key_status(F.col("key")).alias("key_status"))


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Messages whose five parsed fields are all null, with key, value and position unchanged."""
    keep = ["partition", "offset", "key", "value", "timestamp"]
    base = messages.select(*keep, utf8_text(F.col("value")).alias("_text"))
    parsed = parse_record_frame(base.withColumnRenamed("timestamp", "_ts"), F.col("_text"),
                                ["partition", "offset", "key", "value", "_ts"])
    any_field = F.col("timestamp").isNotNull()
    for name in RECORD_FIELDS[1:]:
        any_field = any_field | F.col(name).isNotNull()
    return parsed.where(~any_field).select("partition", "offset", "key", "value", F.col("_ts").alias("timestamp"))


def publish_latency(keyed: DataFrame, slow_s: float = 60.0) -> DataFrame:
    """Per UTC day of the topic's create time: delay from the producer's ingest clock to publication.

    delay_s = create time of the message - the record's ingest timestamp, over messages
    whose ingest timestamp is a finite number. A long or negative delay points at a
    stalled producer or a wrong producer clock.
    """
    delay = epoch_seconds(F.col("message_ts")) - F.col("timestamp")
    rows = (keyed.where(F.col("timestamp").isNotNull() & ~F.isnan("timestamp")
                        & (F.abs(F.col("timestamp")) != float("inf")))
            .select(utc_date(F.col("message_ts")).alias("day"), delay.alias("delay_s")))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"), F.min("delay_s").alias("min_delay_s"),
        F.avg("delay_s").alias("mean_delay_s"), F.max("delay_s").alias("max_delay_s"),
        F.count(F.when(F.col("delay_s") > slow_s, 1)).alias("slow"),
        F.count(F.when(F.col("delay_s") < 0, 1)).alias("negative"))


def schema_drift_report(messages: DataFrame) -> DataFrame:
    """How many JSON-object messages carry each top-level field name."""
    objects = messages.select(top_level_keys(utf8_text(F.col("value"))).alias("keys")).where(
        F.col("keys").isNotNull())
    total = objects.select(F.count(F.lit(1))).scalar()
    return (objects.select(F.explode(F.array_distinct("keys")).alias("field"))
            .groupBy("field").agg(F.count(F.lit(1)).alias("messages"))
            .select("field", "messages",
                    F.col("field").isin(*RECORD_FIELDS).alias("expected"),
                    total.alias("objects_total")))


def key_heavy_hitters(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Message keys (byte for byte; null is its own key) holding at least ``min_share`` of the topic."""
    total = messages.select(F.count(F.lit(1))).scalar()
    return (messages.groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
            .select("key", "messages", (F.col("messages") / total).alias("share"))
            .where(F.col("share") >= min_share))


def duplicate_publishes(messages: DataFrame) -> DataFrame:
    """Records published more than once: same key, value and timestamp (null equals null)."""
    return (messages.groupBy("key", "value", "timestamp")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("partition", "offset")).alias("first"))
            .where(F.col("copies") >= 2)
            .select("key", "value", "timestamp", "copies",
                    F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset")))


def create_times_before(messages: DataFrame, block_size: int) -> DataFrame:
    """Per topic partition and block of offsets, the greatest create time of all earlier blocks (``before_block``)."""
    blocks = (messages.groupBy("topic", "partition", F.floor(F.col("offset") / F.lit(block_size)).alias("block"))
              .agg(F.max("timestamp").alias("block_max")))
    earlier = (Window.partitionBy("topic", "partition").orderBy("block")
               .rowsBetween(Window.unboundedPreceding, -1))
    return blocks.select("topic", "partition", "block", F.max("block_max").over(earlier).alias("before_block"))


def late_messages(messages: DataFrame, min_lateness_s: float = 3600.0,
                  block_size: int = 1 << 20) -> DataFrame:
    """Messages created well before records that reached their partition earlier.

    prior_max (the greatest create time at lower offsets of the partition) is a
    running maximum. A whole topic partition can be huge, so it is computed in two
    levels: offsets are cut into blocks of ``block_size``; each block's maximum is
    carried forward over the (few) block summaries, and within a block a window
    runs over that block only. No task ever holds more than one block.
    """
    m = messages.select("topic", "partition", "offset", "timestamp",
                        F.floor(F.col("offset") / F.lit(block_size)).alias("block"))
    in_block_w = (Window.partitionBy("topic", "partition", "block").orderBy("offset")
                  .rowsBetween(Window.unboundedPreceding, -1))
    with_prior = (m.withColumn("in_block", F.max("timestamp").over(in_block_w))
                  .join(create_times_before(messages, block_size), ["topic", "partition", "block"], "left")
                  .withColumn("prior_max", F.greatest("in_block", "before_block")))
    lateness = epoch_seconds(F.col("prior_max")) - epoch_seconds(F.col("timestamp"))
    return (with_prior.select("partition", "offset", "timestamp", lateness.alias("lateness_s"))
            .where(F.col("lateness_s") > min_lateness_s))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB, over the stored tables as views). It states the same
# parsing rules with DuckDB's JSON functions and checks the Spark jobs above.

# Every message typed as an observation with its place and topic position.
KEYED_OBSERVATIONS_CTE = r"""
keyed_txt AS (
  SELECT partition, "offset", key, "timestamp" AS message_ts, try(decode(value)) AS txt FROM messages
), keyed_obj AS (
  SELECT *, CASE WHEN json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS obj
  FROM keyed_txt
), keyed_typed AS (
  SELECT partition, "offset",
    CASE WHEN regexp_full_match(try(decode(key)), '[0-9]+') THEN TRY_CAST(try(decode(key)) AS BIGINT) END AS location_id,
    message_ts,
    CASE WHEN json_type(obj, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(obj, '$.timestamp') AS DOUBLE) END AS "timestamp",
    CASE WHEN json_type(obj, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(obj, '$.temperature') AS DOUBLE) END AS temperature,
    CASE WHEN json_type(obj, '$.weathercode') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(obj, '$.weathercode') AS INTEGER) END AS weathercode,
    CASE WHEN json_type(obj, '$.is_day') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(obj, '$.is_day') AS INTEGER) END AS is_day,
    CASE WHEN json_type(obj, '$.raw_time') = 'VARCHAR' THEN json_extract_string(obj, '$.raw_time')
         WHEN json_type(obj, '$.raw_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(obj, '$.raw_time') AS VARCHAR) END AS raw_time
  FROM keyed_obj
), keyed AS (
  SELECT *,
    CASE WHEN regexp_full_match(raw_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
         THEN CASE WHEN CAST(substr(raw_time, 12, 2) AS INTEGER) < 24
                   THEN TRY_CAST(replace(raw_time, 'T', ' ') AS TIMESTAMP) END END AS obs_time
  FROM keyed_typed
)"""

# One row per (location_id, obs_time): the earliest-ingested poll and the poll count.
DEDUP_OBSERVATIONS_CTE = KEYED_OBSERVATIONS_CTE + r""", dedup_ranked AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY location_id, obs_time ORDER BY "timestamp" ASC NULLS LAST, partition, "offset") AS rn,
    COUNT(*) OVER (PARTITION BY location_id, obs_time) AS polls
  FROM keyed WHERE location_id IS NOT NULL AND obs_time IS NOT NULL
), dedup AS (
  SELECT location_id, obs_time, temperature, weathercode, is_day, "timestamp", partition, "offset", polls
  FROM dedup_ranked WHERE rn = 1
), obs_temp AS (
  SELECT * FROM dedup WHERE temperature IS NOT NULL AND NOT isnan(temperature)
), times AS (
  SELECT DISTINCT location_id, obs_time FROM keyed WHERE location_id IS NOT NULL AND obs_time IS NOT NULL
)"""

KEYED_OBSERVATIONS_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + r"""
SELECT partition, "offset", location_id, message_ts, "timestamp", temperature, weathercode, is_day, raw_time, obs_time
FROM keyed"""

DEDUP_OBSERVATIONS_SQL = "WITH " + DEDUP_OBSERVATIONS_CTE + r"""
SELECT location_id, obs_time, temperature, weathercode, is_day, "timestamp", partition, "offset", polls FROM dedup"""

QUARANTINE_BAD_MESSAGES_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + r"""
SELECT m.partition, m."offset", m.key, m.value, m."timestamp"
FROM keyed k JOIN messages m ON m.partition = k.partition AND m."offset" = k."offset" AND m.topic = 'weather_data'
WHERE k."timestamp" IS NULL AND k.temperature IS NULL AND k.weathercode IS NULL AND k.is_day IS NULL
  AND k.raw_time IS NULL"""

SCHEMA_DRIFT_REPORT_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + r""", objs AS (
  SELECT partition, "offset", obj FROM keyed_obj WHERE obj IS NOT NULL
), names AS (
  SELECT DISTINCT partition, "offset", unnest(json_keys(obj)) AS field FROM objs
)
SELECT field, COUNT(*) AS messages,
  field IN ('timestamp', 'temperature', 'weathercode', 'is_day', 'raw_time') AS expected,
  (SELECT COUNT(*) FROM objs) AS objects_total
FROM names GROUP BY field"""

KEY_HEAVY_HITTERS_SQL = r"""
SELECT key, COUNT(*) AS messages, COUNT(*) / (SELECT COUNT(*) FROM messages) AS share
FROM messages GROUP BY key HAVING COUNT(*) / (SELECT COUNT(*) FROM messages) >= 0.01"""

DUPLICATE_PUBLISHES_SQL = r"""
SELECT key, value, "timestamp", COUNT(*) AS copies,
  arg_min(partition, (partition, "offset")) AS first_partition,
  arg_min("offset", (partition, "offset")) AS first_offset
FROM messages GROUP BY key, value, "timestamp" HAVING COUNT(*) >= 2"""

LATE_MESSAGES_SQL = r"""
SELECT partition, "offset", "timestamp", epoch(prior_max) - epoch("timestamp") AS lateness_s
FROM (
  SELECT partition, "offset", "timestamp",
    MAX("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM messages)
WHERE epoch(prior_max) - epoch("timestamp") > 3600"""

MESSAGE_FAULT_REPORT_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + r""", f AS (
  SELECT t.partition, t."offset", t.key, m.value, t.txt,
    CASE WHEN json_valid(t.txt) THEN t.txt END AS js
  FROM keyed_txt t JOIN messages m ON m.partition = t.partition AND m."offset" = t."offset"
), g AS (
  SELECT *, CASE WHEN js IS NOT NULL AND json_type(js) = 'OBJECT' THEN js END AS obj FROM f
)
SELECT partition, "offset",
  CASE
    WHEN value IS NULL OR octet_length(value) = 0 THEN 'null_value'
    WHEN js IS NULL THEN 'not_json'
    WHEN obj IS NULL THEN 'not_object'
    WHEN NOT (json_exists(obj, '$.timestamp') AND json_exists(obj, '$.temperature') AND json_exists(obj, '$.weathercode')
              AND json_exists(obj, '$.is_day') AND json_exists(obj, '$.raw_time')) THEN 'missing_field'
    WHEN json_type(obj, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
      OR json_type(obj, '$.temperature') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
      OR (json_type(obj, '$.weathercode') <> 'NULL' AND NOT (json_type(obj, '$.weathercode') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract(obj, '$.weathercode') AS INTEGER) IS NOT NULL))
      OR (json_type(obj, '$.is_day') <> 'NULL' AND NOT (json_type(obj, '$.is_day') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract(obj, '$.is_day') AS INTEGER) IS NOT NULL))
      OR json_type(obj, '$.raw_time') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN 'wrong_type'
    WHEN len(list_filter(json_keys(obj), lambda k: k NOT IN ('timestamp', 'temperature', 'weathercode', 'is_day', 'raw_time'))) > 0
      THEN 'extra_field'
    ELSE 'ok' END AS fault,
  CASE WHEN key IS NULL THEN 'null_key'
       WHEN regexp_full_match(try(decode(key)), '[0-9]+') AND TRY_CAST(try(decode(key)) AS BIGINT) IS NOT NULL THEN 'ok'
       ELSE 'malformed' END AS key_status
FROM g"""

PUBLISH_LATENCY_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + r""", d AS (
  SELECT CAST(timezone('UTC', message_ts) AS DATE) AS day, epoch(message_ts) - "timestamp" AS delay_s
  FROM keyed WHERE "timestamp" IS NOT NULL AND NOT isnan("timestamp") AND NOT isinf("timestamp")
)
SELECT day, COUNT(*) AS messages, MIN(delay_s) AS min_delay_s, AVG(delay_s) AS mean_delay_s,
  MAX(delay_s) AS max_delay_s, COUNT(*) FILTER (WHERE delay_s > 60.0) AS slow,
  COUNT(*) FILTER (WHERE delay_s < 0) AS negative
FROM d GROUP BY day"""

DECODE_VALUE_SQL = r"""
SELECT partition, "offset", try(decode(value)) AS json_str FROM messages"""

PARSE_MESSAGES_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + r"""
SELECT partition, "offset", "timestamp", temperature, weathercode, is_day, raw_time FROM keyed"""
