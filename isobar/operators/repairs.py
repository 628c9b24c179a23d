"""A second, tolerant reading of fields that the record's strict types read as null."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.functions.fields import location_id_from_key
from isobar.functions.json_values import (NUMBER_KINDS, as_double, as_text, json_kind, object_text, parse_once, parse_record_frame,
                                          utf8_text)
from isobar.operators.messages import KEYED_OBSERVATIONS_CTE
from isobar.schemas import RECORD_FIELDS

_NUMBER = r"\A\s*[+-]?[0-9]+(\.[0-9]+)?\s*\z"
_WHOLE = r"\A\s*([+-]?[0-9]+)(\.0+)?\s*\z"


def _value(fields: Column, name: str) -> Column:
    """The value sent under ``name``; if it is absent, under the one name that differs only in upper and lower case."""
    exact = F.filter(fields, lambda e: e["key"] == name)
    alike = F.filter(fields, lambda e: F.lower(e["key"]) == name)
    one = F.size(F.array_distinct(F.transform(alike, lambda e: e["key"]))) == 1
    return F.when(F.size(exact) > 0, F.try_element_at(exact, F.lit(-1))["value"]).when(one, F.try_element_at(alike, F.lit(-1))["value"])


def _double(value: Column, kind: Column) -> Column:
    text = F.when(kind == "string", F.variant_get(value, "$", "string"))
    return F.coalesce(as_double(value, kind), F.when(text.rlike(_NUMBER), F.trim(F.regexp_replace(text, r"\s", "")).try_cast("double")))


def _int(value: Column, kind: Column) -> Column:
    return F.regexp_extract(F.when(kind.isin("string", *NUMBER_KINDS), F.variant_get(value, "$", "string")), _WHOLE, 1).try_cast("int")


def _flag(value: Column, kind: Column) -> Column:
    return F.coalesce(F.when(kind == "boolean", F.variant_get(value, "$", "boolean").cast("int")), _int(value, kind))


def repaired_messages(messages: DataFrame) -> DataFrame:
    """Messages that gain a field by a tolerant reading, with all five fields after it and the names gained.

    Values that the strict reading finds never change. Names may differ in case. Numbers may be sent as text, whole
    numbers with a fraction of zeros, and is_day as a boolean. Only messages with a null field are parsed again.
    """
    place = ["partition", "offset", "location_id"]
    sent = messages.select("partition", "offset", location_id_from_key(F.col("key")).alias("location_id"), utf8_text(F.col("value")).alias("text"))
    strict = parse_record_frame(sent, F.col("text"), [*place, "text"])
    kept = [*place, *RECORD_FIELDS]
    null = reduce(operator.or_, [F.col(name).isNull() for name in RECORD_FIELDS])
    named = F.struct(F.from_json(object_text(F.col("text")), "map<string,variant>").alias("map"))
    entries = parse_once(strict.where(null), kept, named).where("map is not null").withColumn("map", F.map_entries("map"))
    values = entries.select(*kept, *[_value(F.col("map"), n).alias(f"v_{n}") for n in RECORD_FIELDS])
    kinds = values.select("*", *[json_kind(F.col(f"v_{n}")).alias(f"k_{n}") for n in RECORD_FIELDS])
    readers = dict(zip(RECORD_FIELDS, (_double, _double, _int, _flag, as_text)))
    again = kinds.select(*kept, *[F.coalesce(n, read(F.col(f"v_{n}"), F.col(f"k_{n}"))).alias(f"r_{n}") for n, read in readers.items()])
    gained = F.concat_ws(",", *[F.when(F.col(n).isNull() & F.col(f"r_{n}").isNotNull(), n) for n in RECORD_FIELDS])
    return (again.select(*place, *[F.col(f"r_{n}").alias(n) for n in RECORD_FIELDS], gained.alias("repaired"))
            .where("repaired <> ''"))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB)

def _sql_value(name: str) -> str:
    return f"""CASE WHEN json_exists(obj, '$.{name}') THEN json_extract(obj, '$.{name}')
      WHEN len(list_filter(json_keys(obj), lambda k: lower(k) = '{name}')) = 1
      THEN json_extract(obj, '$.' || list_filter(json_keys(obj), lambda k: lower(k) = '{name}')[1]) END AS v_{name}"""


_SQL_NUMBER = r"""COALESCE(k.{0}, CASE WHEN json_type(v_{0}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v_{0} AS DOUBLE)
    WHEN json_type(v_{0}) = 'VARCHAR' AND regexp_full_match(v_{0} ->> '$', '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(trim(v_{0} ->> '$') AS DOUBLE) END)"""
_SQL_WHOLE = r"""COALESCE(k.{0}, CASE WHEN json_type(v_{0}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
    AND regexp_full_match(v_{0} ->> '$', '\s*[+-]?[0-9]+(\.0+)?\s*') THEN TRY_CAST(trim(v_{0} ->> '$') AS INTEGER)
    WHEN '{0}' = 'is_day' AND json_type(v_{0}) = 'BOOLEAN' THEN CAST(CAST(v_{0} AS VARCHAR) = 'true' AS INTEGER) END)"""

REPAIR_MISTYPED_MESSAGES_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + ", named AS (SELECT partition, \"offset\", " + ", ".join(
    _sql_value(n) for n in RECORD_FIELDS) + " FROM keyed_obj WHERE obj IS NOT NULL), again AS (SELECT k.partition, k.\"offset\", k.location_id, " + (
    ", ".join(_SQL_NUMBER.format(n) + f" AS r_{n}" for n in ("timestamp", "temperature")) + ", " +
    ", ".join(_SQL_WHOLE.format(n) + f" AS r_{n}" for n in ("weathercode", "is_day"))) + r""",
  COALESCE(k.raw_time, CASE WHEN json_type(v_raw_time) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN v_raw_time ->> '$' END) AS r_raw_time,
  k."timestamp", k.temperature, k.weathercode, k.is_day, k.raw_time
  FROM keyed k JOIN named USING (partition, "offset"))
SELECT partition, "offset", location_id, r_timestamp AS "timestamp", r_temperature AS temperature, r_weathercode AS weathercode,
  r_is_day AS is_day, r_raw_time AS raw_time, repaired
FROM (SELECT *, concat_ws(',', """ + ", ".join(f"CASE WHEN \"{n}\" IS NULL AND r_{n} IS NOT NULL THEN '{n}' END" for n in RECORD_FIELDS) + r""") AS repaired FROM again)
WHERE repaired <> ''"""
