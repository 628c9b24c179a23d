"""Schemas of the tables and records the pipeline reads and writes."""

from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

# The five observation fields, in archive (CSV column) order.
RECORD_FIELDS = ("timestamp", "temperature", "weathercode", "is_day", "raw_time")

OBSERVATION = StructType([
    StructField("timestamp", DoubleType()),
    StructField("temperature", DoubleType()),
    StructField("weathercode", IntegerType()),
    StructField("is_day", IntegerType()),
    StructField("raw_time", StringType()),
])

# The four keys an API body's current_weather object must carry.
CURRENT_WEATHER_KEYS = ("time", "temperature", "weathercode", "is_day")

# Columns of a message as a Kafka source delivers it.
MESSAGE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

LOCATION = StructType([
    StructField("location_id", LongType()),
    StructField("name", StringType()),
    StructField("latitude", StringType()),
    StructField("longitude", StringType()),
    StructField("timezone", StringType()),
    StructField("enabled", BooleanType()),
    StructField("created_at", TimestampType()),
])

RESPONSE = StructType([
    StructField("response_id", LongType()),
    StructField("location_id", LongType()),
    StructField("scheduled_at", TimestampType()),
    StructField("attempt", IntegerType()),
    StructField("fetched_at", DoubleType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
])

# Response outcomes, in the order their conditions are tested.
OUTCOMES = ("network_error", "http_error", "invalid_json", "bad_shape", "no_current_weather", "ok")

DEFAULT_TOPIC = "weather_data"
