"""Publishing messages to the topic: Kafka, or a Parquet file log offline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.schemas import DEFAULT_TOPIC


def publish_kafka(messages: DataFrame, brokers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Write key/value messages to Kafka; a failed send fails the job (no silent loss)."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", brokers).option("topic", topic)
     .option("kafka.acks", "all").save())


def publish_file_topic(messages: DataFrame, path: str, records_per_file: int | None = None,
                       topic: str = DEFAULT_TOPIC, mode: str = "append") -> None:
    """Append messages to a file topic with Kafka's columns.

    Messages that already carry ``topic``/``partition``/``offset`` (a replayed log)
    keep them; new ones get partition 0 and offsets after none, i.e. their row
    position is not tracked. ``records_per_file`` bounds each log file, which lets
    a reader cap the records per micro-batch by files.
    """
    cols = set(messages.columns)
    out = messages
    if "topic" not in cols:
        out = out.withColumn("topic", F.lit(topic))
    if "partition" not in cols:
        out = out.withColumn("partition", F.lit(0))
    if "offset" not in cols:
        out = out.withColumn("offset", F.lit(None).cast("bigint"))
    if "timestamp" not in cols:
        out = out.withColumn("timestamp", F.current_timestamp())
    if "timestampType" not in cols:
        out = out.withColumn("timestampType", F.lit(0))
    if "key" not in cols:
        out = out.withColumn("key", F.lit(None).cast("binary"))
    out = out.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
    writer = out.write.mode(mode)
    if records_per_file:
        writer = writer.option("maxRecordsPerFile", records_per_file)
    writer.parquet(path)


def start_kafka_stream(messages: DataFrame, brokers: str, checkpoint_path: str, topic: str = DEFAULT_TOPIC,
                       interval: str | None = None):
    """Publish a stream of key/value messages to Kafka (at-least-once, retried by the checkpoint)."""
    writer = (messages.select("key", "value").writeStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers).option("topic", topic).option("kafka.acks", "all")
              .option("checkpointLocation", checkpoint_path))
    if interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
