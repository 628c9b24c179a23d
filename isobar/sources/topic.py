"""The message topic as a stream or a batch.

In production the topic is Kafka (``format="kafka"``). Offline, and in tests, a
topic is a folder of Parquet files with Kafka's seven source columns; the file
stream source reads it with the same downstream code. Both forms replay from
the earliest retained record when a query starts without a checkpoint.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from isobar.schemas import DEFAULT_TOPIC, MESSAGE


@dataclass(frozen=True)
class TopicSource:
    """Where a topic lives and how a streaming query reads it.

    kind: "kafka" or "files".
    brokers / topic: Kafka bootstrap servers and topic name.
    path / file_glob: the folder of a file topic and an optional file-name filter.
    max_offsets_per_trigger: cap on records one micro-batch reads. Kafka enforces it
        natively; a file topic enforces it through ``records_per_file`` (each log file
        holds at most that many records, see ``sinks.topic.publish_file_topic``).
    starting_offsets: Kafka ``startingOffsets`` ("earliest" or a JSON offsets map),
        only used when the query has no checkpoint yet.
    partitions: number of partitions of a Kafka topic. Starting at given offsets needs it, since Kafka then
        wants every partition named.
    min_partitions: Kafka ``minPartitions``: split large topic partitions over more
        tasks (a one-partition topic otherwise reads in one task).
    """

    kind: str = "kafka"
    brokers: str = "kafka:9092"
    topic: str = DEFAULT_TOPIC
    path: str | None = None
    file_glob: str | None = None
    max_offsets_per_trigger: int | None = None
    records_per_file: int | None = None
    starting_offsets: str = "earliest"
    min_partitions: int | None = None
    partitions: int | None = None
    options: dict = field(default_factory=dict)

    def kafka_options(self) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "true",
        }
        if self.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        if self.min_partitions:
            opts["minPartitions"] = str(self.min_partitions)
        opts.update({k: str(v) for k, v in self.options.items()})
        return opts

    def file_options(self) -> dict[str, str]:
        opts: dict[str, str] = {}
        if self.file_glob:
            opts["pathGlobFilter"] = self.file_glob
        if self.max_offsets_per_trigger:
            if not self.records_per_file:
                raise ValueError("a file topic needs records_per_file to cap offsets per batch")
            if self.records_per_file > self.max_offsets_per_trigger:
                raise ValueError("log files hold more records than the per-batch cap")
            opts["maxFilesPerTrigger"] = str(self.max_offsets_per_trigger // self.records_per_file)
        opts.update({k: str(v) for k, v in self.options.items()})
        return opts


def file_topic(path: str, file_glob: str | None = None, **kw) -> TopicSource:
    return TopicSource(kind="files", path=path, file_glob=file_glob, **kw)


def kafka_topic(brokers: str = "kafka:9092", topic: str = DEFAULT_TOPIC, **kw) -> TopicSource:
    return TopicSource(kind="kafka", brokers=brokers, topic=topic, **kw)


def topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The topic as a streaming DataFrame with Kafka's seven columns."""
    if source.kind == "kafka":
        return spark.readStream.format("kafka").options(**source.kafka_options()).load()
    if source.kind == "files":
        return (spark.readStream.schema(MESSAGE).options(**source.file_options())
                .parquet(source.path))
    raise ValueError(f"unknown topic kind {source.kind!r}")


def topic_batch(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The retained topic as a batch DataFrame (same columns as ``topic_stream``)."""
    if source.kind == "kafka":
        opts = {k: v for k, v in source.kafka_options().items() if k != "maxOffsetsPerTrigger"}
        return spark.read.format("kafka").options(**opts).load()
    reader = spark.read.schema(MESSAGE)
    if source.file_glob:
        reader = reader.option("pathGlobFilter", source.file_glob)
    return reader.parquet(source.path)


def starting_offsets_json(topic: str, offsets: dict[int, int]) -> str:
    """Kafka ``startingOffsets`` JSON for explicit per-partition offsets."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(offsets.items())}})
