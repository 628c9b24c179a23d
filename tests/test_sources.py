"""Source options and session sizing (the Kafka mapping cannot run without a broker here)."""

import pytest

from isobar.session import cluster_conf
from isobar.sources.topic import file_topic, kafka_topic, starting_offsets_json


def test_kafka_option_mapping():
    src = kafka_topic("b1:9092,b2:9092", "weather_data", max_offsets_per_trigger=100000, min_partitions=64)
    assert src.kafka_options() == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "weather_data", "startingOffsets": "earliest",
        "failOnDataLoss": "true", "maxOffsetsPerTrigger": "100000", "minPartitions": "64"}


def test_starting_offsets_json():
    assert starting_offsets_json("weather_data", {1: 20, 0: 5}) == '{"weather_data": {"0": 5, "1": 20}}'


def test_file_topic_caps_batches_by_files():
    assert file_topic("/t", max_offsets_per_trigger=100, records_per_file=10).file_options() == {"maxFilesPerTrigger": "10"}
    with pytest.raises(ValueError):
        file_topic("/t", max_offsets_per_trigger=100).file_options()
    with pytest.raises(ValueError):
        file_topic("/t", max_offsets_per_trigger=5, records_per_file=10).file_options()


def test_cluster_conf_sizes_partitions():
    conf = cluster_conf(100 * 2 ** 30, executors=10, cores_per_executor=4)
    assert conf["spark.sql.shuffle.partitions"] == "800"
    assert cluster_conf(1, 10, 4)["spark.sql.shuffle.partitions"] == "80"


def test_topic_stored_as_a_folder_is_read_in_full(spark, sf0001, tmp_dir):
    from isobar.plans.queries import archive_observations, stored_topic
    from isobar.sources.tables import read_table
    from isobar.sources.topic import topic_batch
    messages = read_table(spark, sf0001, "messages")
    messages.repartition(3).write.parquet(f"{tmp_dir}/messages.parquet")
    assert topic_batch(spark, stored_topic(tmp_dir)).count() == messages.count()
    assert archive_observations(spark, tmp_dir).count() == messages.count()
