"""Connector option maps: what the topic reader and publisher ask Kafka for."""
from orderflux.sources.topic import _glob, kafka_stream_options


def test_subscription_defaults_fail_on_lost_offsets():
    opts = kafka_stream_options("broker:9092")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "orders",
        "startingOffsets": "latest",
        "failOnDataLoss": "true",
    }
    bounded = kafka_stream_options("b:1", "t", "earliest", False, max_offsets_per_trigger=1000, min_partitions=64)
    assert bounded["maxOffsetsPerTrigger"] == "1000" and bounded["minPartitions"] == "64"
    assert bounded["failOnDataLoss"] == "false"


def test_landed_paths():
    assert _glob("/data/topic") == "/data/topic"
    assert _glob("/data/order_messages.parquet") == "/data/order_messages.parquet*"
    assert _glob("/data/*.parquet") == "/data/*.parquet"
