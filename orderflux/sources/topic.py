"""Reading the orders topic as a stream or as a bounded batch.

In production the topic is Kafka, read with Spark's ``kafka`` source. The
same envelope rows can also be landed as Parquet files; the file readers here
give the identical schema, so every downstream function works on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflux.schema import DEFAULT_TOPIC, ENVELOPE


def kafka_stream_options(
    servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of a topic subscription. Expired offsets fail the query unless allowed."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def kafka_stream(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC, **kwargs) -> DataFrame:
    """Unbounded stream of the topic's envelopes (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_stream_options(servers, topic, **kwargs)).load()


def kafka_replay(
    spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC, starting: str = "earliest", ending: str = "latest"
) -> DataFrame:
    """All retained records from ``starting`` to ``ending`` offsets as one bounded batch."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", ending)
        .load()
    )


def _glob(path: str) -> str:
    # A file stream source lists a folder; a single landed file is matched by a glob.
    return path if any(ch in path for ch in "*?[{") or not path.endswith(".parquet") else path + "*"


def envelope_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed envelope files under ``path`` (a folder, a glob or one file)."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_glob(path))


def envelope_batch(spark: SparkSession, path: str) -> DataFrame:
    """All landed envelope files under ``path`` as one bounded batch."""
    return spark.read.schema(ENVELOPE).parquet(path)
