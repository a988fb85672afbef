"""Printing a decoded stream to the console, as an operator watches the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflux.operators.contract import wire_columns
from orderflux.plans.topic import decoded


def decoded_with_record_time(source: DataFrame) -> DataFrame:
    """The eight wire fields of every record plus ``kafka_timestamp``; nothing filtered or deduplicated."""
    return decoded(source).select(*wire_columns(), F.col("timestamp").alias("kafka_timestamp"))


def start_console(source: DataFrame, checkpoint: str, num_rows: int = 20, trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch (at most ``num_rows`` rows, untruncated) with Spark's console sink."""
    return (
        decoded_with_record_time(source)
        .writeStream.format("console")
        .option("truncate", "false")
        .option("numRows", str(num_rows))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
