"""Republish each valid order once, keyed by order id, to a clean topic.

Per micro-batch: the first valid message of each order id by arrival, minus
ids that earlier batches already emitted, becomes a keyed message whose JSON
value re-encodes the message's decoded wire fields. Each batch's output lands
in its own folder (``writer=/batch=``), so a replayed batch rewrites what it
emitted instead of emitting it again; the emitted folders are the clean
topic's key index. With a Kafka sink (``orderflux.sinks.topic.publish``) the
send itself is at-least-once, and keying by order id lets a compacted topic
collapse a resend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflux.operators.contract import check_records
from orderflux.operators.envelopes import distinct_records
from orderflux.operators.keyed import first_by_arrival
from orderflux.schema import WIRE_FIELDS
from orderflux.tables import read_or_empty

CLEAN_SCHEMA = "key binary, value binary, topic string, writer string, batch bigint"


def clean_messages(spark: SparkSession, path: str) -> DataFrame:
    """Messages emitted so far."""
    return read_or_empty(spark, CLEAN_SCHEMA, path)


class RepublishWriter:
    def __init__(self, catalog: DataFrame, path: str, writer: str, topic: str = "orders_clean"):
        self.catalog = catalog
        self.path = path.rstrip("/")
        self.writer = writer
        self.topic = topic

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = distinct_records(
            check_records(batch, self.catalog)
            .where(F.col("valid"))
            .select("topic", "partition", "offset", "timestamp", F.col("wire")["order_id"].alias("order_id"), F.col("wire").alias("wire"))
        )
        first = first_by_arrival(valid, carry=["wire"])
        emitted = clean_messages(spark, self.path).where(~((F.col("writer") == self.writer) & (F.col("batch") == batch_id)))
        emitted_keys = emitted.select(F.col("key").cast("string").alias("order_id"))
        fresh = first.join(emitted_keys, "order_id", "left_anti")
        value = F.to_json(F.struct(*[F.col("wire")[c].alias(c) for c in WIRE_FIELDS]))
        out = fresh.select(
            F.encode("order_id", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"), F.lit(self.topic).alias("topic")
        )
        out.write.mode("overwrite").parquet(f"{self.path}/writer={self.writer}/batch={batch_id}")


def start_republish(
    source: DataFrame, catalog: DataFrame, path: str, checkpoint: str, writer: str, trigger: dict | None = None
) -> StreamingQuery:
    return (
        source.writeStream.foreachBatch(RepublishWriter(catalog, path, writer))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
