"""Micro-batch ingestion of the orders topic into a keyed order store.

Per micro-batch (``foreachBatch``) the writer decodes and checks every record
once, keeps rejects with the names of the rules they break, keeps the first
valid message of each order id by arrival ``(timestamp, partition, offset)``,
inserts only ids the store lacks, reports same-id different-payload messages
as conflicts and logs the batch's counts. The batch is decoded once and
persisted for its few actions, and released afterwards.

With ``category_deltas`` (or ``customer_hour_deltas``) each batch also writes
the order count and value of the orders it newly stored, per category (or per
customer and clock hour); summing the deltas gives running totals that each
batch updates in time proportional to the batch.

``foreachBatch`` is at-least-once; the store makes it exactly-once: the outputs
of a batch become visible together when the batch is logged, and a logged batch
is not processed again. Errors stop the query by default, so the failed batch
replays on restart; the ``quarantine`` policy instead saves the whole batch
aside, without any of its other outputs, and lets later batches go on.
:func:`ingest_quarantined` stores such batches later.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflux.functions.times import hour_start
from orderflux.operators.contract import check_records, wire_columns
from orderflux.operators.envelopes import arrival, distinct_records
from orderflux.operators.keyed import differing_fields, first_by_arrival
from orderflux.operators.topk import top_k
from orderflux.schema import PAYLOAD_FIELDS, STORED_FIELDS
from orderflux.sinks.store import ParquetOrderStore

LOG = logging.getLogger("orderflux.ingest")

#: Ends the writer's name of batches that are ingested from the quarantine.
AGAIN = "-again"


def writer_name(checkpoint: str) -> str:
    """Stable name of the writer behind a checkpoint: restarts keep it, a new checkpoint gets a new one."""
    return "w" + hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def newest_first() -> list:
    return [F.col("order_timestamp").desc_nulls_last(), F.col("order_id").desc()]


class OrderBatchWriter:
    """The ``foreachBatch`` function of topic ingestion."""

    def __init__(
        self,
        store: ParquetOrderStore,
        catalog: DataFrame,
        writer: str,
        policy: str = "fail",
        preview: bool = False,
        latest_k: int | None = None,
        category_deltas: bool = False,
        customer_hour_deltas: bool = False,
    ):
        if policy not in ("fail", "quarantine"):
            raise ValueError("policy must be 'fail' or 'quarantine'")
        self.store = store
        self.catalog = catalog
        self.writer = writer
        self.policy = policy
        self.preview = preview
        self.latest_k = latest_k
        self.category_deltas = category_deltas
        self.customer_hour_deltas = customer_hour_deltas

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.policy == "fail":
            self.process(batch, batch_id)
            return
        try:
            self.process(batch, batch_id)
        except Exception as err:
            LOG.error("batch %s failed, saving it to quarantine: %s", batch_id, err)
            self.store.begin(self.writer, batch_id)
            saved = batch.withColumn("error", F.lit(f"{type(err).__name__}: {err}"))
            self.store.write_side("quarantine", saved, self.writer, batch_id)
            self.store.commit(self.writer, batch_id, "quarantined")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write all outputs of a batch and log it; a batch that is logged already is left alone."""
        store = self.store
        if not store.begin(self.writer, batch_id):
            LOG.info("batch %s is stored already", batch_id)
            return
        checked = distinct_records(
            check_records(batch, self.catalog).select(
                "topic", "partition", "offset", "timestamp", F.when(~F.col("valid"), F.col("value_text")).alias("value_text"),
                "violations", "valid", *[F.col("typed")[c].alias(c) for c in STORED_FIELDS], *(["wire"] if self.preview else []),
            )
        ).persist(StorageLevel.MEMORY_AND_DISK)
        held = [checked]
        try:
            totals = checked.agg(F.count(F.lit(1)).alias("n"), F.count_if("valid").alias("v")).first()
            counts = {"records": totals["n"], "valid": totals["v"], "rejected": totals["n"] - totals["v"], "new_orders": 0, "conflicts": 0}
            LOG.info("batch %s: %s records", batch_id, counts["records"])
            if not counts["records"]:
                store.commit(self.writer, batch_id, "empty", counts)
                return
            if self.preview:
                self.show_preview(checked, batch_id)
            if counts["rejected"]:
                rejects = checked.where(~F.col("valid")).select("topic", "partition", "offset", "timestamp", "value_text", "violations")
                store.write_side("rejects", rejects, self.writer, batch_id)

            valid = checked.where(F.col("valid")).select("topic", "partition", "offset", "timestamp", *STORED_FIELDS)
            first = first_by_arrival(valid).select(*STORED_FIELDS).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(first)
            existing = store.existing(first.select("order_id"), self.writer, batch_id).withColumn("_stored", F.lit(True))
            # per order id of the batch: the stored row if there is one, else its first message
            kept = first.unionByName(existing, allowMissingColumns=True).groupBy("order_id").agg(
                F.max_by(F.struct(*PAYLOAD_FIELDS), F.coalesce("_stored", F.lit(False))).alias("kept"),
                F.max("_stored").alias("_stored"),
            ).select("order_id", "_stored", "kept.*").persist(StorageLevel.MEMORY_AND_DISK)
            held.append(kept)
            new = kept.where("_stored is null").select(*STORED_FIELDS)
            counts["new_orders"] = new.count()

            other = kept.select("order_id", *[F.col(c).alias("k_" + c) for c in PAYLOAD_FIELDS])
            conflicts = valid.join(other, "order_id").withColumn("fields", differing_fields("", "k_")).where(F.size("fields") > 0)
            conflicts = conflicts.persist(StorageLevel.MEMORY_AND_DISK)
            held.append(conflicts)
            counts["conflicts"] = conflicts.count()
            if counts["conflicts"]:
                store.write_side("conflicts", conflicts, self.writer, batch_id)
            if self.latest_k:
                self.refresh_latest(new, batch_id)
            if self.category_deltas:
                delta = new.groupBy("product_category").agg(
                    F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast("decimal(20,2)").alias("revenue")
                )
                store.write_side("category_deltas", delta, self.writer, batch_id)
            if self.customer_hour_deltas:
                hour = hour_start(F.col("order_timestamp")).alias("hour")
                delta = new.groupBy("customer_id", hour).agg(
                    F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast("decimal(20,2)").alias("value")
                )
                store.write_side("customer_hour_deltas", delta, self.writer, batch_id)
            if counts["new_orders"]:  # last, as a database shows them at once
                store.write_rows(new, self.writer, batch_id)
            store.commit(self.writer, batch_id, "stored", counts)
        finally:
            for df in held:
                df.unpersist()

    def show_preview(self, checked: DataFrame, batch_id: int) -> None:
        """Print the batch's first 20 records by arrival, decoded and untruncated, and keep them as JSON lines."""
        first = checked.orderBy(*arrival()).limit(20).select(*wire_columns(), F.col("timestamp").alias("kafka_timestamp"))
        rows = self.store.spark.createDataFrame(first.collect(), first.schema).coalesce(1)
        print(f"batch {batch_id}")
        rows.show(20, truncate=False)
        lines = rows.select(F.monotonically_increasing_id().cast("int").alias("preview_row"), F.to_json(F.struct("*")).alias("json"))
        self.store.write_side("preview", lines, self.writer, batch_id)

    def refresh_latest(self, new: DataFrame, batch_id: int) -> None:
        """Update the newest-k snapshot from the previous snapshot and this batch's new rows."""
        snaps = self.store.side("latest").where((F.col("writer") == self.writer) & (F.col("batch") < batch_id))
        last = snaps.agg(F.max("batch")).first()[0]
        before = self.store.read() if last is None else snaps.where(F.col("batch") == last)
        candidates = before.select(*STORED_FIELDS).unionByName(new)
        self.store.write_side("latest", top_k(candidates, self.latest_k, newest_first()), self.writer, batch_id)


def ingest_quarantined(store: ParquetOrderStore, catalog: DataFrame, **options) -> list[tuple[str, int]]:
    """Ingest every batch that was saved aside after its write failed; returns their writers and batch ids.

    Each is stored under an identity of its own, ``<writer>-again`` and its batch id, so running this again stores
    nothing more. The saved records stay where they are. ``options`` are those of :class:`OrderBatchWriter`.
    """
    saved = store.side("quarantine")
    batches = [(row["writer"], row["batch"]) for row in saved.select("writer", "batch").distinct().orderBy("writer", "batch").collect()]
    for writer, batch in batches:
        records = saved.where((F.col("writer") == writer) & (F.col("batch") == batch)).drop("error", "writer", "batch")
        OrderBatchWriter(store, catalog, f"{writer}{AGAIN}", **options).process(records, batch)
    return batches


def ingest_stream(
    source: DataFrame,
    store: ParquetOrderStore,
    catalog: DataFrame,
    checkpoint: str,
    *,
    policy: str = "fail",
    trigger: dict | None = None,
    preview: bool = False,
    latest_k: int | None = None,
    category_deltas: bool = False,
    customer_hour_deltas: bool = False,
    query_name: str | None = None,
    writer: OrderBatchWriter | None = None,
) -> StreamingQuery:
    """Start the checkpointed ingestion of a stream of envelopes into ``store``.

    ``trigger`` defaults to ``availableNow`` (drain what is there, in batches
    bounded by the source's per-trigger limits, then stop); pass
    ``{"processingTime": "10 seconds"}`` to keep up with new records.
    """
    writer = writer or OrderBatchWriter(
        store,
        catalog,
        writer_name(checkpoint),
        policy=policy,
        preview=preview,
        latest_k=latest_k,
        category_deltas=category_deltas,
        customer_hour_deltas=customer_hour_deltas,
    )
    ws = source.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).outputMode("append")
    if query_name:
        ws = ws.queryName(query_name)
    return ws.trigger(**(trigger or {"availableNow": True})).start()


def ingest_batch(messages: DataFrame, store: ParquetOrderStore, catalog: DataFrame, writer: str, batch_id: int = 0) -> DataFrame:
    """Ingest a bounded batch of envelopes (a topic replay) as one batch; returns the rows it added."""
    OrderBatchWriter(store, catalog, writer).process(messages, batch_id)
    return store.batch_rows(writer, batch_id)
