"""Streaming and ingestion jobs over the orders topic.

Each ``*_job(spark, folder)`` reads ``order_messages`` from ``folder`` as a
stream (or, for the replay, as one bounded batch), runs it to the end of the
available data with a checkpoint in a fresh work folder under
``spark.checkpoint.dir``, and returns what the sink then holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflux.operators.contract import wire_columns
from orderflux.operators.envelopes import distinct_records
from orderflux.operators.topk import top_k
from orderflux.plans.store import publish_store_as_messages
from orderflux.plans.topic import decoded
from orderflux.schema import RECORD_KEY, STORED_FIELDS, TOTAL_MONEY
from orderflux.session import job_workspace
from orderflux.sinks.store import ParquetOrderStore
from orderflux.sources.topic import envelope_batch, envelope_stream
from orderflux.streaming.ingest import ingest_batch, ingest_stream, newest_first, writer_name
from orderflux.streaming.monitors import (
    event_lag_stream,
    hourly_counts,
    latest_snapshot,
    reject_rate,
    start_append,
    start_snapshots,
)
from orderflux.streaming.republish import clean_messages, start_republish
from orderflux.tables import OrderTables
from orderflux.topics import FileTopic, KafkaTopic


def _finish(query) -> None:
    query.awaitTermination()


def run_ingest(
    spark: SparkSession,
    folder: str,
    job: str,
    *,
    base: bool = True,
    latest_k: int | None = None,
    preview: bool = False,
    max_files_per_trigger: int | None = None,
    policy: str = "fail",
    category_deltas: bool = False,
    customer_hour_deltas: bool = False,
) -> tuple[ParquetOrderStore, str]:
    """Stream the folder's topic into a new Parquet store; returns the store and its writer name."""
    t = OrderTables(spark, folder)
    work = job_workspace(spark, job)
    store = ParquetOrderStore(spark, f"{work}/store", base=t.store if base else None)
    checkpoint = f"{work}/checkpoint"
    source = envelope_stream(spark, t.messages_path(), max_files_per_trigger)
    _finish(
        ingest_stream(
            source,
            store,
            t.catalog,
            checkpoint,
            latest_k=latest_k,
            preview=preview,
            policy=policy,
            category_deltas=category_deltas,
            customer_hour_deltas=customer_hour_deltas,
        )
    )
    return store, writer_name(checkpoint)


def topic_to_store_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table after streaming the whole topic in: stored rows plus each new id's first valid message."""
    store, _ = run_ingest(spark, folder, "topic_to_store_ingest")
    return store.read()


def topic_to_parquet_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """The Parquet order store after streaming the topic in, with each row's ``order_date``."""
    store, _ = run_ingest(spark, folder, "topic_to_parquet_store")
    return store.read_dated()


def live_latest_orders_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The newest-``k`` snapshot kept current by the ingestion stream, read after its last batch."""
    store, writer = run_ingest(spark, folder, "live_latest_orders", latest_k=k)
    snaps = store.side("latest").where(F.col("writer") == writer)
    last = snaps.agg(F.max("batch").alias("_b"))
    if snaps.isEmpty():  # no record has arrived: the stored orders are the newest
        return top_k(store.read().select(*STORED_FIELDS), k, newest_first())
    return snaps.join(F.broadcast(last), snaps["batch"] == last["_b"]).select(*STORED_FIELDS, "rank")


def batch_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records per micro-batch of the ingestion stream, as the job logs them."""
    store, writer = run_ingest(spark, folder, "batch_row_counts")
    return store.side("batch_log").where(F.col("writer") == writer).select(
        F.col("batch").alias("batch_id"), "records", "valid", "rejected", "new_orders", "conflicts", "status"
    )


def batch_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty decoded rows of each micro-batch, printed untruncated before the write and kept."""
    store, writer = run_ingest(spark, folder, "batch_preview", preview=True)
    return store.side("preview").where(F.col("writer") == writer).select(F.col("batch").alias("batch_id"), "preview_row", "json")


def topic_replay_batch_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the retained topic as one bounded batch; returns the orders it added to the keyed table."""
    t = OrderTables(spark, folder)
    work = job_workspace(spark, "topic_replay_batch_ingest")
    store = ParquetOrderStore(spark, f"{work}/store", base=t.store)
    return ingest_batch(envelope_batch(spark, t.messages_path()), store, t.catalog, writer="replay", batch_id=0)


def ingest_rejects_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record failing validation, written to the quarantine table and read back."""
    t = OrderTables(spark, folder)
    work = job_workspace(spark, "ingest_rejects_quarantine")
    store = ParquetOrderStore(spark, f"{work}/store", base=t.store)
    ingest_batch(envelope_batch(spark, t.messages_path()), store, t.catalog, writer="replay", batch_id=0)
    return store.side("rejects").select("topic", "partition", "offset", "value_text", "timestamp", "violations")


def topic_to_console_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic, print each micro-batch decoded (20 rows, untruncated) and keep every row."""
    from orderflux.streaming.console import decoded_with_record_time

    t = OrderTables(spark, folder)
    work = job_workspace(spark, "topic_to_console_decode")
    out = f"{work}/decoded"

    def show_and_keep(batch: DataFrame, batch_id: int) -> None:
        rows = decoded_with_record_time(batch)
        print(f"batch {batch_id}")
        rows.show(20, truncate=False)
        rows.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    source = envelope_stream(spark, t.messages_path())
    q = source.writeStream.foreachBatch(show_and_keep).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    _finish(q)
    schema = (
        "customer_id int, order_id string, product_name string, product_category string, unit_price double, "
        "quantity int, total_price double, order_timestamp string, kafka_timestamp timestamp, batch bigint"
    )
    return spark.read.schema(schema).parquet(out).drop("batch")


def stream_hourly_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final hourly record and valid counts of the monitoring stream."""
    t = OrderTables(spark, folder)
    work = job_workspace(spark, "stream_hourly_counts")
    result = hourly_counts(envelope_stream(spark, t.messages_path()), t.catalog)
    _finish(start_snapshots(result, f"{work}/snapshots", f"{work}/checkpoint"))
    return latest_snapshot(spark, f"{work}/snapshots", "window_start timestamp, window_end timestamp, records bigint, valid bigint")


def stream_reject_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final hourly reject rate of the data-quality stream."""
    t = OrderTables(spark, folder)
    work = job_workspace(spark, "stream_reject_rate")
    result = reject_rate(envelope_stream(spark, t.messages_path()), t.catalog)
    _finish(start_snapshots(result, f"{work}/snapshots", f"{work}/checkpoint"))
    return latest_snapshot(spark, f"{work}/snapshots", "hour timestamp, records bigint, rejected bigint, reject_rate double")


def stream_event_time_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct valid record, its lag class, from the append-only lag stream."""
    t = OrderTables(spark, folder)
    work = job_workspace(spark, "stream_event_time_lag")
    result = event_lag_stream(envelope_stream(spark, t.messages_path()), t.catalog)
    _finish(start_append(result, f"{work}/lags", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/lags")


def _first_valid_store(spark: SparkSession, folder: str, job: str, **kwargs) -> tuple[ParquetOrderStore, str]:
    return run_ingest(spark, folder, job, base=False, **kwargs)


def stream_category_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per category over the first valid message of each order id on the topic.

    Each micro-batch writes the delta of the orders it newly kept; the totals
    are the sum of all deltas so far, so they are current after every batch.
    """
    store, writer = _first_valid_store(spark, folder, "stream_category_totals", category_deltas=True)
    deltas = store.side("category_deltas").where(F.col("writer") == writer)
    return deltas.groupBy("product_category").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast(TOTAL_MONEY).alias("revenue")
    )


def stream_customer_bursts_job(spark: SparkSession, folder: str, threshold: int = 30) -> DataFrame:
    """Customers with at least ``threshold`` first-valid orders within one clock hour of order time.

    Each micro-batch writes per-(customer, hour) deltas of the orders it newly
    kept; the alert sums them, so an hour's count grows correctly as late
    orders for it arrive in later batches.
    """
    store, writer = _first_valid_store(spark, folder, "stream_customer_bursts", customer_hour_deltas=True)
    deltas = store.side("customer_hour_deltas").where(F.col("writer") == writer)
    return (
        deltas.groupBy("customer_id", "hour")
        .agg(F.sum("orders").alias("orders"), F.sum("value").cast(TOTAL_MONEY).alias("value"))
        .where(F.col("orders") >= threshold)
    )


def stream_clean_republish_job(spark: SparkSession, folder: str) -> DataFrame:
    """The clean topic after republishing each valid order once, keyed by its id."""
    t = OrderTables(spark, folder)
    work = job_workspace(spark, "stream_clean_republish")
    checkpoint = f"{work}/checkpoint"
    path = f"{work}/orders_clean"
    q = start_republish(envelope_stream(spark, t.messages_path()), t.catalog, path, checkpoint, writer_name(checkpoint))
    _finish(q)
    return clean_messages(spark, path).select("key", "value", "topic")


def publish_replay(messages: DataFrame, topic: FileTopic | KafkaTopic, work: str) -> DataFrame:
    """Publish each distinct record to a new ``topic``, replay that as a batch and as a stream, and count what came back.

    One row per distinct value: its decoded fields, the records sent with it, and the records with it that each replay
    returned. ``work`` is a new folder for the stream's output.
    """
    records = distinct_records(messages.select(*RECORD_KEY, "key", "value"))
    topic.publish(records.select("key", "value", "partition"))
    sink = topic.stream().select("value").writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
    _finish(sink.trigger(availableNow=True).start(f"{work}/streamed"))
    streamed = messages.sparkSession.read.schema("value binary").parquet(f"{work}/streamed")
    names = {"published": records, "batch_records": topic.replay(), "stream_records": streamed}
    tagged = [df.select("value", *[F.lit(int(n == name)).alias(n) for n in names]) for name, df in names.items()]
    counts = tagged[0].unionByName(tagged[1]).unionByName(tagged[2]).groupBy("value").agg(*[F.sum(n).alias(n) for n in names])
    return decoded(counts).select("value", *wire_columns(), *names)


def publish_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the folder's messages to a topic kept as files and compare both replays with what was sent."""
    work = job_workspace(spark, "publish_replay")
    return publish_replay(OrderTables(spark, folder).messages, FileTopic(spark, f"{work}/topic", "orders_replay"), work)


def publish_store_as_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored orders to a topic kept as files; returns the records that the topic then holds."""
    topic = FileTopic(spark, f"{job_workspace(spark, 'publish_store_as_messages')}/topic", "orders")
    topic.publish(publish_store_as_messages(OrderTables(spark, folder).store))
    return topic.replay().select("key", "value", "topic", "partition")
