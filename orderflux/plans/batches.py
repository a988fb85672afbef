"""Queries over the batch log of the streaming job: rates, waiting times and orders that were lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflux.operators.contract import valid_orders
from orderflux.operators.keyed import first_by_arrival
from orderflux.operators.offsets import earliest_cover
from orderflux.session import job_workspace
from orderflux.sinks.store import ParquetOrderStore
from orderflux.tables import OrderTables, table_job

#: Writer name of orders that were found again.
RECOVERED = "recovered"


def stream_ingest_rates(batches: DataFrame) -> DataFrame:
    """Per attempt at a micro-batch: its records, how fast they were written, and how many offsets still waited."""
    attempts = batches.dropDuplicates(["query_id", "batch_id", "started_at"])  # copies are equal
    seconds = F.when(F.col("written_at") > F.col("started_at"), (F.unix_micros("written_at") - F.unix_micros("started_at")) / 1e6)
    waiting = F.transform("ranges", lambda r: F.coalesce(r["latest_offset"] - r["end_offset"], F.lit(0)))
    return attempts.select(
        "query_id", "batch_id", "started_at", "records", seconds.alias("seconds"),
        (F.col("records") / seconds).alias("rows_per_second"),
        F.coalesce(F.aggregate(waiting, F.lit(0).cast("bigint"), lambda total, n: total + n), F.lit(0)).alias("queue_lag"),
    )


def written_ranges(batches: DataFrame) -> DataFrame:
    """``partition, start, end, at``: the offsets that confirmed batches wrote, and when."""
    written = batches.where("written_at is not null").select("written_at", F.explode("ranges").alias("r"))
    return written.select("r.partition", F.col("r.start_offset").alias("start"), F.col("r.end_offset").alias("end"), F.col("written_at").alias("at"))


def record_to_store_latency(messages: DataFrame, batches: DataFrame) -> DataFrame:
    """Per UTC day of record time: records, those never written, and median, 95th percentile and maximum wait in seconds.

    The percentiles are exact, though waits hardly ever repeat and one day may hold most records: waits are first
    counted by whole second, which tells the second that each percentile lies in, and only the waits within that second
    are counted one by one. There are at most a million different ones.
    """
    records = messages.select("topic", "partition", "offset", "timestamp").distinct()
    waits = earliest_cover(records, written_ranges(batches), into="at").select(
        F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int")).alias("day"),
        (F.unix_micros("at") - F.unix_micros("timestamp")).alias("wait"),
    )
    day = Window.partitionBy("day")

    def ranked(counts: DataFrame, order: str) -> DataFrame:
        """Counts with the number of waits up to and including each."""
        return counts.withColumn("upto", F.sum("n").over(day.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)))

    by_second = waits.groupBy("day", F.floor(F.col("wait") / 1_000_000).alias("second")).agg(F.count(F.lit(1)).alias("n"), F.max("wait").alias("longest"))
    placed = ranked(by_second.where("second is not null"), "second").withColumn("written", F.sum("n").over(day))

    def holds(percent: int) -> Column:
        rank = F.ceil(F.col("written") * percent / 100)
        return (F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank)

    chosen = placed.where(holds(50) | holds(95)).select(
        "day", "second", "written", (F.col("upto") - F.col("n")).alias("before"), holds(50).alias("has_50"), holds(95).alias("has_95")
    )
    inside = waits.withColumn("second", F.floor(F.col("wait") / 1_000_000)).join(chosen, ["day", "second"])
    exact = inside.groupBy("day", "second", "wait", "written", "before", "has_50", "has_95").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("day", "second").orderBy("wait").rowsBetween(Window.unboundedPreceding, 0)
    exact = exact.withColumn("upto", F.col("before") + F.sum("n").over(order))
    percentiles = exact.groupBy("day").agg(*[
        (F.min(F.when(F.col(f"has_{p}") & (F.col("upto") >= F.ceil(F.col("written") * p / 100)), F.col("wait"))) / 1e6).alias(name)
        for p, name in ((50, "median_seconds"), (95, "p95_seconds"))
    ])
    days = by_second.groupBy("day").agg(
        F.sum("n").alias("records"), F.coalesce(F.sum(F.when(F.col("second").isNull(), F.col("n"))), F.lit(0)).alias("unwritten"),
        (F.max("longest") / 1e6).alias("max_seconds"),
    )
    return days.join(percentiles, "day", "left").select("day", "records", "unwritten", "median_seconds", "p95_seconds", "max_seconds")


def placed_orders(messages: DataFrame, batches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid orders with their arrival and ``written_at``, when a confirmed batch first wrote the record; null if none did."""
    valid = valid_orders(messages, catalog).distinct()
    return earliest_cover(valid, written_ranges(batches), into="written_at", positions=messages)


def add_lost_orders(placed: DataFrame, store: ParquetOrderStore) -> DataFrame:
    """Append those of :func:`placed_orders` that no batch wrote and ``store`` lacks; returns the rows that were added."""
    return store.add_missing(first_by_arrival(placed.where("written_at is null")), RECOVERED)


def recover_lost_orders(messages: DataFrame, batches: DataFrame, catalog: DataFrame, store: ParquetOrderStore) -> DataFrame:
    """Append the orders that ingestion lost to ``store``, which holds all others; returns the rows that were added.

    An order is lost if it is only in records of batches whose write failed, or of none. Each run is a batch of its own
    and adds only ids that the store lacks, so running it again adds nothing.
    """
    return add_lost_orders(placed_orders(messages, batches, catalog), store)


def lost_order_recovery_job(spark: SparkSession, folder: str) -> DataFrame:
    """The orders that recovery adds to a table holding the stored orders and those of all written records.

    Messages are decoded and matched with the batch log once for both.
    """
    t = OrderTables(spark, folder)
    store = ParquetOrderStore(spark, f"{job_workspace(spark, 'lost_order_recovery')}/store", base=t.store)
    placed = placed_orders(t.messages, t.batches, t.catalog).persist()
    try:
        store.add_missing(first_by_arrival(placed.where("written_at is not null")), "ingested")
        return add_lost_orders(placed, store)
    finally:
        placed.unpersist()


stream_ingest_rates_job = table_job(stream_ingest_rates, "batches")
record_to_store_latency_job = table_job(record_to_store_latency, "messages", "batches")
