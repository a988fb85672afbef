"""Stream monitors built from Spark's own stateful operators.

Records are deduplicated on their key with ``dropDuplicates`` (state kept in
the checkpoint, no watermark, so no record is ever dropped as late) and then
aggregated per UTC hour of record time in ``complete`` mode; the small hourly
result is written as one snapshot per micro-batch. Per-record monitors are
stateless apart from the dedup and append to a Parquet sink, which is
exactly-once through the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflux.operators.contract import check_records
from orderflux.plans.keyed import event_time_lag
from orderflux.schema import RECORD_KEY


def checked_stream(source: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct records of a stream with ``timestamp`` and ``valid``."""
    return check_records(source, catalog).select(*RECORD_KEY, "timestamp", "valid").dropDuplicates(RECORD_KEY)


def hourly_counts(source: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC hour window of record time: distinct records and those with a valid message."""
    rows = checked_stream(source, catalog)
    return rows.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("valid").cast("long")).alias("valid")
    ).select(F.col("w")["start"].alias("window_start"), F.col("w")["end"].alias("window_end"), "records", "valid")


def reject_rate(source: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC hour of record time: records, rejected records and their share."""
    rows = checked_stream(source, catalog)
    agg = rows.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.sum((~F.col("valid")).cast("long")).alias("rejected")
    )
    return agg.select(
        F.col("w")["start"].alias("hour"), "records", "rejected", (F.col("rejected") / F.col("records")).cast("double").alias("reject_rate")
    )


def snapshot_writer(path: str):
    """``foreachBatch`` function that saves each complete-mode result as ``<path>/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def start_snapshots(result: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run an aggregating stream in complete mode, one snapshot per micro-batch."""
    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(snapshot_writer(path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def latest_snapshot(spark, path: str, schema: str) -> DataFrame:
    """The newest snapshot written by :func:`start_snapshots`."""
    snaps = spark.read.schema(f"{schema}, batch bigint").parquet(path)
    last = snaps.agg(F.max("batch").alias("_last"))
    return snaps.join(F.broadcast(last), snaps["batch"] == last["_last"]).drop("batch", "_last")


def event_lag_stream(source: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per distinct valid record of a stream: lag of record time behind order time, classed."""
    return event_time_lag(source, catalog).dropDuplicates(RECORD_KEY)


def start_append(result: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to Parquet files; the file sink's log makes it exactly-once."""
    return (
        result.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
