"""Queries over the producer's log: records, runs, publishes, acknowledgements, failures.

Only :func:`parse_producer_log` needs traceback lines, folded into the record
above them; the others read record lines alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflux.functions.codec import decode, payload_text
from orderflux.functions.ids import format_order_id
from orderflux.functions.times import hour_start
from orderflux.functions.logline import (
    ACK_PATTERN,
    FAILURE_PATTERN,
    FIRST_NUMBER_PATTERN,
    PUBLISH_PATTERN,
    RUN_START,
    SEND_FAILED,
    STOP_REQUEST,
    extract,
    has,
    matched,
)
from orderflux.operators.logrecords import LINES_PER_BUCKET, log_records, record_lines
from orderflux.operators.ordered import running_max
from orderflux.tables import table_job


def parse_producer_log(log: DataFrame) -> DataFrame:
    """One structured row per log record, traceback lines folded into ``detail``."""
    return log_records(log)


def publishes(records: DataFrame, *carry: str) -> DataFrame:
    """Publish records: order number N and the published id (trimmed), with the ``carry`` columns."""
    m = F.col("message")
    return records.where(matched(m, PUBLISH_PATTERN)).select(
        "log_file",
        "line_number",
        "logged_at",
        extract(m, PUBLISH_PATTERN, 1).cast("bigint").alias("order_number"),
        F.trim(extract(m, PUBLISH_PATTERN, 2)).alias("order_id"),
        *carry,
    )


def deliveries(records: DataFrame) -> DataFrame:
    """Acknowledgement records: topic, partition and offset reached."""
    m = F.col("message")
    return records.where(matched(m, ACK_PATTERN)).select(
        "log_file",
        "line_number",
        "logged_at",
        extract(m, ACK_PATTERN, 1).alias("topic"),
        extract(m, ACK_PATTERN, 2).cast("int").alias("partition"),
        extract(m, ACK_PATTERN, 3).cast("bigint").alias("offset"),
    )


def with_runs(records: DataFrame, lines_per_bucket: int = LINES_PER_BUCKET) -> DataFrame:
    """Records plus ``run_start``: line number of the run-start record at or before each record."""
    starts = records.withColumn("_run", F.when(has(F.col("message"), RUN_START), F.col("line_number")))
    bucket = F.floor(F.col("line_number") / F.lit(lines_per_bucket))
    return running_max(starts, ["log_file"], "line_number", bucket, "_run", "run_start").drop("_run")


def producer_runs(log: DataFrame) -> DataFrame:
    """One row per producer run: start, first order number, publishes, failures and stop time."""
    records = with_runs(record_lines(log)).where(F.col("run_start").isNotNull())
    m = F.col("message")
    is_start = F.col("line_number") == F.col("run_start")
    return records.groupBy("log_file", F.col("run_start").alias("start_line")).agg(
        F.max(F.when(is_start, F.col("logged_at"))).alias("started_at"),
        F.max(F.when(is_start, extract(m, FIRST_NUMBER_PATTERN, 1).cast("bigint"))).alias("start_number"),
        F.sum(matched(m, PUBLISH_PATTERN).cast("long")).alias("published"),
        F.sum(has(m, SEND_FAILED).cast("long")).alias("failed"),
        F.min_by(F.col("logged_at"), F.when(has(m, STOP_REQUEST), F.col("line_number"))).alias("ended_at"),
    )


def reused_order_ids(log: DataFrame) -> DataFrame:
    """Published ids that two or more producer runs (across all files) used."""
    message = F.col("message")
    needed = record_lines(log).where(matched(message, PUBLISH_PATTERN) | has(message, RUN_START))
    pubs = publishes(with_runs(needed), "run_start")
    per_run = pubs.groupBy("order_id", "log_file", "run_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("logged_at").alias("_first"), F.max("logged_at").alias("_last")
    )
    return (
        per_run.groupBy("order_id")
        .agg(
            F.count("run_start").alias("runs"),
            F.sum("_n").alias("publishes"),
            F.min("_first").alias("first_published"),
            F.max("_last").alias("last_published"),
        )
        .where(F.col("runs") >= 2)
    )


def log_delivery_summary(log: DataFrame) -> DataFrame:
    """Per topic partition in the acknowledgements: confirmed sends and the offset range."""
    return deliveries(record_lines(log)).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("acks"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )


def acked_missing_from_topic(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Acknowledged positions with no record in the retained topic data, with the first ack time."""
    acked = deliveries(record_lines(log)).groupBy("topic", "partition", "offset").agg(F.min("logged_at").alias("acked_at"))
    present = messages.select("topic", "partition", "offset")
    return acked.join(present, ["topic", "partition", "offset"], "left_anti")


def published_ids_missing_from_topic(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Published ids that no topic record carries as its decoded order id."""
    pubs = publishes(record_lines(log)).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("publishes"), F.max("logged_at").alias("last_published")
    )
    seen = messages.select(decode(payload_text(F.col("value")))["order_id"].alias("order_id")).where(F.col("order_id").isNotNull())
    return pubs.join(seen, "order_id", "left_anti")


def send_error_summary(log: DataFrame) -> DataFrame:
    """Per day and error type: failed sends and the error text of the earliest one."""
    records = record_lines(log)
    error = extract(F.col("message"), FAILURE_PATTERN, 1)
    failures = records.where(error.isNotNull()).select(
        F.to_date("logged_at").alias("day"),
        F.trim(F.split(error, ":", 2)[0]).alias("error_type"),
        F.struct("logged_at", "log_file", "line_number", error.alias("error")).alias("_at"),
    )
    return failures.groupBy("day", "error_type").agg(
        F.count(F.lit(1)).alias("failures"), F.min("_at")["error"].alias("example")
    )


def published_id_format_check(log: DataFrame) -> DataFrame:
    """Per publish record: the id against ``ORDER-`` plus the number padded to six digits."""
    pubs = publishes(record_lines(log))
    expected = format_order_id(F.col("order_number"))
    return pubs.select(
        "log_file", "line_number", "order_number", "order_id", expected.alias("expected_id"), (F.col("order_id") == expected).alias("matches")
    )


def producer_hourly_activity(log: DataFrame) -> DataFrame:
    """Per clock hour of logged time: publish, delivery and failure records."""
    m = F.col("message")
    kinds = record_lines(log).select(
        hour_start(F.col("logged_at")).alias("hour"),
        matched(m, PUBLISH_PATTERN).cast("long").alias("_p"),
        matched(m, ACK_PATTERN).cast("long").alias("_d"),
        has(m, SEND_FAILED).cast("long").alias("_f"),
    )
    return (
        kinds.where((F.col("_p") + F.col("_d") + F.col("_f")) > 0)
        .groupBy("hour")
        .agg(F.sum("_p").alias("published"), F.sum("_d").alias("delivered"), F.sum("_f").alias("failed"))
    )


_job = table_job


parse_producer_log_job = _job(parse_producer_log, "log")
producer_runs_job = _job(producer_runs, "log")
reused_order_ids_job = _job(reused_order_ids, "log")
log_delivery_summary_job = _job(log_delivery_summary, "log")
acked_missing_from_topic_job = _job(acked_missing_from_topic, "log", "messages")
published_ids_missing_from_topic_job = _job(published_ids_missing_from_topic, "log", "messages")
send_error_summary_job = _job(send_error_summary, "log")
published_id_format_check_job = _job(published_id_format_check, "log")
producer_hourly_activity_job = _job(producer_hourly_activity, "log")
