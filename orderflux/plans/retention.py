"""Jobs that decide what is kept: erasure of customers on request, and an archive of the topic's raw records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflux.functions.codec import payload_text
from orderflux.functions.times import utc_date
from orderflux.schema import ENVELOPE, RECORD_KEY
from orderflux.session import job_workspace
from orderflux.sources.topic import envelope_stream
from orderflux.tables import OrderTables, read_or_empty

#: Micro-batches in which an archive takes in a backlog of files.
BACKLOG_BATCHES = 4

#: A customer's id in the text of a message, readable as JSON or not.
CUSTOMER_IN_TEXT = r"""(?i)customer_id[\s"']*:[\s"']*([0-9]+)"""


def customers_in_order(wanted: list[str]) -> Column:
    """Those of ``wanted`` that an order row belongs to: one or none."""
    return F.filter(F.array(F.col("customer_id").cast("string")), lambda found: found.isin(wanted))


def customers_in_record(wanted: list[str]) -> Column:
    """Those of ``wanted`` that a topic record's value names."""
    named = F.regexp_extract_all(payload_text("value"), F.lit(CUSTOMER_IN_TEXT), F.lit(1))
    return F.array_distinct(F.filter(named, lambda found: found.isin(wanted)))


def erase_customers(orders: DataFrame, records: DataFrame, customers: Iterable[int], target: str) -> DataFrame:
    """Write ``orders`` and topic ``records`` without all rows of some customers; returns how many rows each lost.

    The clean copies go to ``order_table`` and ``topic_records`` in the folder ``target``. The inputs are not changed: data
    is gone once the copies have taken their place. All other rows are kept as they are, repeated ones and those without
    a customer or value too. Returns a row per source and customer: ``source, customer_id, erased``. A record that names
    several customers counts for each.
    """
    wanted = sorted({str(int(customer)) for customer in customers})
    asked = orders.sparkSession.createDataFrame([(int(customer),) for customer in wanted], "customer_id int")
    sources = {"order_table": (orders, customers_in_order(wanted)), "topic_records": (records, customers_in_record(wanted))}
    counts = []
    for name, (rows, found) in sources.items():
        found = F.coalesce(found, F.array().cast("array<string>"))
        rows.where(F.size(found) == 0).write.parquet(f"{target}/{name}")
        counts.append(rows.select(F.lit(name).alias("source"), F.explode(found.cast("array<int>")).alias("customer_id")))
    erased = counts[0].union(counts[1]).groupBy("source", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    every = asked.select(F.explode(F.array(*map(F.lit, sources))).alias("source"), "customer_id")
    return every.join(erased, ["source", "customer_id"], "left").select("source", "customer_id", F.coalesce("n", F.lit(0)).alias("erased"))


def archive_batch(records: DataFrame, archive: str) -> None:
    """Add the records that the archive lacks, under their UTC day.

    Copies of a record have the same day, so only the days of this batch are read. A batch that is repeated after a stop adds
    what is still missing.
    """
    spark = records.sparkSession
    dated = records.dropDuplicates(RECORD_KEY).withColumn("record_date", utc_date(F.col("timestamp"))).persist()
    try:
        days = [day for (day,) in dated.select("record_date").distinct().collect()]
        held = read_archive(spark, archive).where(F.col("record_date").isin(days)).select(*RECORD_KEY)
        new = dated.join(held, RECORD_KEY, "left_anti")
        new.hint("rebalance", "record_date").write.mode("append").partitionBy("record_date").parquet(archive)
    finally:
        dated.unpersist()


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived records with their ``record_date``."""
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in ENVELOPE)
    return read_or_empty(spark, f"{columns}, record_date date", archive)


def archive_topic(records: DataFrame, archive: str, checkpoint: str) -> None:
    """Archive a stream of topic records, byte for byte, up to what is there now; a restart goes on where it stopped."""
    writer = records.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer.foreachBatch(lambda batch, _: archive_batch(batch, archive)).start().awaitTermination()


def customer_erasure_job(spark: SparkSession, folder: str, customers: Iterable[int] = (73001, 61000, 88888)) -> DataFrame:
    """Erase ``customers`` from the stored orders and the topic's records in ``folder``."""
    t = OrderTables(spark, folder)
    return erase_customers(t.store, t.messages, customers, job_workspace(spark, "customer_erasure"))


def files_per_batch(files: int, batches: int = BACKLOG_BATCHES) -> int:
    """How many of a backlog's files a micro-batch takes, so that their number does not grow with the backlog.

    A batch looks its records up in the days it touches. Files of a backlog may touch any day, so with a fixed number
    of files per batch the archive would be read, and every day get a file, once per so many files.
    """
    return max(1, -(-files // batches))


def topic_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """The archive after streaming the whole topic into it in a few micro-batches."""
    work, t = job_workspace(spark, "topic_archive"), OrderTables(spark, folder)
    source = envelope_stream(spark, t.messages_path(), files_per_batch(len(t.messages.inputFiles())))
    archive_topic(source, f"{work}/archive", f"{work}/checkpoint")
    return read_archive(spark, f"{work}/archive")
