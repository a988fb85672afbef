"""Erasure and archive on the tables with odd rows, against plain Python."""

import datetime as dt
import re
from collections import Counter

from pyspark.sql import functions as F

from orderflux.plans import retention
from orderflux.plans.retention import archive_topic, erase_customers, read_archive
from orderflux.schema import ENVELOPE
from orderflux.sources.topic import envelope_stream
from orderflux.tables import OrderTables
from tests.helpers import T0, data_dir

CUSTOMERS = [73001, 61000, 88888]
#: Made-up values that name a customer, or only seem to.
VALUES = [b'{"Customer_ID" : "61000"}', b"customer_id:610001", b"{'customer_id': 88888, 'customer_id': 61000", b'customer_id "": 7', b"\xff customer_id\n:\n88888x", None, b""]


def same(df):
    return Counter(map(str, df.collect()))


def test_erasure_removes_exactly_the_rows_of_customers(spark, scratch):
    t = OrderTables(spark, data_dir("odd"))
    more = spark.createDataFrame([(None, v, "orders", 0, -i, T0, 0) for i, v in enumerate(VALUES)], t.messages.schema)
    orders, records = t.store, t.messages.union(more)

    def named(row):
        text = (row["value"] or b"").decode("utf-8", "replace")
        return {c for c in CUSTOMERS if re.search(rf"""(?i)customer_id[\s"']*:[\s"']*{c}(?![0-9])""", text)}

    want = Counter(("topic_records", c) for r in records.collect() for c in named(r))
    want.update(("order_table", r["customer_id"]) for r in orders.collect() if r["customer_id"] in CUSTOMERS)
    got = {(r["source"], r["customer_id"]): r["erased"] for r in erase_customers(orders, records, CUSTOMERS, f"{scratch}/first").collect()}
    assert got == {(s, c): want[s, c] for s in ("order_table", "topic_records") for c in CUSTOMERS} and sum(got.values()) > 5
    clean = [spark.read.parquet(f"{scratch}/first/{name}") for name in ("order_table", "topic_records")]
    assert same(clean[0]) == Counter(str(r) for r in orders.collect() if r["customer_id"] not in CUSTOMERS)
    assert same(clean[1]) == Counter(str(r) for r in records.collect() if not named(r))
    assert erase_customers(*clean, CUSTOMERS, f"{scratch}/second").agg(F.sum("erased")).first()[0] == 0


def test_archive_holds_each_record_once(spark, scratch):
    records = OrderTables(spark, data_dir("odd")).messages
    landing, archive = f"{scratch}/landing", f"{scratch}/archive"
    records.repartition(3).write.parquet(landing)  # copies arrive in different micro-batches
    archive_topic(envelope_stream(spark, landing, 1), archive, f"{scratch}/one")
    want = same(records.distinct())
    assert same(read_archive(spark, archive).drop("record_date")) == want
    assert read_archive(spark, archive).where("record_date != to_date(timestamp)").count() == 0  # the session's time zone is UTC
    for checkpoint in ("one", "two"):  # a restart, and the same records read anew
        archive_topic(envelope_stream(spark, landing, 2), archive, f"{scratch}/{checkpoint}")
        assert same(read_archive(spark, archive).drop("record_date")) == want


def test_number_of_batches_does_not_grow_with_the_backlog(spark, scratch, monkeypatch):
    """A made-up topic in many files, each with records of every day."""
    rows = [(None, b"%d" % i, "orders", 0, i % 50, T0 + dt.timedelta(days=i % 5), 0) for i in range(100)]
    records = spark.createDataFrame(rows, ENVELOPE).withColumn("value", F.col("offset").cast("string").cast("binary"))
    records.repartition(12).write.parquet(f"{scratch}/order_messages.parquet")
    sizes, archive_batch = [], retention.archive_batch
    monkeypatch.setattr(retention, "archive_batch", lambda batch, archive: (sizes.append(batch.count()), archive_batch(batch, archive)))
    assert same(retention.topic_archive_job(spark, scratch).drop("record_date")) == same(records.distinct())
    assert 1 < len(sizes) <= retention.BACKLOG_BATCHES and sum(sizes) == records.count()
