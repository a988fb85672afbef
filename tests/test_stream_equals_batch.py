"""Streaming jobs over the whole topic give what the batch definitions give."""

import json

import pytest
from pyspark.sql import functions as F

from orderflux.functions.times import utc_hour
from orderflux.operators.contract import check_records, valid_orders
from orderflux.operators.keyed import first_by_arrival
from orderflux.plans import keyed, store, streams, topic
from orderflux.schema import RECORD_KEY, STORED_FIELDS, WIRE_FIELDS
from orderflux.sinks.store import ParquetOrderStore
from orderflux.streaming.ingest import ingest_batch
from orderflux.tables import OrderTables
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def tables(spark, folder):
    return OrderTables(spark, folder)


@pytest.fixture(scope="module")
def first(tables):
    return first_by_arrival(valid_orders(tables.messages, tables.catalog))


def rows(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_store_ingest_is_store_plus_new_first_messages(spark, folder, tables, first):
    new = first.join(tables.store.select("order_id"), "order_id", "left_anti").select(*STORED_FIELDS)
    want = tables.store.select(*STORED_FIELDS).unionByName(new)
    assert rows(streams.topic_to_store_ingest_job(spark, folder)) == rows(want)
    dated = streams.topic_to_parquet_store_job(spark, folder)
    assert rows(dated) == rows(want.withColumn("order_date", F.to_date("order_timestamp")))
    latest = streams.live_latest_orders_job(spark, folder)
    assert rows(latest) == rows(store.latest_orders(want))


def test_replay_adds_nothing_the_second_time(spark, scratch, tables, first):
    s = ParquetOrderStore(spark, scratch, base=tables.store)
    added = ingest_batch(tables.messages, s, tables.catalog, "replay", 0)
    want = first.join(tables.store.select("order_id"), "order_id", "left_anti").select(*STORED_FIELDS)
    assert rows(added) == rows(want)
    assert ingest_batch(tables.messages, s, tables.catalog, "replay", 1).count() == 0


def test_hourly_monitors(spark, folder, tables):
    recs = check_records(tables.messages, tables.catalog).select(*RECORD_KEY, "timestamp", "valid").distinct()
    hourly = recs.groupBy(utc_hour(F.col("timestamp")).alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("valid").cast("long")).alias("v")
    )
    got = streams.stream_hourly_counts_job(spark, folder).select("window_start", "records", "valid")
    assert rows(got) == rows(hourly)
    rate = streams.stream_reject_rate_job(spark, folder).select("hour", "records", "rejected")
    assert rows(rate) == rows(hourly.select("h", "n", (F.col("n") - F.col("v")).alias("r")))


def test_event_lag_stream(spark, folder, tables):
    want = keyed.event_time_lag(tables.messages, tables.catalog).distinct()
    assert rows(streams.stream_event_time_lag_job(spark, folder)) == rows(want)


def test_first_valid_aggregates(spark, folder, first):
    totals = first.groupBy("product_category").agg(F.count(F.lit(1)).alias("o"), F.sum("total_price").alias("r"))
    got = streams.stream_category_totals_job(spark, folder)
    assert rows(got) == rows(totals.select("product_category", "o", F.col("r").cast("decimal(20,2)")))
    bursts = streams.stream_customer_bursts_job(spark, folder, threshold=2)
    want = (
        first.groupBy("customer_id", F.date_trunc("hour", "order_timestamp").cast("timestamp_ntz").alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast("decimal(20,2)").alias("value"))
        .where("orders >= 2")
    )
    assert rows(bursts) == rows(want)


def test_clean_republish_once_per_key(spark, folder, tables):
    out = streams.stream_clean_republish_job(spark, folder).collect()
    keys = [bytes(r["key"]).decode() for r in out]
    assert len(keys) == len(set(keys))
    firsts = first_by_arrival(
        check_records(tables.messages, tables.catalog).where("valid").select(
            "topic", "partition", "offset", "timestamp", F.col("wire.order_id").alias("order_id"), "wire"
        ),
        carry=["wire"],
    )
    want = {r["order_id"]: r["wire"].asDict() for r in firsts.collect()}
    assert set(keys) == set(want)
    for r in out:
        decoded = json.loads(bytes(r["value"]).decode())
        assert {f: decoded[f] for f in WIRE_FIELDS} == want[bytes(r["key"]).decode()]
        assert r["topic"] == "orders_clean"


def test_console_and_quarantine_side_outputs(spark, folder, tables):
    assert streams.topic_to_console_decode_job(spark, folder).count() == tables.messages.count()
    rejects = streams.ingest_rejects_quarantine_job(spark, folder)
    invalid = topic.validate_orders(tables.messages, tables.catalog).where("not valid")
    assert rows(rejects, ["topic", "partition", "offset", "violations"]) == rows(invalid, ["topic", "partition", "offset", "violations"])
    counts = streams.batch_row_counts_job(spark, folder).collect()
    assert sum(r["records"] for r in counts) == tables.messages.select(*RECORD_KEY).distinct().count()


def test_batch_boundaries_do_not_change_the_store(spark, scratch):
    """Three arrival-ordered micro-batches store what one batch stores (odd rows: copies, reused ids)."""
    import os
    import time

    from orderflux.sources.topic import envelope_stream
    from orderflux.streaming.ingest import ingest_stream

    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    t = OrderTables(spark, folder)
    cuts = t.messages.agg(F.percentile_approx(F.unix_micros("timestamp"), [0.33, 0.66], 1000).alias("c")).first()["c"]
    micros = F.unix_micros("timestamp")
    chunks = [micros <= cuts[0], (micros > cuts[0]) & (micros <= cuts[1]), micros > cuts[1]]
    landing = f"{scratch}/landing"
    for cond in chunks:
        t.messages.where(cond).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.1)  # later chunks get later file times, so the stream reads them in arrival order
    s = ParquetOrderStore(spark, f"{scratch}/store", base=t.store)
    ingest_stream(envelope_stream(spark, landing, max_files_per_trigger=1), s, t.catalog, f"{scratch}/checkpoint").awaitTermination()
    assert s.side("batch_log").count() == 3
    first = first_by_arrival(valid_orders(t.messages, t.catalog))
    want = t.store.select(*STORED_FIELDS).unionByName(first.join(t.store.select("order_id"), "order_id", "left_anti").select(*STORED_FIELDS))
    assert rows(s.read()) == rows(want)
