"""Checkpointed ingestion scenarios: empty batches, restarts, replays, failures, repeats and conflicts.

Each test lands made-up envelope files in a fresh folder, one file per trigger.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderflux.schema import ENVELOPE
from orderflux.sinks.store import ParquetOrderStore
from orderflux.sources.topic import envelope_stream
from orderflux.streaming.ingest import OrderBatchWriter, ingest_stream, writer_name
from tests.helpers import T0, order

def land(spark, folder, rows):
    """rows: (partition, offset, seconds after T0, payload text)."""
    data = [
        (None, None if p is None else p.encode("utf-8"), "orders", part, off, T0 + dt.timedelta(seconds=s), 0)
        for part, off, s, p in rows
    ]
    spark.createDataFrame(data, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def run(spark, s, store=None, writer=None):
    store = store or ParquetOrderStore(spark, s["root"], base=s["base"])
    source = envelope_stream(spark, s["landing"], max_files_per_trigger=1)
    q = ingest_stream(source, store, s["catalog"], s["checkpoint"], writer=writer)
    q.awaitTermination()
    return store


def ids(store):
    return sorted(r["order_id"] for r in store.read().collect())


def test_batches_restarts_repeats_and_conflicts(spark, setup):
    s = setup
    land(spark, s["landing"], [(0, 0, 0, order(1)), (1, 0, 1, "not json"), (0, 1, 2, order(900, customer_id=61000))])
    land(spark, s["landing"], [])  # an empty file: an empty micro-batch
    store = run(spark, s)
    assert ids(store) == ["ORDER-000001", "ORDER-000900"]
    rejects = store.side("rejects").collect()
    assert len(rejects) == 1 and "malformed" in rejects[0]["violations"]
    log = {r["batch"]: r["status"] for r in store.side("batch_log").collect()}
    assert sorted(log.values()) == ["empty", "stored"]

    store = run(spark, s)  # restart with no new input
    assert ids(store) == ["ORDER-000001", "ORDER-000900"]
    assert len(store.side("batch_log").collect()) == 2

    # While stopped: a republished copy, a same-id different order, a new old order, a copy of an envelope.
    land(spark, s["landing"], [
        (0, 2, 10, order(1)),
        (1, 1, 11, order(1, quantity=1, total_price=100.0)),
        (2, 0, 12, order(2, order_timestamp="2019-06-01T00:00:00")),
        (2, 0, 12, order(2, order_timestamp="2019-06-01T00:00:00")),
    ])
    store = run(spark, s)
    assert ids(store) == ["ORDER-000001", "ORDER-000002", "ORDER-000900"]
    rows = {r["order_id"]: r for r in store.read().collect()}
    assert rows["ORDER-000001"]["quantity"] == 2
    conflicts = store.side("conflicts").collect()
    assert [(c["order_id"], c["offset"], list(c["fields"])) for c in conflicts if c["batch"] == 2] == [
        ("ORDER-000001", 1, ["quantity", "total_price"])
    ]
    assert [r["new_orders"] for r in store.side("batch_log").orderBy("batch").collect()] == [1, 0, 1]


class FailOnce(ParquetOrderStore):
    """Fails one write the first time it is attempted, like a brief outage."""

    def __init__(self, *a, where="rows", **k):
        super().__init__(*a, **k)
        self.where = where
        self.failed = False

    def write_rows(self, rows, writer, batch):
        if self.where == "before" and not self.failed:
            self.failed = True
            raise OSError("store down")
        super().write_rows(rows, writer, batch)

    def write_side(self, kind, rows, writer, batch):
        super().write_side(kind, rows, writer, batch)
        if self.where == "after" and kind == "batch_log" and not self.failed:
            self.failed = True
            raise OSError("store down after the write")


@pytest.mark.parametrize("where", ["before", "after"])
def test_failed_batch_stops_then_replays_once(spark, setup, where):
    s = setup
    land(spark, s["landing"], [(0, 0, 0, order(1)), (0, 1, 1, order(2))])
    failing = FailOnce(spark, s["root"], base=s["base"], where=where)
    with pytest.raises(Exception):
        run(spark, s, store=failing)
    store = run(spark, s)  # restart: the same batch id replays
    assert ids(store) == ["ORDER-000001", "ORDER-000002", "ORDER-000900"]
    assert store.appended().count() == 2
    assert [r["batch"] for r in store.side("batch_log").collect()] == [0]


def test_quarantine_policy_saves_batch_and_goes_on(spark, setup):
    s = setup
    land(spark, s["landing"], [(0, 0, 0, order(1))])
    land(spark, s["landing"], [(0, 1, 1, order(2))])
    failing = FailOnce(spark, s["root"], base=s["base"], where="before")
    writer = OrderBatchWriter(failing, s["catalog"], writer_name(s["checkpoint"]), policy="quarantine")
    store = run(spark, s, store=failing, writer=writer)
    saved = store.side("quarantine").collect()
    assert len(saved) == 1 and saved[0]["error"].startswith("OSError")
    assert ids(store) == ["ORDER-000002", "ORDER-000900"]
    assert sorted(r["status"] for r in store.side("batch_log").collect()) == ["quarantined", "stored"]


def test_console_sink_runs_each_batch(spark, setup):
    from orderflux.streaming.console import start_console

    s = setup
    land(spark, s["landing"], [(0, 0, 0, order(7)), (0, 1, 1, "not json")])
    q = start_console(envelope_stream(spark, s["landing"]), s["checkpoint"])
    q.awaitTermination()
    assert q.lastProgress["numInputRows"] == 2 and q.lastProgress["sink"]["description"].startswith("org.apache.spark.sql.execution.streaming")


def test_time_range_prunes_date_partitions(spark, setup, capsys):
    from orderflux.plans.store import orders_in_range

    s = setup
    land(spark, s["landing"], [(0, 0, 0, order(1)), (0, 1, 1, order(2, order_timestamp="2025-02-03T10:00:00"))])
    store = run(spark, s)
    got = orders_in_range(store.appended(), "2025-02-03T00:00:00", "2025-02-04T00:00:00")
    assert [r["order_id"] for r in got.collect()] == ["ORDER-000002"]
    got.explain("formatted")
    assert "PartitionFilters: [isnotnull(order_date" in capsys.readouterr().out


def test_order_ids_are_padded_never_truncated(spark):
    from orderflux.functions.ids import sequence_order_id

    df = spark.createDataFrame([(0,), (999998,), (1234566,)], "seq long")
    got = [r[0] for r in df.select(sequence_order_id(F.col("seq"))).collect()]
    assert got == ["ORDER-000001", "ORDER-999999", "ORDER-1234567"]


def test_category_deltas_sum_to_the_stored_totals(spark, setup):
    s = setup
    land(spark, s["landing"], [(0, 0, 0, order(1)), (0, 1, 1, order(2, quantity=3, total_price=300.0))])
    land(spark, s["landing"], [(1, 0, 2, order(2)), (1, 1, 3, order(3))])
    store = ParquetOrderStore(spark, s["root"])
    source = envelope_stream(spark, s["landing"], max_files_per_trigger=1)
    ingest_stream(source, store, s["catalog"], s["checkpoint"], category_deltas=True).awaitTermination()
    ingest_stream(envelope_stream(spark, s["landing"], 1), store, s["catalog"], s["checkpoint"], category_deltas=True).awaitTermination()
    deltas = store.side("category_deltas").groupBy("product_category").agg(F.sum("orders").alias("o"), F.sum("revenue").alias("r"))
    assert [(r["o"], float(r["r"])) for r in deltas.collect()] == [(3, 700.0)]  # 200 + 300 + 200; the later ORDER-000002 conflicts
    assert store.side("category_deltas").count() == 2
