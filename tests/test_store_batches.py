"""Outputs of a batch appear together, id look-ups read few files, and merging files changes no row.

All orders are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from orderflux.plans.store import store_files_by_date
from orderflux.schema import ENVELOPE
from orderflux.sinks.store import ParquetOrderStore
from orderflux.streaming.ingest import OrderBatchWriter, ingest_quarantined
from tests.helpers import T0, order

OPTIONS = {"latest_k": 2, "category_deltas": True, "preview": True}
STEPS = ["rejects", "preview", "conflicts", "latest", "category_deltas", "rows", "batch_log"]


def messages(spark, *payloads, start=0):
    rows = [(None, p.encode(), "orders", 0, start + i, T0, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


def batch(spark, i):
    """New orders, a rejected message and an order id that is taken, so that every kind of output is written."""
    n = 10 * i
    return messages(spark, order(n), order(n + 1), order(900, quantity=3, total_price=300.0), "not json", start=n)


class Failing(ParquetOrderStore):
    """Fails at one step as long as ``step`` names it."""

    step = None

    def write_rows(self, rows, writer, batch):
        super().write_rows(rows, writer, batch)
        if self.step == "rows":
            raise OSError("made-up failure after the rows were written")

    def write_side(self, kind, rows, writer, batch):
        if kind == self.step:
            if kind == "batch_log":
                self.step = None  # the log can be written again afterwards
            raise OSError("made-up failure")
        super().write_side(kind, rows, writer, batch)


def content(store):
    """Everything a reader sees, without the identity of the writer."""
    log = store.side("batch_log").where("status = 'stored'").select("records", "valid", "rejected", "new_orders", "conflicts")
    totals = store.side("category_deltas").agg(F.sum("orders"), F.sum("revenue"))
    frames = [store.read(), log, totals, store.side("rejects").select("offset", "violations"), store.side("conflicts").select("order_id", "fields")]
    return [sorted(map(tuple, df.collect()), key=str) for df in frames]


def test_a_failed_batch_shows_nothing_until_it_replays(spark, setup):
    store = Failing(spark, setup["root"], base=setup["base"])
    write = OrderBatchWriter(store, setup["catalog"], "w", **OPTIONS)
    write(batch(spark, 0), 0)
    before = content(store)
    assert [len(c) for c in before] == [3, 1, 1, 1, 1]
    for step in STEPS:
        store.step = step
        with pytest.raises(OSError):
            write(batch(spark, 1), 1)
        assert content(store) == before, step
    store.step = None
    write(batch(spark, 1), 1)
    after = content(store)
    assert [len(c) for c in after] == [5, 2, 1, 2, 2] and after[2][0][0] == 4
    write(batch(spark, 1), 1)  # a batch that Spark replays although it is stored
    assert content(store) == after


def test_quarantined_batches_are_ingested_once(spark, setup):
    steps = ["conflicts", "rows", "batch_log"]
    store = Failing(spark, setup["root"], base=setup["base"])
    write = OrderBatchWriter(store, setup["catalog"], "w", policy="quarantine", **OPTIONS)
    for i, step in enumerate(steps):
        store.step = step
        write(batch(spark, i), i)
    store.step = None
    assert [len(c) for c in content(store)] == [1, 0, 1, 0, 0]
    assert store.side("quarantine").count() == 4 * len(steps)
    for _ in range(2):
        assert ingest_quarantined(store, setup["catalog"], **OPTIONS) == [("w", i) for i in range(len(steps))]
        found = content(store)
        assert [len(c) for c in found] == [1 + 2 * len(steps), len(steps), 1, len(steps), len(steps)]
        assert found[2][0][0] == 2 * len(steps)


def test_a_batch_reads_only_the_id_ranges_it_touches(spark, setup):
    store = ParquetOrderStore(spark, setup["root"], base=setup["base"], range_digits=2)
    write = OrderBatchWriter(store, setup["catalog"], "w")
    write(messages(spark, *[order(n) for n in (1, 150, 250, 350)]), 0)
    keys = spark.createDataFrame([("ORDER-000150",), ("ORDER-000199",), ("ORDER-000900",), ("ORDER-0000001",)], "order_id string")
    found = store.existing(keys, "w", 1)
    assert {f.split("id_range=")[1].split("/")[0] for f in found.inputFiles()} == {"n0001", "n0009"}
    assert sorted(r["order_id"] for r in found.collect()) == ["ORDER-000150", "ORDER-000900"]


class Interrupted(ParquetOrderStore):
    def commit(self, writer, batch, status, *more, **options):
        if status == "merged":
            raise OSError("made-up failure before the merged files are listed")
        super().commit(writer, batch, status, *more, **options)


def test_merging_files_changes_no_row(spark, setup):
    store = Interrupted(spark, setup["root"], base=setup["base"])
    days = [f"2025-02-0{d}T10:00:00" for d in (1, 2, 3)]
    for i in range(3):
        rows = [order(10 * i + d, order_timestamp=day) for d, day in enumerate(days[: i + 1])]
        OrderBatchWriter(store, setup["catalog"], "w")(messages(spark, *rows, start=10 * i), i)

    def state():
        return sorted(map(tuple, store.rows().collect()), key=str)

    before = state()
    with pytest.raises(OSError):
        store.merge_files()
    assert state() == before
    store = ParquetOrderStore(spark, setup["root"], base=setup["base"])
    assert store.merge_files() > 0 and state() == before
    assert [r["files"] for r in store_files_by_date(store.rows()).collect()] == [1] * 4
    assert store.merge_files() == 0 and state() == before
    # later batches still store each id once, and a date that one of them adds to is merged again
    OrderBatchWriter(store, setup["catalog"], "w")(messages(spark, order(0), order(77), start=90), 3)
    assert len(state()) == len(before) + 1
    assert store.merge_files() == 4  # two folders of one date, two of one id range


def test_large_dates_keep_several_files(spark, setup):
    store = ParquetOrderStore(spark, setup["root"])
    for i in range(2):
        OrderBatchWriter(store, setup["catalog"], "w")(messages(spark, *[order(50 * i + n) for n in range(50)], start=50 * i), i)
    store.merge_files(rows_per_file=30)
    assert store.read().count() == 100
    assert len(store.read().inputFiles()) <= 4
    assert store.merge_files(rows_per_file=30) == 0
