"""Repairs of the order table against plain loops, on the tables with odd rows and on small made-up messages."""

import pytest
from pyspark.sql import functions as F

from orderflux.operators.contract import valid_orders
from orderflux.operators.notation import repaired_orders
from orderflux.plans import repairs
from orderflux.plans.store import store_contract_audit
from orderflux.schema import ENVELOPE, STORED_FIELDS
from orderflux.sinks.store import ParquetOrderStore
from orderflux.tables import OrderTables
from tests.helpers import T0, data_dir, order


@pytest.fixture(scope="module")
def tables(spark):
    return OrderTables(spark, data_dir("odd"))


def valid_rows(t):
    """Valid messages by arrival, as dictionaries."""
    rows = {(r["timestamp"], r["partition"], r["offset"]): r.asDict() for r in valid_orders(t.messages, t.catalog).collect()}
    return [rows[at] for at in sorted(rows)]


def agrees(row, message):
    return all(row[c] is None or row[c] == message[c] for c in ("customer_id", "order_timestamp"))


#: Made-up messages with the repairs each needs; None where no repair makes the order valid.
NOTATION = [
    (order(1, order_id=" order-000001 "), ["order_id"]),
    (order(2, order_id="ORDER-０００００２"), ["order_id"]),
    (order(3, quantity="2", customer_id=60003.0), ["customer_id", "quantity"]),
    (order(4, unit_price=" 100.00", total_price="200"), ["total_price", "unit_price"]),
    (order(5, product_name="folding KITE ", product_category="toys & games"), ["product_category", "product_name"]),
    (order(6, order_timestamp="2025-02-01 11:59:00.000Z"), ["order_timestamp"]),
    (order(7).replace('"', "'"), ["quotes"]),
    (order(8).replace("order_id", "Order_ID"), ["field_names", "order_id"]),
    (order(9, total_price=200.01), None),
    (order(10, order_timestamp="2025-02-01T11:59:00+01:00"), None),
    (order(11, quantity=2.5), None),
    (order(12, quantity=None), None),
    (order(13, product_name="Kite"), None),
    (order(14, unit_price="NaN"), None),
    (order(15) + " more", None),
    (order(16)[:-1] + ', "quantity": 2}', None),
    (order(17)[:-1] + ', "Quantity": 2}', None),
    ("[]", None), ("", None), (None, None),
]


def test_only_notation_is_repaired(spark, setup):
    rows = [("orders", 0, i, T0, text) for i, (text, _) in enumerate(NOTATION)]
    rejects = spark.createDataFrame(rows + rows[:3], "topic string, partition int, offset bigint, timestamp timestamp, value_text string")
    got = {r["offset"]: r for r in repaired_orders(rejects, setup["catalog"]).collect()}
    assert {i: r["repairs"] for i, r in got.items()} == {i: names for i, (_, names) in enumerate(NOTATION) if names}
    for i, r in got.items():
        assert (r["order_id"], r["customer_id"], r["quantity"], str(r["total_price"])) == (f"ORDER-{i + 1:06d}", 60001 + i, 2, "200.00")
        assert (r["product_name"], str(r["order_timestamp"])) == ("Folding Kite", "2025-02-01 11:59:00")


def test_repaired_rejects_are_stored_once(spark, tables, scratch):
    store = ParquetOrderStore(spark, scratch, base=tables.store)
    repairs.ingest_batch(tables.messages, store, tables.catalog, writer="replay")
    before = {r["order_id"] for r in store.read().collect()}
    report = repairs.repair_rejects(store, tables.catalog).collect()
    added = [r["order_id"] for r in report if r["added"]]
    after = [r["order_id"] for r in store.read().collect()]
    assert added and len(after) == len(set(after)) and set(after) == before | set(added) and not before & set(added)
    assert {r["order_id"] for r in report} <= set(after) and all(r["repairs"] for r in report)
    again = repairs.repair_rejects(store, tables.catalog).collect()
    assert len(again) == len(report) and not any(r["added"] for r in again)


def test_damaged_rows_take_the_order_of_their_message(spark, tables, scratch):
    before = {r["order_id"]: r.asDict() for r in tables.store.select(*STORED_FIELDS).collect()}
    damaged = {r["order_id"] for r in store_contract_audit(tables.store, tables.catalog).collect()}
    valid, want = valid_rows(tables), {}
    for key in damaged:
        row = before[key]
        match = [m for m in valid if m["order_id"] == key and agrees(row, m) and (row["customer_id"] or row["order_timestamp"])]
        new = {c: match[0][c] for c in STORED_FIELDS} if match else row
        want[key] = (*[new[c] for c in STORED_FIELDS], sorted(c for c in STORED_FIELDS if new[c] != row[c]))
    assert any(row[-1] for row in want.values())
    store = ParquetOrderStore(spark, scratch, base=tables.store)
    got = repairs.repair_stored_orders(store, tables.messages, tables.catalog)
    assert {r["order_id"]: tuple(r) for r in got.collect()} == want
    after = store.read().collect()
    assert {r["order_id"]: tuple(r) for r in after} == {k: want[k][:-1] if k in want else tuple(row.values()) for k, row in before.items()}
    keys = store.existing(store.read().select("order_id"), "any", 0).collect()
    assert len(after) == len(before) and sorted(keys, key=str) == sorted(after, key=str)
    again = repairs.repair_stored_orders(store, tables.messages, tables.catalog)
    assert again.where(F.size("repaired_columns") > 0).count() == 0


def test_orders_with_a_taken_id_get_a_new_one(spark, setup):
    """Made-up messages of a producer that began to number its orders again."""
    texts = [
        order(900),  # the stored order of this id is another customer's
        order(901), order(901, customer_id=70000), order(901, customer_id=70000),
        order(901, order_timestamp="2025-02-01T12:00:00"), order(901),
        order(950, quantity=9),  # never valid, but its id is taken
    ]
    rows = [(None, text.encode(), "orders", 0, i, T0, 0) for i, text in enumerate(texts)]
    messages = spark.createDataFrame(rows + rows[:2], ENVELOPE)
    store = ParquetOrderStore(spark, setup["root"], base=setup["base"])
    store.add_missing(repairs.first_by_arrival(valid_orders(messages, setup["catalog"])), "ingested")
    got = repairs.rescue_conflicting_orders(store, messages, setup["catalog"]).collect()
    found = {(r["original_id"], r["customer_id"], str(r["order_timestamp"])[11:]) for r in got}
    assert found == {("ORDER-000900", 60900, "11:59:00"), ("ORDER-000901", 70000, "11:59:00"), ("ORDER-000901", 60901, "12:00:00")}
    assert sorted(r["order_id"] for r in got) == ["ORDER-000951", "ORDER-000952", "ORDER-000953"]
    assert repairs.rescue_conflicting_orders(store, messages, setup["catalog"]).count() == 0
    assert store.read().count() == 5
