"""One rule at a time: a valid order changed in one field breaks exactly that rule.

The orders are made up for the test.
"""

import json

import pytest
from pyspark.sql import functions as F

from orderflux.operators.contract import check_records

BASE = {
    "customer_id": 73001,
    "order_id": "ORDER-000001",
    "product_name": "Folding Kite",
    "product_category": "Toys & Games",
    "unit_price": 64.30,
    "quantity": 3,
    "total_price": 192.90,
    "order_timestamp": "2024-02-29T23:59:59",
}

CASES = [
    ({}, []),
    ({"customer_id": 50000}, []),
    ({"customer_id": 99999}, []),
    ({"customer_id": 49999}, ["customer_id"]),
    ({"customer_id": 100000}, ["customer_id"]),
    ({"customer_id": None}, ["customer_id"]),
    ({"order_id": "ORDER-1000000"}, []),
    ({"order_id": "ORDER-1"}, ["order_id"]),
    ({"order_id": "order-000001"}, ["order_id"]),
    ({"order_id": "ORDER-000001 "}, ["order_id"]),
    ({"order_id": "ORDER-０００００１"}, ["order_id"]),
    ({"order_id": "ORDER-000001\n"}, ["order_id"]),
    ({"order_id": None}, ["order_id"]),
    ({"product_name": "Rugged Tent"}, []),
    ({"product_name": "Folding Kite "}, ["product_name"]),
    ({"product_category": "Audio"}, []),
    ({"product_category": "audio"}, ["product_category"]),
    ({"unit_price": 50.00, "total_price": 150.00}, []),
    ({"unit_price": 999.99, "total_price": 2999.97}, []),
    ({"unit_price": 49.99, "total_price": 149.97}, ["unit_price"]),
    ({"unit_price": 1000.00, "total_price": 3000.00}, ["unit_price"]),
    ({"unit_price": 45.99, "total_price": 137.97}, ["unit_price"]),
    ({"quantity": 0, "total_price": 0.0}, ["quantity"]),
    ({"quantity": 6, "total_price": 385.80}, ["quantity"]),
    ({"total_price": 192.91}, ["total_price"]),
    ({"order_timestamp": "2025-02-30T00:00:00"}, ["order_timestamp"]),
    ({"order_timestamp": "2025-01-15"}, ["order_timestamp"]),
    ({"order_timestamp": "2025-01-15T10:00:00.5"}, ["order_timestamp"]),
    ({"order_timestamp": "2025-01-15T10:00:00Z"}, ["order_timestamp"]),
    ({"order_timestamp": "2025-01-15 10:00:00"}, ["order_timestamp"]),
    ({"customer_id": "73001"}, ["customer_id", "malformed"]),
    ({"quantity": 3.0}, ["malformed", "quantity", "total_price"]),
    ({"unit_price": "64.30"}, ["malformed", "total_price", "unit_price"]),
    ({"product_name": 7}, ["malformed", "product_name"]),
]


@pytest.fixture(scope="module")
def checked(spark):
    catalog = spark.createDataFrame(
        [("Folding Kite", "Toys & Games"), ("Rugged Tent", "Outdoor Gear"), ("Urban Speaker", "Audio")],
        "product_name string, product_category string",
    )
    payloads = []
    for i, (change, _) in enumerate(CASES):
        order = dict(BASE, **change)
        payloads.append((json.dumps(order, ensure_ascii=False).encode("utf-8"), i))
    payloads.append((b'{"customer_id": 73001} {"x": 1}', len(CASES)))
    df = spark.createDataFrame(payloads, "value binary, offset bigint").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("orders").alias("topic"), F.lit(0).alias("partition"),
        "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    return {r["offset"]: r for r in check_records(df, catalog).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_one_rule(checked, i):
    change, want = CASES[i]
    row = checked[i]
    assert list(row["violations"]) == sorted(want), change
    assert row["valid"] is (not want)


def test_trailing_text_is_malformed(checked):
    assert "malformed" in checked[len(CASES)]["violations"]


def test_storage_types(checked):
    t = checked[0]["typed"]
    assert str(t["unit_price"]) == "64.30" and str(t["total_price"]) == "192.90"
    assert t["order_timestamp"].isoformat() == "2024-02-29T23:59:59"
