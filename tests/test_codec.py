"""Decoding of malformed and unusual payloads, and the strict-object test.

The payloads are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from orderflux.functions import codec
from orderflux.functions.times import hour_start
from orderflux.operators.contract import decode_records
from orderflux.plans.store import json_round_trip
from orderflux.plans.topic import malformed_messages
from orderflux.schema import ENVELOPE

# payload, decoded (order_id, customer_id, unit_price, quantity), well formed, malformed reason
CASES = [
    ("not json", (None, None, None, None), False, "unparseable"),
    ('{"customer_id":1,"order_id":"A"', (None, None, None, None), False, "unparseable"),
    ("null", (None, None, None, None), False, "not_object"),
    ("42", (None, None, None, None), False, "not_object"),
    ('[{"order_id":"F"}]', (None, None, None, None), False, "not_object"),
    ("", (None, None, None, None), False, "empty"),
    ("  \t ", (None, None, None, None), False, "empty"),
    (None, (None, None, None, None), False, "null_value"),
    ("{}", (None, None, None, None), True, None),
    ('{"ORDER_ID":"G"}', (None, None, None, None), True, None),
    ('{"customer_id":"7","order_id":"B","quantity":2}', ("B", None, None, 2), False, None),
    ('{"customer_id":3000000000,"order_id":"C"}', ("C", None, None, None), False, None),
    ('{"order_id":5,"unit_price":3,"quantity":2.0}', ("5", None, 3.0, None), False, None),
    ('{"order_id":"D","unit_price":"4.5"}', ("D", None, None, None), False, None),
    ('{"order_id":"D2","unit_price":"NaN"}', ("D2", None, None, None), False, None),
    ('{"order_id":"E","extra":{"a":[1,2]}}', ("E", None, None, None), True, None),
    ("{'order_id':'H'}", ("H", None, None, None), False, None),
    ('{"order_id":"I","order_id":"J"}', ("J", None, None, None), False, None),
    ('{"order_id":"K","unit_price":NaN}', ("K", None, float("nan"), None), False, None),
    ('{"order_id":"L"} trailing', ("L", None, None, None), False, None),
    ('{"order_id":"M"} {"order_id":"N"}', ("M", None, None, None), False, None),
    ('{"order_id":"O"},0]', ("O", None, None, None), False, None),
    ('  {"order_id":"P", "quantity": null}  ', ("P", None, None, None), True, None),
    ('\n\t{"order_id":"P2"}\r\n', ("P2", None, None, None), True, None),
    ('{"order_id":"Q","customer_id":50000,"unit_price":1e2}', ("Q", 50000, 100.0, None), True, None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(None if p is None else p.encode("utf-8"), i) for i, (p, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "value binary, offset bigint").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("orders").alias("topic"), F.lit(0).alias("partition"),
        "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    return df


def test_lenient_decode_and_strictness(decoded):
    got = {r["offset"]: r for r in decode_records(decoded).collect()}
    for i, (payload, fields, strict, _) in enumerate(CASES):
        w = got[i]["wire"]
        values = (None, None, None, None) if w is None else (w["order_id"], w["customer_id"], w["unit_price"], w["quantity"])
        for a, b in zip(values, fields):
            assert (a == b) or (a != a and b != b), (payload, values, fields)
        assert got[i]["well_formed"] is strict, payload


def test_malformed_reasons(decoded):
    got = {r["offset"]: r["reason"] for r in malformed_messages(decoded).collect()}
    for i, (payload, _, _, reason) in enumerate(CASES):
        assert got.get(i) == reason, payload


def test_round_trip_keeps_nulls_spaces_and_unicode(spark):
    # Made-up stored rows, including nulls, trailing spaces and non-ASCII text.
    rows = spark.createDataFrame(
        [
            ("ORDER-000001", 50000, "Crème Body Balm ", "Pantry", "64.30", 3, "192.90", "2024-02-29 23:59:59"),
            ("ORDER-000002", None, None, None, None, None, None, None),
            ('ORDER-"quoted"\\', 99999, "Zürich   line", "Ōtsu", "99999999.99", 5, "0.01", "2025-01-01 00:00:00"),
        ],
        "order_id string, customer_id int, product_name string, product_category string, unit_price string, quantity int, total_price string, order_timestamp string",
    ).select(
        "order_id", "customer_id", "product_name", "product_category",
        F.col("unit_price").cast("decimal(10,2)").alias("unit_price"), "quantity",
        F.col("total_price").cast("decimal(10,2)").alias("total_price"),
        F.col("order_timestamp").cast("timestamp_ntz").alias("order_timestamp"),
    )
    assert sorted(json_round_trip(rows).collect()) == sorted(rows.collect())
    assert ENVELOPE.fieldNames()[1] == "value"


def test_invalid_utf8_is_replaced_not_fatal(spark):
    # A made-up payload with two invalid bytes inside a string value.
    df = spark.createDataFrame([(bytearray(b'{"order_id":"A\xff\xfeB"}'), 0)], "value binary, offset bigint").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("orders").alias("topic"), F.lit(0).alias("partition"),
        "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    row = decode_records(df).first()
    assert row["value_text"] == '{"order_id":"A��B"}'
    assert row["wire"]["order_id"] == "A��B" and row["well_formed"] is True


def test_trailing_text_that_names_the_length_is_not_strict(spark):
    """Made-up payloads: text after an object or a value, and one plain value."""
    start = '{"a":1}'
    sneaky = next(t for n in range(99) if len(t := f"{start},{n}]") == n)
    texts = [start, sneaky, "5}", '"a"}', '1,"b":2', "NaN", "5", " [1] "]
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "offset bigint, text string").selectExpr("'t' as topic", "0 as partition", "offset", "cast(text as binary) as value")
    got = {r["offset"]: r["reason"] for r in malformed_messages(df).collect()}
    assert got == {2: "unparseable", 3: "unparseable", 4: "unparseable", 5: "unparseable", 6: "not_object", 7: "not_object"}
    strict = df.select("offset", codec.strict_object(F.col("value").cast("string"), codec.strict_document(F.col("value").cast("string"))).alias("s"))
    assert [r["offset"] for r in strict.where("s").collect()] == [0]


def test_order_times_do_not_depend_on_the_session_zone(spark):
    """Half past two on the night that New York's clocks skip it."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = F.lit("2025-03-09 02:30:05").cast("timestamp_ntz")
        row = spark.range(1).select(hour_start(t).cast("string").alias("h"), t.alias("order_timestamp"), *[F.lit(None).cast("string").alias(c) for c in codec.WIRE.fieldNames() if c != "order_timestamp"])
        got = row.select("h", codec.encode_order().alias("json")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got["h"] == "2025-03-09 02:00:00" and '"order_timestamp":"2025-03-09T02:30:05"' in got["json"]
