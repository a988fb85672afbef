"""Publishing to a topic and reading it back; all messages are made up."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderflux.functions.codec import decode
from orderflux.plans.streams import publish_replay_job, publish_store_as_messages_job
from orderflux.schema import RECORD_KEY, WIRE_FIELDS
from orderflux.tables import OrderTables
from tests.helpers import data_dir


def test_both_replays_return_what_was_sent(spark, scratch):
    for scale in ("sf0.001", "odd"):
        sent = OrderTables(spark, data_dir(scale)).messages.select(*RECORD_KEY, "value").distinct().collect()
        got = publish_replay_job(spark, data_dir(scale)).collect()
        want = Counter(None if r["value"] is None else bytes(r["value"]) for r in sent)
        assert {None if r["value"] is None else bytes(r["value"]): r["published"] for r in got} == want
        assert all(r["published"] == r["batch_records"] == r["stream_records"] for r in got)


def test_stored_orders_are_published_once(spark):
    folder = data_dir("sf0.001")
    rows = publish_store_as_messages_job(spark, folder)
    assert rows.columns == ["key", "value", "topic", "partition"] and rows.where("partition not in (0, 1, 2) or topic != 'orders'").count() == 0
    ids = [r[0] for r in rows.select(decode(F.col("value").cast("string"))["order_id"]).collect()]
    assert sorted(ids) == sorted(r["order_id"] for r in OrderTables(spark, folder).store.collect())


def test_wrong_json_types_decode_to_null(spark):
    cases = {
        '{"order_id": true, "unit_price": "NaN", "quantity": 2}': (None, None, 2),
        "{'order_id': 'true', 'unit_price': NaN} x": ("true", "nan", None),
        '{"order_id": {"a": 1}, "unit_price": "Infinity"}': (None, None, None),
        '{"order_id": "{a", "unit_price": 1.50}': ("{a", "1.5", None),
        '{"order_id": [1], "unit_price": 5, "quantity": 2.0}': (None, "5.0", None),
        '{"order_id": 1.5, "unit_price": "5", "quantity": 3000000000}': ("1.5", None, None),
        '{"order_id": false, "order_id": "[1]"}': ("[1]", None, None),
        "[1]": (None, None, None),
        "": (None, None, None),
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string").select("t", decode(F.col("t")).alias("w"))
    assert df.schema["w"].dataType.fieldNames() == WIRE_FIELDS
    for t, w in df.collect():
        order_id, price, quantity = (None, None, None) if w is None else (w["order_id"], w["unit_price"], w["quantity"])
        assert (order_id, None if price is None else str(price), quantity) == cases[t], t
