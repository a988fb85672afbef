"""Field names and JSON types of made-up messages, and of the given ones."""

from orderflux.functions.fields import field_types
from orderflux.plans.topic import message_field_inventory_job
from orderflux.schema import RECORD_KEY
from orderflux.tables import OrderTables
from tests.helpers import data_dir

CASES = {
    '{"a": 1, "b": 1.0, "c": 1e2, "d": "x", "e": true, "f": null, "g": {"a": []}, "h": [{}]}': [
        ("a", "integer"), ("b", "decimal"), ("c", "decimal"), ("d", "string"), ("e", "boolean"), ("f", "null"), ("g", "object"), ("h", "array")
    ],
    '{"a": 1, "a": 2, "a": "2", "A": -0, "a ": 3}': [("A", "integer"), ("a", "integer"), ("a", "string"), ("a ", "integer")],
    '\n {"\\u0061\\"é": ' + "9" * 5000 + "}\t": [('a"é', "integer")],
    "{}": [],
    '{"\\ud800": 1}': [("?", "integer")],
    "{'a': 1}": None, '{"a": NaN}': None, '{"a": 01}': None, '{"a": 1} x': None, '{"a": 1,}': None, "[]": None, "1": None, "": None, "null": None,
    '{"a": "\n"}': None, '{"a": ' + "[" * 100_000: None, None: None,
}


def test_types_of_fields():
    for text, want in CASES.items():
        got = field_types(text)
        assert (None if got is None else [(f["field"], f["type"]) for f in got]) == want, str(text)[:80]


def test_inventory_counts_each_record_once(spark):
    for scale in ("sf0.001", "odd"):
        want = {}
        rows = {tuple(r[c] for c in RECORD_KEY): r for r in OrderTables(spark, data_dir(scale)).messages.collect()}
        for r in rows.values():
            for f in field_types(None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")) or []:
                n, first, last = want.get((f["field"], f["type"]), (0, r["timestamp"], r["timestamp"]))
                want[f["field"], f["type"]] = n + 1, min(first, r["timestamp"]), max(last, r["timestamp"])
        got = message_field_inventory_job(spark, data_dir(scale)).collect()
        assert {(r[0], r[1]): tuple(r[2:5]) for r in got} == want
        known = {"customer_id", "order_id", "product_name", "product_category", "unit_price", "quantity", "total_price", "order_timestamp"}
        assert all(r["known"] == (r["field"] in known) for r in got)
