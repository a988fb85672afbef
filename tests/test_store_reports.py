"""Keyed-table reports without reference SQL, checked against plain Python over the whole table."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderflux.functions.codec import decode
from orderflux.functions.typing import stored_columns
from orderflux.plans import forecast, store
from orderflux.tables import OrderTables
from tests.helpers import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table(request, spark):
    t = OrderTables(spark, data_dir(request.param))
    return t.store, t.store.collect()


def test_forecast_is_weekday_mean_of_all_finished_days(table):
    df, rows = table
    days = [(r["order_timestamp"].date(), r["product_category"]) for r in rows if r["order_timestamp"] and r["product_category"] is not None]
    last = max(d for d, _ in days)
    first = min(d for d, _ in days)
    history = [first + dt.timedelta(days=k) for k in range((last - first).days)]
    counts = defaultdict(int)
    for d, c in days:
        if d < last:
            counts[(c, d.isoweekday())] += 1
    cats = {c for _, c in days}
    got = {(r["product_category"], r["forecast_date"]): r["expected_orders"] for r in forecast.category_demand_forecast(df).collect()}
    want = {}
    for c in cats:
        for k in range(1, 8):
            day = last + dt.timedelta(days=k)
            want[(c, day)] = counts[(c, day.isoweekday())] / sum(d.isoweekday() == day.isoweekday() for d in history)
    assert got == pytest.approx(want)


def test_segments_cover_each_customer_once(table):
    df, rows = table
    out = forecast.customer_segments(df).collect()
    ids = [r["customer_id"] for r in out]
    assert len(ids) == len(set(ids)) == len({r["customer_id"] for r in rows if r["customer_id"] is not None})
    for r in out:
        assert 1 <= r["r_score"] <= 4 and 1 <= r["f_score"] <= 4 and 1 <= r["m_score"] <= 4
        if r["r_score"] >= 3 and r["f_score"] >= 3 and r["m_score"] >= 3:
            assert r["segment"] == "champions"


def test_published_messages_decode_to_the_stored_rows(table):
    df, rows = table
    msgs = store.publish_store_as_messages(df)
    back = msgs.select(decode(F.col("value").cast("string")).alias("w")).select(*stored_columns(F.col("w")))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows), key=str)
    sample = msgs.limit(5).collect()
    assert all(r["topic"] == "orders" and r["key"] is None and r["partition"] in (0, 1, 2) for r in sample)
    assert all(isinstance(json.loads(bytes(r["value"]))["customer_id"], (int, type(None))) for r in sample)


def test_approx_quartiles_within_rank_bounds(table):
    df, rows = table
    per = defaultdict(list)
    for r in rows:
        if r["product_category"] is not None and r["total_price"] is not None:
            per[r["product_category"]].append(float(r["total_price"]))
    for r in store.approx_order_value_quantiles(df).collect():
        vals = sorted(per[r["product_category"]])
        n = len(vals)
        assert r["orders"] == n
        for q, p in ((r["q1"], 0.25), (r["q2"], 0.5), (r["q3"], 0.75)):
            assert q in vals
            lo = sum(1 for v in vals if v < q)
            hi = sum(1 for v in vals if v <= q)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
