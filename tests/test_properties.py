"""Properties over generated rows: decode inverts encode; dedup does not depend on partitioning.

All rows are generated for the test.
"""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderflux.operators.keyed import first_by_arrival
from orderflux.plans.store import json_round_trip
from orderflux.schema import STORED

text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
money = st.one_of(st.none(), st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2))
times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(lambda d: d.replace(microsecond=0)))
ints = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
stored_row = st.tuples(st.text(min_size=1, max_size=10), ints, text, text, money, ints, money, times)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(stored_row, min_size=1, max_size=20, unique_by=lambda r: r[0]))
def test_json_round_trip_is_exact(spark, rows):
    df = spark.createDataFrame(rows, STORED)
    assert sorted(map(tuple, json_round_trip(df).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


arrivals = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 5), st.integers(0, 2), st.integers(0, 40), st.integers(1, 9)),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[2], r[3]),
)


@SETTINGS
@given(arrivals, st.integers(1, 7))
def test_first_by_arrival_ignores_partitioning(spark, rows, parts):
    base = dt.datetime(2025, 1, 1)
    data = [(k, base + dt.timedelta(seconds=s), p, o, q) for k, s, p, o, q in rows]
    df = spark.createDataFrame(data, "order_id string, timestamp timestamp, partition int, offset long, quantity int")
    one = first_by_arrival(df.coalesce(1), carry=["quantity"]).collect()
    many = first_by_arrival(df.repartition(parts, F.rand(7)), carry=["quantity"]).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    want = {}
    for k, t, p, o, q in data:
        if k not in want or (t, p, o) < want[k][0]:
            want[k] = ((t, p, o), q)
    assert {r["order_id"]: r["quantity"] for r in one} == {k: v[1] for k, v in want.items()}
