"""Shared helpers of the tests: locating jobs and comparing results with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

from orderflux.plans import forecast, keyed, producer, store, streams, topic

PLAN_MODULES = (topic, keyed, store, producer, forecast, streams)
TABLES = ("order_messages", "order_store", "product_catalog", "producer_log")


def data_dir(scale: str) -> str:
    """Folder of the tables at one scale; the tests read their root from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def find_job(name: str):
    for module in PLAN_MODULES:
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise KeyError(name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else format(v, "f").rstrip("0")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return normalized([tuple(r[c] for c in cols) for r in df.collect()])


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return normalized([tuple(r[i] for i in idx) for r in rel.fetchall()])


def assert_same(df, con, sql):
    """Spark result and DuckDB result agree as multisets of rows over the Spark columns."""
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n spark {g}\n sql   {w}"


# Made-up order messages

T0 = dt.datetime(2025, 2, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def order(n, **change):
    """The JSON text of a valid order, with some fields changed."""
    base = {
        "customer_id": 60000 + n,
        "order_id": f"ORDER-{n:06d}",
        "product_name": "Folding Kite",
        "product_category": "Toys & Games",
        "unit_price": 100.0,
        "quantity": 2,
        "total_price": 200.0,
        "order_timestamp": "2025-02-01T11:59:00",
    }
    base.update(change)
    return json.dumps(base)
