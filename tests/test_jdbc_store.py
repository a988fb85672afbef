"""The JDBC order store on embedded, in-memory Derby: staged inserts keep each key once."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from orderflux.schema import ENVELOPE
from orderflux.sinks.store import JdbcOrderStore
from orderflux.streaming.ingest import OrderBatchWriter
from tests.helpers import T0, order

DDL = (
    'CREATE TABLE ORDERS ("order_id" VARCHAR(50) NOT NULL PRIMARY KEY, "customer_id" INT, '
    '"product_name" VARCHAR(255), "product_category" VARCHAR(100), "unit_price" DECIMAL(10,2), '
    '"quantity" INT, "total_price" DECIMAL(10,2), "order_timestamp" TIMESTAMP)'
)


def _rows(spark, ids):
    data = [(i, 60000, "Folding Kite", "Toys & Games", "10.00", 1, "10.00", dt.datetime(2025, 2, 1)) for i in ids]
    return spark.createDataFrame(
        data,
        "order_id string, customer_id int, product_name string, product_category string, unit_price string, quantity int, total_price string, order_timestamp timestamp_ntz",
    ).select(
        "order_id", "customer_id", "product_name", "product_category",
        F.col("unit_price").cast("decimal(10,2)").alias("unit_price"), "quantity",
        F.col("total_price").cast("decimal(10,2)").alias("total_price"), "order_timestamp",
    )


@pytest.fixture
def jdbc(spark, scratch):
    url = f"jdbc:derby:memory:orders_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    spark.read.format("jdbc").option("url", url).options(**props).option("sessionInitStatement", DDL).option(
        "query", "SELECT 1 AS one FROM SYSIBM.SYSDUMMY1"
    ).load().collect()
    return JdbcOrderStore(spark, scratch, url, "ORDERS", props)


def test_staged_insert_is_idempotent(spark, jdbc):
    jdbc.write_rows(_rows(spark, ["ORDER-000001", "ORDER-000002"]), "w", 0)
    jdbc.write_rows(_rows(spark, ["ORDER-000001", "ORDER-000002"]), "w", 0)  # a replayed batch
    jdbc.write_rows(_rows(spark, ["ORDER-000002", "ORDER-000003"]), "w", 1)
    got = sorted(r["order_id"] for r in jdbc.read().collect())
    assert got == ["ORDER-000001", "ORDER-000002", "ORDER-000003"]


def test_existing_rows_for_batch_keys(spark, jdbc):
    jdbc.write_rows(_rows(spark, ["ORDER-000001", "ORDER-000002"]), "w", 0)
    keys = spark.createDataFrame([("ORDER-000002",), ("ORDER-000009",)], "order_id string")
    got = [r["order_id"] for r in jdbc.existing(keys, "w", 1).collect()]
    assert got == ["ORDER-000002"]


def test_filters_reach_the_database(spark, jdbc, capsys):
    jdbc.write_rows(_rows(spark, ["ORDER-000001"]), "w", 0)
    jdbc.read().where(F.col("customer_id") == 60000).explain()
    assert "PushedFilters: [*IsNotNull(customer_id), *EqualTo(customer_id,60000)]" in capsys.readouterr().out


def test_stream_into_jdbc_table_once_per_key(spark, jdbc, scratch):
    import json as _json

    from orderflux.sources.topic import envelope_stream
    from orderflux.streaming.ingest import ingest_stream

    t0 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)

    def msg(n, q=1):
        # A made-up order message.
        return _json.dumps({
            "customer_id": 60000, "order_id": f"ORDER-{n:06d}", "product_name": "Folding Kite",
            "product_category": "Toys & Games", "unit_price": 100.0, "quantity": q, "total_price": 100.0 * q,
            "order_timestamp": "2025-02-01T00:00:00",
        }).encode()

    landing = f"{scratch}/landing"
    catalog = spark.createDataFrame([("Folding Kite", "Toys & Games")], "product_name string, product_category string")
    first = [(None, msg(1), "orders", 0, 0, t0, 0), (None, msg(2), "orders", 0, 1, t0, 0)]
    later = [(None, msg(2, q=2), "orders", 1, 0, t0 + dt.timedelta(seconds=5), 0), (None, msg(3), "orders", 1, 1, t0, 0)]
    spark.createDataFrame(first, ENVELOPE).coalesce(1).write.mode("append").parquet(landing)
    checkpoint = f"{scratch}/checkpoint"
    ingest_stream(envelope_stream(spark, landing, 1), jdbc, catalog, checkpoint).awaitTermination()
    spark.createDataFrame(later, ENVELOPE).coalesce(1).write.mode("append").parquet(landing)
    ingest_stream(envelope_stream(spark, landing, 1), jdbc, catalog, checkpoint).awaitTermination()
    ingest_stream(envelope_stream(spark, landing, 1), jdbc, catalog, checkpoint).awaitTermination()
    got = {r["order_id"]: r["quantity"] for r in jdbc.read().collect()}
    assert got == {"ORDER-000001": 1, "ORDER-000002": 1, "ORDER-000003": 1}
    conflicts = [r["order_id"] for r in jdbc.side("conflicts").collect()]
    assert conflicts == ["ORDER-000002"]


def test_a_replayed_batch_reports_the_same_counts(spark, jdbc, setup):
    """The log can't be written after the rows were inserted; the replay logs what the first attempt would have logged."""
    messages = spark.createDataFrame([(None, order(n).encode(), "orders", 0, n, T0, 0) for n in range(3)], ENVELOPE)
    write_side, tries = jdbc.write_side, []

    def fail_once(kind, *args):
        tries.append(kind)
        if tries.count("batch_log") == 1 and kind == "batch_log":
            raise OSError("made-up failure")
        write_side(kind, *args)

    jdbc.write_side = fail_once
    writer = OrderBatchWriter(jdbc, setup["catalog"], "w")
    with pytest.raises(OSError):
        writer(messages, 0)
    assert jdbc.read().count() == 3
    for _ in range(2):
        writer(messages, 0)
        assert [(r["new_orders"], r["conflicts"]) for r in jdbc.side("batch_log").collect()] == [(3, 0)]
    tables = jdbc._reader().option("query", "SELECT TABLENAME AS T FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'").load().collect()
    assert [r[0] for r in tables] == ["ORDERS"]
