import datetime as dt
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("orderflux-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture
def setup(spark, scratch):
    """A catalog, one stored order, and new folders for one ingestion test."""
    catalog = spark.createDataFrame([("Folding Kite", "Toys & Games")], "product_name string, product_category string")
    base = spark.createDataFrame(
        [("ORDER-000900", 61000, "Folding Kite", "Toys & Games", 100, 1, 100, dt.datetime(2025, 1, 1))],
        "order_id string, customer_id int, product_name string, product_category string, unit_price int, quantity int, total_price int, order_timestamp timestamp_ntz",
    ).select(
        "order_id", "customer_id", "product_name", "product_category",
        F.col("unit_price").cast("decimal(10,2)").alias("unit_price"), "quantity",
        F.col("total_price").cast("decimal(10,2)").alias("total_price"), "order_timestamp",
    )
    return {"catalog": catalog, "base": base, "landing": f"{scratch}/landing", "root": f"{scratch}/store", "checkpoint": f"{scratch}/checkpoint"}
