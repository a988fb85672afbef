"""Schemas, field names and contract constants of the order record.

One order travels in three shapes: the Kafka envelope that a topic reader
returns, the wire record inside its JSON payload, and the stored row of the
keyed order table.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Row that Spark's Kafka source returns for each record.
ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# The JSON order as producers send it; every field is optional on the wire.
WIRE = StructType(
    [
        StructField("customer_id", IntegerType()),
        StructField("order_id", StringType()),
        StructField("product_name", StringType()),
        StructField("product_category", StringType()),
        StructField("unit_price", DoubleType()),
        StructField("quantity", IntegerType()),
        StructField("total_price", DoubleType()),
        StructField("order_timestamp", StringType()),
    ]
)

MONEY = DecimalType(10, 2)
TOTAL_MONEY = DecimalType(20, 2)

# The keyed order table, in its column order.
STORED = StructType(
    [
        StructField("order_id", StringType(), False),
        StructField("customer_id", IntegerType()),
        StructField("product_name", StringType()),
        StructField("product_category", StringType()),
        StructField("unit_price", MONEY),
        StructField("quantity", IntegerType()),
        StructField("total_price", MONEY),
        StructField("order_timestamp", TimestampNTZType()),
    ]
)

WIRE_FIELDS = [f.name for f in WIRE.fields]
STORED_FIELDS = [f.name for f in STORED.fields]
PAYLOAD_FIELDS = [f for f in STORED_FIELDS if f != "order_id"]
RECORD_KEY = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]

# JSON type each wire field must carry to count as well typed.
INTEGER_FIELDS = ("customer_id", "quantity")
NUMBER_FIELDS = ("unit_price", "total_price")
TEXT_FIELDS = ("order_id", "product_name", "product_category", "order_timestamp")

# Names of the contract rules, in the order they are reported.
RULES = (
    "malformed",
    "customer_id",
    "order_id",
    "product_name",
    "product_category",
    "unit_price",
    "quantity",
    "total_price",
    "order_timestamp",
)

# Documented value ranges of the order contract.
CUSTOMER_MIN, CUSTOMER_MAX = 50000, 99999
PRICE_MIN, PRICE_MAX = "50.00", "999.99"
QUANTITY_MIN, QUANTITY_MAX = 1, 5

# Column widths of the keyed table (VARCHAR lengths).
WIDTHS = {"order_id": 50, "product_name": 255, "product_category": 100}

# Order id shape: ORDER- then at least six ASCII digits.
ORDER_ID_PATTERN = r"\AORDER-[0-9]{6,}\z"
# Order time shape: yyyy-MM-ddTHH:mm:ss with ASCII digits, no zone or fraction.
ORDER_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

DEFAULT_TOPIC = "orders"
