"""Conversion from wire types to the stored column types.

Prices travel as doubles and are stored as ``DECIMAL(10,2)``, rounded half-up
on their shortest decimal form (Spark's cast). Order times travel as text and
are stored as zone-less timestamps, only when the text has the exact shape.
ANSI mode makes plain casts raise, so every conversion is a ``try_cast`` and a
value that could not convert becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflux.schema import MONEY, ORDER_TIME_PATTERN, WIDTHS


def to_money(c: Column) -> Column:
    """Double to ``DECIMAL(10,2)`` half-up; null for NaN, infinities and 1e8 or more."""
    return c.try_cast(MONEY)


def parse_order_time(text: Column) -> Column:
    """Zone-less time from text that is exactly ``yyyy-MM-ddTHH:mm:ss`` and a real time."""
    return F.when(text.rlike(ORDER_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def stored_columns(decoded: Column) -> list[Column]:
    """The eight stored columns, in table order, from a decoded wire struct."""
    return [
        decoded["order_id"].alias("order_id"),
        decoded["customer_id"].alias("customer_id"),
        decoded["product_name"].alias("product_name"),
        decoded["product_category"].alias("product_category"),
        to_money(decoded["unit_price"]).alias("unit_price"),
        decoded["quantity"].alias("quantity"),
        to_money(decoded["total_price"]).alias("total_price"),
        parse_order_time(decoded["order_timestamp"]).alias("order_timestamp"),
    ]


def fits_storage(decoded: Column) -> Column:
    """False when a non-null wire value does not convert or a text is too wide."""
    price_ok = [
        decoded[n].isNull() | to_money(decoded[n]).isNotNull() for n in ("unit_price", "total_price")
    ]
    time_ok = decoded["order_timestamp"].isNull() | parse_order_time(decoded["order_timestamp"]).isNotNull()
    width_ok = [
        decoded[n].isNull() | (F.char_length(decoded[n]) <= w) for n, w in WIDTHS.items()
    ]
    out = time_ok
    for c in price_ok + width_ok:
        out = out & c
    return out
