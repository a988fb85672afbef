"""Order ids: ``ORDER-`` plus a sequence number of at least six digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflux.schema import ORDER_ID_PATTERN


def format_order_id(number: Column) -> Column:
    """``ORDER-`` and the number zero-padded to six digits, never truncated."""
    return F.format_string("ORDER-%06d", number.cast("bigint"))


def sequence_order_id(seq: Column, start: int = 1) -> Column:
    """Order id of a zero-based sequence column counted from ``start``."""
    return format_order_id(seq + F.lit(start))


def is_order_id(c: Column) -> Column:
    """True for an id of the documented shape (null stays null)."""
    return c.rlike(ORDER_ID_PATTERN)
