"""Keyed dedup: one stored row per order id, first by arrival.

All of these are grouped aggregates whose buffers are small and mergeable
(``min`` of a struct, counts, booleans), so Spark aggregates partially before
the shuffle and a hot key costs one partial row per map task instead of
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflux.schema import PAYLOAD_FIELDS, STORED_FIELDS


def payload(prefix: str = "") -> Column:
    """The seven non-key stored fields as one comparable struct."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in PAYLOAD_FIELDS])


def first_by_arrival(rows: DataFrame, key: str = "order_id", carry: list[str] | None = None) -> DataFrame:
    """For each ``key``, the row that arrived first by ``(timestamp, partition, offset)``.

    ``rows`` needs ``timestamp``, ``partition``, ``offset`` and the ``carry``
    columns (default: the seven payload fields). Output: ``key``, the carried
    columns, then ``timestamp``, ``partition`` and ``offset`` of that row.
    """
    carry = PAYLOAD_FIELDS if carry is None else carry
    packed = F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"), *[F.col(c) for c in carry])
    first = rows.groupBy(key).agg(F.min(packed).alias("_first"))
    return first.select(
        key,
        *[F.col("_first")[c].alias(c) for c in carry],
        F.col("_first")["timestamp"].alias("timestamp"),
        F.col("_first")["partition"].alias("partition"),
        F.col("_first")["offset"].alias("offset"),
    )


def stored_rows(first: DataFrame) -> DataFrame:
    """Rows of :func:`first_by_arrival` in stored column order."""
    return first.select(*STORED_FIELDS)


def payload_groups(records: DataFrame) -> DataFrame:
    """Per ``(order_id, payload)``: distinct records carrying it and its first arrival.

    ``records`` must already hold one row per record key.
    """
    return records.groupBy("order_id", payload().alias("payload")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("timestamp", "partition", "offset")).alias("first_arrival"),
        F.max("timestamp").alias("last_time"),
    )


def differing_fields(left: str, right: str) -> Column:
    """Sorted names of payload fields where two row prefixes differ (null equals null)."""
    return F.array_compact(
        F.array(*[F.when(~F.col(left + c).eqNullSafe(F.col(right + c)), F.lit(c)) for c in sorted(PAYLOAD_FIELDS)])
    )
