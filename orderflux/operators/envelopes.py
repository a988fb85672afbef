"""Topic envelopes: one row per record, however often the landed data holds it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record key ``(topic, partition, offset)``.

    Copies of a record are equal in every column, so after narrowing to the
    columns a query needs, a plain ``distinct`` keeps one row per key. It plans
    as a hash aggregate with no buffers that drops copies before the shuffle,
    and the shuffle moves only the narrowed columns, not whole payloads.
    """
    return df.distinct()


def arrival(prefix: str = "") -> list:
    """Columns of the arrival order ``(timestamp, partition, offset)``."""
    return [F.col(prefix + c) for c in ("timestamp", "partition", "offset")]
