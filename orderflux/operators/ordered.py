"""Scans in key order that stay parallel when one key holds most rows.

A window partitioned only by a hot key (one customer, one topic partition, one
log file) puts all of that key's rows in one task. These helpers split each
key's order into buckets: the window runs per ``(key, bucket)``, and a small
per-bucket summary, scanned per key, carries values across bucket borders.
Results are exact; bucket size only moves work between the two levels.

Each summary is aggregated from the window's own output, which is already
clustered by ``(key, bucket)``: the input is read and shuffled once, and the
summary needs no shuffle of its own before its small per-key scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_value(df: DataFrame, keys: list[str], order: str, bucket: Column, out: str = "next") -> DataFrame:
    """Add ``out``: the next larger value of numeric column ``order`` within ``keys``.

    Equal values see each other (difference zero), so copies need no dedup
    first. ``bucket`` must be a non-decreasing function of ``order``.
    """
    staged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    staged = staged.withColumn("_in_bucket", F.lead(order).over(w)).withColumn("_first", F.first(order).over(w))
    summary = staged.groupBy(*keys, "_bucket").agg(F.min("_first").alias("_bucket_min"))
    ws = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(*keys, "_bucket", F.lead("_bucket_min").over(ws).alias("_next_bucket_min"))
    joined = staged.join(summary, [*keys, "_bucket"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_in_bucket"), F.col("_next_bucket_min"))).drop(
        "_bucket", "_in_bucket", "_next_bucket_min", "_first"
    )


def previous_row(
    df: DataFrame, keys: list[str], order: list[str], bucket: Column, carry: list[str], prefix: str = "previous_"
) -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: its value on the previous row in ``order``.

    Rows are ordered by the ``order`` columns within ``keys``; ``bucket`` must
    be non-decreasing in that order. The first row of a key gets nulls.
    """
    staged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    staged = staged.withColumn("_rn", F.row_number().over(w)).withColumn("_prev", F.lag(packed).over(w))
    summary = staged.groupBy(*keys, "_bucket").agg(F.max(F.struct(F.col("_rn"), packed.alias("_p"))).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(*keys, "_bucket", F.lag(F.col("_last")["_p"]).over(ws).alias("_prev_bucket"))
    joined = staged.join(summary, [*keys, "_bucket"], "left")
    prev = F.when(F.col("_rn") == 1, F.col("_prev_bucket")).otherwise(F.col("_prev"))
    out = joined.withColumn("_prev_all", prev)
    for c in carry:
        out = out.withColumn(prefix + c, F.col("_prev_all")[c])
    return out.drop("_bucket", "_rn", "_prev", "_prev_bucket", "_prev_all")


def running_totals(
    df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: str, total: str, count: str
) -> DataFrame:
    """Add running ``total`` of ``value`` and running row ``count`` in ``order`` within ``keys``."""
    staged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("_sum", F.sum(value).over(w)).withColumn("_cnt", F.count(F.lit(1)).over(w))
    last = F.max(F.struct("_cnt", "_sum")).alias("_last")
    summary = staged.groupBy(*keys, "_bucket").agg(last).select(
        *keys, "_bucket", F.col("_last")["_sum"].alias("_bsum"), F.col("_last")["_cnt"].alias("_bcnt")
    )
    ws = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_bsum").over(ws), F.lit(0)).alias("_before_sum"),
        F.coalesce(F.sum("_bcnt").over(ws), F.lit(0)).alias("_before_cnt"),
    )
    joined = staged.join(summary, [*keys, "_bucket"], "left")
    return joined.withColumn(total, F.col("_sum") + F.col("_before_sum")).withColumn(
        count, (F.col("_cnt") + F.col("_before_cnt")).cast("int")
    ).drop("_bucket", "_sum", "_cnt", "_before_sum", "_before_cnt")


def running_max(df: DataFrame, keys: list[str], order: str, bucket: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` on this or any earlier row in ``order``.

    ``value`` must be non-decreasing in ``order`` where it is set (such as the
    line number of the latest record start), so the last value is the largest.
    """
    staged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("_in", F.max(value).over(w))
    summary = staged.groupBy(*keys, "_bucket").agg(F.max("_in").alias("_bmax"))
    ws = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_bucket", F.max("_bmax").over(ws).alias("_before"))
    joined = staged.join(summary, [*keys, "_bucket"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_in"), F.col("_before"))).drop("_bucket", "_in", "_before")
