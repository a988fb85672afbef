"""Exact quantiles per group of values that repeat a lot, such as money in whole cents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: list[str], value: Column, probs: dict[str, float]) -> DataFrame:
    """Per group of ``keys``: ``n`` and one double column per entry of ``probs``.

    Equal to sorting each group and reading position ``p (n - 1)`` with linear
    interpolation. Rows are first counted per distinct value, partially on
    every task; only those counts are put in order, so one scan is enough and
    a group costs as much as it has distinct values.
    """
    counts = df.select(*keys, value.cast("double").alias("_v")).where("_v is not null").groupBy(*keys, "_v").agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    placed = counts.withColumn("_upto", F.sum("_n").over(group.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.withColumn("_total", F.sum("_n").over(group))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_n")), F.col("_v")))

    quantiles = []
    for name, p in probs.items():
        position = F.lit(p) * (F.col("_total") - 1)
        low, high = at(F.floor(position)), at(F.ceil(position))
        quantiles.append((low + F.max(position - F.floor(position)) * (high - low)).alias(name))
    return placed.groupBy(*keys).agg(F.max("_total").alias("n"), *quantiles)
