"""Reading the keyed order table from Parquet or over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflux.schema import STORED


def parquet_store(spark: SparkSession, path: str) -> DataFrame:
    """The keyed table from Parquet; filters on its columns reach the scan."""
    return spark.read.schema(STORED).parquet(path)


def jdbc_store(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
    bounds: tuple[int, int] | None = None,
    partition_column: str = "customer_id",
) -> DataFrame:
    """The keyed table over JDBC, read in parallel ranges of ``partition_column`` when bounds are given.

    Filters are pushed into the database's WHERE clause; pass ``query`` in
    ``properties`` to push a sort and limit as well.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if "query" not in (properties or {}):
        reader = reader.option("dbtable", table)
    if num_partitions and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
