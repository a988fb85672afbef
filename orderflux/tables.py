"""Loading the five tables of the order domain from a folder of Parquet files.

``order_messages`` holds topic envelopes, ``order_store`` the keyed order table
as it stood before the topic was read, ``product_catalog`` the listed products,
``producer_log`` the producer's raw log lines and ``ingest_batches`` the batch
log of the streaming job. Each is read as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MESSAGES = "order_messages"
STORE = "order_store"
CATALOG = "product_catalog"
LOG = "producer_log"
BATCHES = "ingest_batches"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_or_empty(spark: SparkSession, schema: str | StructType, path: str) -> DataFrame:
    """The Parquet files under ``path``, or no rows while that folder does not exist; any other failure is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass
class OrderTables:
    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    @property
    def messages(self) -> DataFrame:
        return self.read(MESSAGES)

    @property
    def store(self) -> DataFrame:
        return self.read(STORE)

    @property
    def catalog(self) -> DataFrame:
        return self.read(CATALOG)

    @property
    def log(self) -> DataFrame:
        return self.read(LOG)

    @property
    def batches(self) -> DataFrame:
        return self.read(BATCHES)

    def messages_path(self) -> str:
        return table_path(self.folder, MESSAGES)


def table_job(fn, *names: str):
    """Wrap ``fn(*tables)`` as ``job(spark, folder)`` that loads the named tables first.

    ``names`` are :class:`OrderTables` attributes: ``messages``, ``store``,
    ``catalog``, ``log`` or ``batches``.
    """

    def run(spark: SparkSession, folder: str) -> DataFrame:
        t = OrderTables(spark, folder)
        return fn(*[getattr(t, n) for n in names])

    run.__name__ = fn.__name__ + "_job"
    run.__qualname__ = run.__name__
    run.__doc__ = f"Load the tables from ``folder`` and run :func:`{fn.__module__}.{fn.__name__}`."
    return run
