"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change carries what a document counted before and what it counts now: an insert has no
before, a delete no after, a revision both. Each batch of changes is summed up per group and
added to the rollup as a small table of differences; the totals are the sum of all of them, so
no earlier document is read again. A batch that is committed twice counts once.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
SCHEMA = "batch string, attempt string, source string, lang string, tokenizer string, documents bigint, tokens bigint"
#: One side of a change: the group a document belongs to and its number of tokens.
SIDE = "struct<source:string,lang:string,tokenizer:string,tokens:bigint>"


def side(source: str, lang: str, tokenizer: str, tokens: str):
    """One side of a change from the columns of a table."""
    return F.struct(F.col(source).cast("string").alias("source"), F.col(lang).cast("string").alias("lang"), F.col(tokenizer).cast("string").alias("tokenizer"), F.col(tokens).cast("bigint").alias("tokens"))


def differences(changes: DataFrame) -> DataFrame:
    """Per group, the change in documents and tokens; groups that stay the same are left out.

    ``changes`` has the structs ``before`` and ``after``, either of them null. A null source or language is a group of
    its own, and a null number of tokens counts as zero. Repeated rows are changes of their own.
    """
    signed = [changes.where(F.col(c).isNotNull()).select(f"{c}.*", F.lit(sign).alias("sign")) for c, sign in (("before", -1), ("after", 1))]
    moved = reduce(DataFrame.unionByName, signed)
    tokens = F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0)))
    return moved.groupBy(*GROUP).agg(F.sum("sign").alias("documents"), tokens.alias("tokens")).where("documents != 0 or tokens != 0")


class TokenRollup:
    """The rollup under ``folder``, which all executors share. Files are only ever added."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _committed(self) -> DataFrame | None:
        """Differences of each batch's first complete attempt; None before the first commit."""
        try:
            commits = self.spark.read.schema("batch string, attempt string, at timestamp").parquet(f"{self.folder}/commits")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        first = commits.groupBy("batch").agg(F.min_by("attempt", F.struct("at", "attempt")).alias("attempt"))
        return self.spark.read.schema(SCHEMA).parquet(f"{self.folder}/differences").join(first, ["batch", "attempt"])

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False, and no effect, if a batch of that name has been committed before.

        The differences are written first and named in the commit log afterwards. A job that dies in between leaves
        files that nobody counts; one that runs twice at the same time leaves two attempts, of which the first counts.
        """
        done = self._committed()
        if done is not None and not self.spark.read.parquet(f"{self.folder}/commits").where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        names = [F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")]
        differences(changes).select(*names, "*").write.mode("append").parquet(f"{self.folder}/differences")
        self.spark.range(1).select(*names, F.current_timestamp().alias("at")).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` for every group that has documents or tokens."""
        done = self._committed()
        if done is None:
            done = self.spark.createDataFrame([], SCHEMA)
        sums = done.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 or tokens != 0")
