"""What the corpus operators share: tables, saved intermediate results, folds, and word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflux.session import job_workspace
from orderflux.tables import table_path

#: Lower-cases A-Z, keeps 0-9, a-z and every byte of a non-ASCII character, and turns all other ASCII into spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later stages then start from files that every executor can read, so a lost executor
    costs no more than its own tasks and nothing is computed twice.
    """
    path = job_workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def without_ids(docs: DataFrame, doc_id: str, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in the only column of ``gone``; rows without an id stay."""
    name = free_name(docs, "gone")
    return docs.join(gone.toDF(name), F.col(doc_id) == F.col(name), "left_anti")


def id_fold(id_column: str, folds: int) -> Column:
    """The fold (0 to ``folds - 1``) of a row, from the CRC-32 of its id written as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def alphanumeric_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters of a UTF-8 text; a null has none."""
    return text.translate(WORD_BYTES).split() if text else []


def blank_separated_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased; a null has none."""
    return text.lower().split() if text else []


def size_blocks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slices of neighbours whose sizes add up to about ``limit`` at most, or of a single larger one."""
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right")))
        yield slice(at, upto)
        at = upto


class WorkerModel:
    """A model that each task builds from broadcast data when it first needs it."""

    def __init__(self, data: Broadcast, build: Callable[[Any], Any]):
        self.data, self.build, self.model = data, build, None

    def __call__(self) -> Any:
        if self.model is None:
            self.model = self.build(self.data.value)
        return self.model
