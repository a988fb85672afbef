"""Exact deduplication: one document stays of each group of byte-identical texts.

Documents are grouped by a 128-bit hash of their content together with the content itself,
so two texts that share a hash are compared byte by byte and never fall into one group.
Equal texts are combined before they are shuffled: a text that fills a third of the table
sends one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflux.llm.common import read_table


def content_hash(text: Column) -> Column:
    """The 128-bit MD5 of a text, as bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    keep: Callable[[Column], Column] = F.min,
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are the same bytes; a null text counts as empty. Of each group the row with the smallest
    id stays (``keep=F.max``: the largest). Rows that share an id and a text are all marked as kept when that id stays;
    rows with a null id are grouped like others but stay only where the whole group has no id. An empty table gives none.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    groups = (
        rows.groupBy(hashed(F.col("content")).alias("hash"), "content")
        .agg(keep("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size")
    )
    marked = rows.select("doc_id", hashed(F.col("content")).alias("hash"), F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256"))
    return marked.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def remove_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the smallest id, all its columns unchanged.

    The other columns travel with the grouped texts, so documents are shuffled once and never joined. A row without an
    id stays only where its group has none; of repeated rows one stays.
    """
    others = [F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text]
    row = F.struct(F.col(text).isNull().alias("no_text"), *others)
    kept = (
        docs.select(F.coalesce(F.col(text), F.lit("")).alias("content"), F.struct(F.col(doc_id).isNull(), F.col(doc_id)).alias("rank"), row.alias("row"))
        .groupBy(content_hash(F.col("content")).alias("hash"), "content")
        .agg(F.min_by("row", "rank").alias("row"))
    )
    whole = F.when(~F.col("row.no_text"), F.col("content"))
    return kept.select(*[(whole if c == text else F.col(f"row.c{i}")).alias(c) for i, c in enumerate(docs.columns)])


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` with its group of equal texts; of each group the largest id stays."""
    return duplicate_groups(read_table(spark, folder, "documents"), keep=F.max)
