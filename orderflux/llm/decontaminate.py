"""Benchmark decontamination: find and remove passages of test items in training documents.

Every run of 13 words of a benchmark item is a window (an item with fewer words is one
window as a whole). The windows of all items form a hash set that is broadcast; each
document's words are scanned against it, and every hit is verified word by word. Documents
are never shuffled. The set's size is bounded: a benchmark larger than ``block_bytes`` is
worked through in blocks, one scan of the documents each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflux.llm.common import WORD_BYTES, WorkerModel, alphanumeric_words, free_name, read_table, saved

WINDOW_WORDS = 13
#: Benchmark text held by one broadcast; its hash set takes about fifty times as much in a worker.
BLOCK_BYTES = 2_000_000

FOUND = "struct<n_words:bigint,spans:array<struct<start:int,stop:int>>,items:array<string>>"
_SPAN = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])


class WindowSet:
    """The windows of a block of benchmark items, by length, each with the items it occurs in."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], width: int):
        self.words: dict[bytes, int] = {}
        self.windows: dict[int, dict[tuple[bytes, ...], set[str | None]]] = {}
        for item, text in items:
            words = alphanumeric_words(text)
            self.words.update(zip(words, repeat(1)))
            size = min(width, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                self.windows.setdefault(size, defaultdict(set))[tuple(words[i : i + size])].add(item)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Word spans [start, stop) of window occurrences, unmerged, and the items they belong to."""
        spans: list[tuple[int, int]] = []
        items: set[str | None] = set()
        if not self.windows or len(words) < min(self.windows):
            return spans, items
        # a window can only start where all its words occur somewhere in the benchmark
        foreign = np.zeros(len(words) + 1, dtype=np.int64)
        np.cumsum(np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words)) == 0, out=foreign[1:])
        for size, windows in self.windows.items():
            for i in np.flatnonzero(foreign[size:] == foreign[:-size]).tolist():
                if found := windows.get(tuple(words[i : i + size])):
                    spans.append((i, i + size))
                    items |= found
        return spans, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _scanner(windows: WorkerModel):
    """A column function (text bytes, spans and items found before) -> what has been found so far."""

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for text, old in zip(texts, before.to_pylist()):
            words = alphanumeric_words(text.as_py())
            spans, items = windows().scan(words)
            if old:
                spans += [(s["start"], s["stop"]) for s in old["spans"]]
                items |= set(old["items"])
            merged = [{"start": a, "stop": b} for a, b in _merged(spans)]
            out.append({"n_words": len(words), "spans": merged, "items": sorted(i for i in items if i is not None)})
        return pa.array(out, _FOUND)

    return scan


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    into: str = "passages",
    width: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a struct column ``into``: its words, the spans of them that benchmark windows cover, and the items.

    ``spans`` are disjoint, ordered word positions ``[start, stop)``; ``items`` the distinct ids, as text in binary
    order, of items with a window in the document. A null or wordless text has no words and no spans. Benchmark items
    without words match nothing; an item with a null id still marks words but is not listed. Repeated rows are judged
    one by one, an empty table stays empty, and a column already called ``into`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("binary").alias("body"))
    size = items.agg(F.sum(F.octet_length("body") + 16)).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    out = docs.withColumn(into, F.lit(None).cast(FOUND))
    for i in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == i)
        held = spark.sparkContext.broadcast([(r["item"], bytes(r["body"] or b"")) for r in part.collect()])
        scan = _scanner(WorkerModel(held, partial(WindowSet, width=width)))
        out = out.withColumn(into, scan(F.col(text).cast("binary"), F.col(into)))
        if i + 1 < blocks:
            out = saved(out, "decontaminate")  # so that a worker holds one block at a time
    return out


def covered_words(passages: str) -> Column:
    """How many words the spans of a :func:`find_passages` column cover."""
    return F.aggregate(f"{passages}.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])


def is_contaminated(passages: str, one_word_in: int = 20) -> Column:
    """Whether benchmark windows cover some words, and at least one in ``one_word_in`` of the document's."""
    hit = covered_words(passages)
    return (hit > 0) & (hit * one_word_in >= F.col(f"{passages}.n_words"))


def _cut(texts: pa.Array, found: pa.Array) -> pa.Array:
    out = []
    for text, spans in zip(texts, found.to_pylist()):
        body = text.as_py()
        if spans:
            at = [m.span() for m in re.finditer(rb"[^ \t-\r]+", body.translate(WORD_BYTES))]
            for s in reversed(spans):
                body = body[: at[s["start"]][0]] + body[at[s["stop"] - 1][1] :]
        out.append(None if body is None else body.decode("utf-8", "replace"))
    return pa.array(out, pa.string())


def without_passages(text: str, passages: str) -> Column:
    """The text with every covered span cut out, from its first word to its last; all else stays as it is."""
    return F.arrow_udf(_cut, "string")(F.col(text).cast("binary"), F.col(f"{passages}.spans"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", one_word_in: int = 20) -> DataFrame:
    """``docs`` without the contaminated ones; the others keep all their columns and their whole text."""
    into = free_name(docs, "passages")
    return find_passages(docs, benchmark, text, into=into).where(~is_contaminated(into, one_word_in)).drop(into)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: words, words covered by ``benchmark`` windows, items found, and the verdict."""
    found = find_passages(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col("passages.n_words").alias("n_words"),
        covered_words("passages").alias("n_hit"),
        F.size("passages.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated("passages").alias("contaminated"),
    )
