"""Drawing the documents that look most like a target collection, by importance resampling.

Every run of one or two words is hashed into a bucket. How much more often the target uses a
bucket than the documents do is the bucket's gain; a document's weight is the mean gain of its
runs. Weights with random noise added (Gumbel's, fixed by the document's id) are ranked, which
draws without replacement in proportion to the weights.

The hash is CRC-32. Without its constant, the checksum of a string is the XOR of what each byte
adds, and that depends only on the byte and its distance from the end. So one table look-up per
byte and one XOR over each run's bytes give all checksums of a block of texts at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflux.llm.common import WORD_BYTES, free_name, read_table, saved, size_blocks

#: Distances from the end that the table covers; longer runs are folded in blocks of this size.
DISTANCES = 64

#: Bytes of text, and bytes of word runs, that a task works on at once.
TEXT_BLOCK, RUN_BLOCK = 1 << 22, 1 << 20

LOWERED = np.frombuffer(WORD_BYTES, np.uint8)


def _contributions() -> np.ndarray:
    """What each byte adds to a CRC-32, by its distance from the end: ``[distance, byte]``."""
    zeros = bytes(DISTANCES)
    return np.array(
        [[zlib.crc32(bytes([b]) + zeros[:d]) ^ zlib.crc32(zeros[: d + 1]) for b in range(256)] for d in range(DISTANCES)], np.uint32
    )


CONTRIBUTIONS = _contributions()


def _moved(state: np.ndarray) -> np.ndarray:
    """A checksum without its constant after ``DISTANCES`` more zero bytes."""
    for _ in range(DISTANCES):
        state = state >> np.uint32(8) ^ CONTRIBUTIONS[0][state & np.uint32(255)]
    return state


#: The same by the four bytes of the checksum, whose shares are joined by XOR.
MOVED = [_moved(np.arange(256, dtype=np.uint32) << np.uint32(8 * i)) for i in range(4)]


def span_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:start + length]`` for each span; no span is empty, and they may overlap."""
    blocks = (lengths + DISTANCES - 1) // DISTANCES
    last = np.cumsum(blocks)
    first = last - blocks
    sizes = np.full(last[-1] if len(last) else 0, DISTANCES)
    sizes[first] = lengths - (blocks - 1) * DISTANCES  # the first block takes what is over
    ends = np.cumsum(sizes)
    # where each block starts in the data: blocks of a span follow each other
    shift = np.repeat(starts - (ends - sizes)[first], blocks)
    at = np.arange(ends[-1] if len(ends) else 0)
    distance = np.repeat(ends, sizes) - 1 - at
    added = CONTRIBUTIONS[distance, data[at + np.repeat(shift, sizes)]]
    values = np.bitwise_xor.reduceat(added, ends - sizes) if len(added) else added
    state = values[first]
    open_spans = np.flatnonzero(blocks > 1)
    step = 1
    while len(open_spans):
        s = state[open_spans]
        folded = MOVED[0][s & 255] ^ MOVED[1][s >> 8 & 255] ^ MOVED[2][s >> 16 & 255] ^ MOVED[3][s >> 24]
        state[open_spans] = folded ^ values[first[open_spans] + step]
        step += 1
        open_spans = open_spans[blocks[open_spans] > step]
    distinct, which = np.unique(lengths, return_inverse=True)
    return state ^ np.array([zlib.crc32(bytes(n)) for n in distinct.tolist()], np.uint32)[which]


def text_buckets(texts: pa.Array, runs: int, buckets: int) -> Iterator[tuple[slice, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For blocks of texts: which they are, their numbers of words, and pairs of (text in the block, bucket) of their word runs."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for block in size_blocks(np.diff(bounds), TEXT_BLOCK):
        cuts = bounds[block.start : block.stop + 1]
        data = LOWERED[content[cuts[0] : cuts[-1]]]
        cuts = cuts - cuts[0]
        inside = np.concatenate([[False], data != 32, [False]])
        # a word ends with its text, even if the next text goes on with a letter
        inner = cuts[(cuts > 0) & (cuts < len(data))]
        begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        begins[inner] |= inside[inner + 1]
        stops[inner] |= inside[inner]
        starts = np.flatnonzero(begins)
        lengths = np.flatnonzero(stops) - starts
        owner = np.searchsorted(cuts, starts, "right") - 1
        # the words again, with one space after each
        places = np.cumsum(lengths + 1) - lengths - 1
        joined = np.full(int((lengths + 1).sum()), 32, np.uint8)
        joined[np.arange(lengths.sum()) + np.repeat(np.arange(len(starts)), lengths)] = data[data != 32]
        found = []
        for more in range(runs):
            last = np.arange(more, len(starts))
            last = last[owner[last] == owner[last - more]]
            begin = places[last - more]
            size = places[last] + lengths[last] - begin
            for part in size_blocks(size, RUN_BLOCK):
                found.append((owner[last[part]], span_checksums(joined, begin[part], size[part]) % buckets))
        yield block, np.bincount(owner, minlength=block.stop - block.start), found


def bucket_counts(docs: DataFrame, text: str = "text", runs: int = 2, buckets: int = 10_000) -> np.ndarray:
    """How often the word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in text_buckets(batch.column(0), runs, buckets):
                for _, bucket in found:
                    total += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["bucket", "n"])

    counts = docs.select(F.col(text).cast("string")).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counts.collect():  # one row per bucket at most
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much likelier the target is to use each bucket, rounded down."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def noise(doc_id: str, seed: int) -> Column:
    """Thousand times Gumbel noise, rounded down, from the SHA-256 of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def rank_documents(
    docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 25,
    min_words: int = 20, runs: int = 2, buckets: int = 10_000, seed: int = 7,
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row of ``docs``; ``rank`` is null where it isn't drawn.

    Of the documents with ``min_words`` words or more, ``percent`` in a hundred are drawn, highest scores first and
    smaller ids first among equals. Texts count whole; a null or wordless one has no features and weighs nothing. Rows
    without an id have no score and aren't drawn. ``target`` needs only the column ``text``.

    Ranks need no global sort: scores are whole numbers within a narrow range, so counting documents by score tells
    how many come before each score, and only documents of one score are put in order together. The noise spreads even
    equal texts over many scores.
    """
    gains = bucket_gains(bucket_counts(docs, text, runs, buckets), bucket_counts(target, text, runs, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        columns = np.zeros((3, len(texts)), np.int64)
        for block, n_words, found in text_buckets(texts, runs, buckets):
            size = block.stop - block.start
            features, total = np.zeros(size, np.int64), np.zeros(size)
            for owner, bucket in found:
                features += np.bincount(owner, minlength=size)
                total += np.bincount(owner, shared.value[bucket], size)  # sums of whole numbers, exact in doubles
            columns[:, block] = n_words, features, total.astype(np.int64) // np.maximum(features, 1)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    weighed = docs.select(F.col(doc_id).alias("doc_id"), weigh(F.col(text).cast("string")).alias("w")).select("doc_id", "w.*")
    scored = saved(weighed.withColumn("score", F.col("weight") + noise("doc_id", seed)), "importance")
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    by_score = scored.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    before = by_score.select(  # one row per score
        F.col("score").alias("of_score"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("higher"),
        F.floor(F.sum("n").over(everything) * percent / 100).alias("drawn"),
    )
    place = F.row_number().over(Window.partitionBy("score", eligible).orderBy("doc_id")) + F.col("higher")
    ranked = scored.join(before, F.col("score") == F.col("of_score"), "left").withColumn("place", F.when(eligible, place))
    rank = F.when(F.col("place") <= F.col("drawn"), F.col("place")).cast("bigint").alias("rank")
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", rank)


def draw_documents(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that are drawn, all columns unchanged; ``options`` are those of :func:`rank_documents`."""
    name = free_name(docs, "drawn_id")
    drawn = rank_documents(docs, target, doc_id, **options).where("rank is not null").select(F.col("doc_id").alias(name))
    return docs.join(drawn, F.col(doc_id) == F.col(name), "left_semi")


def document_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much it looks like the benchmark, and its place among the quarter that is drawn."""
    ranked = rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
