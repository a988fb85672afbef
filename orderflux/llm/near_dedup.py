"""SimHash near-deduplication with pivot distance tables.

Each text becomes a 64-bit fingerprint; fingerprints that differ in a few bits are linked, and
linked documents form groups. Equal fingerprints are folded into one node first. Nodes meet in
cells: the fingerprint is cut into bands, more than the bits that may differ, so that linked
nodes agree in at least two whole bands. Inside a cell the Hamming distances of all nodes to a
table of reference fingerprints (pivots) are computed once; two nodes whose distances to any
pivot differ by more than the allowed bits cannot be linked and are discarded, and only the
survivors are compared. A cell gives the edges of a spanning forest, never all its pairs, and
a crowded cell is split into blocks that meet two by two, so that no task holds more than two
blocks. Groups then grow together over tables in the shared checkpoint folder.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflux.llm.common import blank_separated_words, read_table, saved, without_ids

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
PIVOTS = 16
#: Nodes of one block of a crowded cell.
BLOCK_NODES = 2048
#: Shingles hashed between two additions to the bit counts, so that memory does not depend on the text's length.
CHUNK = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """A bit is 1 if it is set in over half of the XXH64 hashes of the text's shingles; without words it is 0.

    Words are separated by ASCII white space, with A-Z lower-cased. Repeated shingles count each time; a text of fewer
    words than a shingle is one shingle.
    """
    words = blank_separated_words(text)
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1].tolist()
    ends = (ends[size - 1 :] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), CHUNK):
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[i : i + CHUNK], ends[i : i + CHUNK])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> Column:
    """:func:`text_fingerprint` of a text column, as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t.as_py(), shingle_words, seed) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text.cast("binary"))


def pivot_table(count: int = PIVOTS) -> np.ndarray:
    """Reference fingerprints spread over the space: hashes of the numbers 0, 1, 2, ..."""
    return np.array([xxhash.xxh64_intdigest(str(i).encode()) for i in range(count)], np.uint64)


def _linked(prints: np.ndarray, pivots: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs that differ in at most ``max_bits``; most others fall to the pivots' distances."""
    table = np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)
    left, right = [], []
    for start in range(0, len(prints), 256):
        rows = table[start : start + 256]
        near = np.arange(start, start + len(rows))[:, None] < np.arange(len(prints))
        for p in range(len(pivots)):
            near &= np.abs(rows[:, p, None] - table[:, p]) <= max_bits
        a, b = np.nonzero(near)
        same = np.bitwise_count(prints[start + a] ^ prints[b]) <= max_bits
        left.append(start + a[same])
        right.append(b[same])
    return np.concatenate(left), np.concatenate(right)


def _forest(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` positions, the smallest one that the pairs connect it to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_edges(nodes: DataFrame, max_bits: int = MAX_BITS, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """Edges ``node, other`` (``other`` smaller) that connect just the nodes linked by chains of close fingerprints.

    ``nodes`` has distinct fingerprints ``print`` and ids ``node``.
    """
    bands = max_bits + 2  # so many that two of them always agree
    cuts = [64 * i // bands for i in range(bands + 1)]
    masks = [sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in pair) for pair in combinations(range(bands), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    spread = nodes.select(
        "node", "print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed])).alias("pair", "band")
    )
    crowds = spread.groupBy("pair", "band").agg(F.count("*").alias("n")).where("n > 1").select("pair", "band", F.ceil(F.col("n") / block_nodes).alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    cells = (
        spread.join(crowds, ["pair", "band"])
        .withColumn("own", own)
        .withColumn("met", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .groupBy("pair", "band", F.least("own", "met").alias("a"), F.greatest("own", "met").alias("b"))
        .agg(F.collect_list(F.struct("node", "print")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )
    pivots = pivot_table()

    def connect(batches):
        for batch in batches:
            members = batch.column(0)
            ends = members.offsets.to_numpy()
            node = members.values.field("node").to_numpy()
            prints = members.values.field("print").to_numpy().view(np.uint64)
            for a, b in zip(ends, ends[1:]):
                order = np.argsort(node[a:b])
                ids = node[a:b][order]
                root = _forest(len(ids), *_linked(prints[a:b][order], pivots, max_bits))
                joined = root < np.arange(len(ids))
                if joined.any():
                    yield pa.record_batch({"node": ids[joined], "other": ids[root[joined]]})

    return cells.mapInArrow(connect, "node bigint, other bigint").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge: the smallest node it is connected to.

    In turns, each node hands its larger neighbours, then its smaller ones, over to the smallest it knows, until
    nothing changes. The edges never grow in number, and their state is kept in the shared checkpoint folder.
    """
    edges = saved(edges.select("node", "other"), "components")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.join(smallest, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        handed = large.join(least, "node").where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = saved(handed.unionByName(least.select("node", F.col("least").alias("other"))).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("other").alias("component"))
        state = now


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest id it is linked to.

    Links are fingerprints that differ in at most ``max_bits``, also over a chain of documents. Texts without words,
    nulls included, have fingerprint zero and are linked like any other. Ids are whole numbers; rows that repeat an id
    get one result each. An empty table gives none.
    """
    prints = saved(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("print")), "near-dedup")
    nodes = saved(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "near-dedup")
    groups = nodes.join(components(near_edges(nodes, max_bits)), "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def remove_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id, all its columns unchanged."""
    groups = near_groups(docs, doc_id, text, shingle_words, max_bits)
    return without_ids(docs, doc_id, groups.where("doc_id > component_id").select("doc_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its group of documents within three bits."""
    return near_groups(read_table(spark, folder, "documents"))
