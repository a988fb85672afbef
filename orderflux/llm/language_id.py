"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, from one byte to ``ORDER``, is counted on a bounded
sample of labelled texts and then frozen. The code length of a byte is that of its longest
known context; where a context has not seen the byte, an escape is paid and the next shorter
context is asked. The language whose model codes the whole text in the fewest bits is
predicted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflux.llm.common import WorkerModel, id_fold, read_table

#: Longest context in bytes. With the coded byte and its length mark a context fits one 64-bit number.
ORDER = 4
#: Expected number of labelled texts per language that the models are counted on.
SAMPLE_TEXTS = 500
#: Bytes of text worked on at a time, so that memory does not depend on how long texts are.
BLOCK = 1 << 20


def _grams(data: np.ndarray, order: int) -> np.ndarray:
    """For every position, the last ``order + 1`` bytes as a number, with the length in the top byte.

    The first ``order`` positions lack bytes before them; those count as zero.
    """
    code = data.astype(np.uint64)
    for k in range(1, order + 1):
        code[k:] |= data[:-k].astype(np.uint64) << np.uint64(8 * k)
    return code | np.uint64(order + 1 << 56)


def _prepared(texts: list[bytes]) -> np.ndarray:
    """Texts in one buffer, lower-cased in ASCII, each after ``ORDER`` line ends that serve as its first context."""
    return np.frombuffer(b"".join(b"\n" * ORDER + t.lower() for t in texts), np.uint8)


def _gram_counts(batches):
    """Per batch of (lang, text): how often each gram of each length occurs per language."""
    for batch in batches:
        langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lang in set(langs):
            data = _prepared([t for t, l in zip(texts, langs) if l == lang])
            for order in range(ORDER + 1):
                grams, counts = np.unique(_grams(data, order)[order:], return_counts=True)
                yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams.view(np.int64), "n": counts.astype(np.int64)})


class ContextTrees:
    """Frozen code lengths of all languages: a hash table from gram to bits, and one from context to the escape's bits."""

    def __init__(self, counts: tuple[list[str], np.ndarray, np.ndarray, np.ndarray]):
        self.langs, lang, gram, n = counts
        top, low = np.uint64(56), np.uint64((1 << 56) - 1)
        self.bits, self.escapes = [], []
        shorter: tuple[np.ndarray, np.ndarray] | None = None
        for order in range(ORDER + 1):
            at = gram >> top == order + 1
            grams, where = np.unique(gram[at], return_inverse=True)
            seen = np.zeros((len(grams), len(self.langs)))
            np.add.at(seen, (where, lang[at]), n[at])
            contexts, of = np.unique((grams & low) >> np.uint64(8), return_inverse=True)
            total = np.zeros((len(contexts), len(self.langs)))
            kinds = np.zeros_like(total)
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                direct = np.log2((total + kinds)[of] / seen)
            if shorter is None:
                below = np.full(seen.shape, 8.0)
            else:
                keep = np.uint64((1 << 8 * order) - 1)
                below = shorter[1][np.searchsorted(shorter[0], grams & keep)]
            bits = np.where(seen > 0, direct, escape[of] + below)
            shorter = (grams & low, bits)
            self.bits.append(HashTable(grams & low, bits))
            self.escapes.append(HashTable(contexts, escape))

    def code_lengths(self, data: np.ndarray) -> np.ndarray:
        """Bits of every byte of ``data`` after the first ``ORDER``, for every language."""
        out = np.zeros((len(data) - ORDER, len(self.langs)), np.float32)
        open_ = np.arange(len(out))
        whole = (_grams(data, ORDER) & np.uint64((1 << 56) - 1))[ORDER:]
        for order in range(ORDER, -1, -1):
            grams = whole[open_] & np.uint64((1 << 8 * (order + 1)) - 1)
            row = self.bits[order].find(grams)
            known = row >= 0
            out[open_[known]] += self.bits[order].values[row[known]]
            open_, grams = open_[~known], grams[~known]
            if not len(open_):
                return out
            row = self.escapes[order].find(grams >> np.uint64(8))
            known = row >= 0
            out[open_[known]] += self.escapes[order].values[row[known]]
        out[open_] += 8
        return out

    def text_bits(self, texts: list[bytes]) -> np.ndarray:
        """Total bits of each whole text, for every language."""
        out = np.zeros((len(texts), len(self.langs)))
        first = 0
        while first < len(texts):
            last, size = first + 1, len(texts[first])
            while last < len(texts) and size + len(texts[last]) <= BLOCK:
                size, last = size + len(texts[last]), last + 1
            data = _prepared(texts[first:last])
            if last == first + 1:
                for i in range(0, size, BLOCK):
                    out[first] += self.code_lengths(data[i : i + BLOCK + ORDER]).sum(0, dtype=np.float64)
            else:
                bits = np.vstack([np.zeros((ORDER, len(self.langs)), np.float32), self.code_lengths(data)])
                ends = np.cumsum([len(t) + ORDER for t in texts[first:last]])
                starts = ends - [len(t) + ORDER for t in texts[first:last]]
                for k in range(ORDER):
                    bits[starts + k] = 0
                out[first:last] = np.add.reduceat(bits, starts, axis=0, dtype=np.float64)
            first = last
        return out


class HashTable:
    """Distinct 56-bit keys with a row of values each, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.values = values.astype(np.float32)
        self.shift = np.uint64(64 - max(4, int(2 * len(keys)).bit_length() + 1))
        self.keys = np.full(1 << 64 - int(self.shift), np.iinfo(np.uint64).max, np.uint64)
        self.rows = np.full(len(self.keys), -1, np.int32)
        left, step = np.arange(len(keys)), 0
        while len(left):
            slot = self._slot(keys[left], step)
            free = self.rows[slot] < 0
            self.rows[slot[free]] = left[free]
            placed = self.rows[slot] == left
            self.keys[slot[placed]] = keys[left[placed]]
            left, step = left[~placed], step + 1
        self.steps = step

    def _slot(self, keys: np.ndarray, step: int) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift) + np.uint64(step)) & np.uint64(len(self.keys) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        slot = self._slot(keys, 0)
        out = np.where(self.keys[slot] == keys, self.rows[slot], -1)
        left = np.flatnonzero((out < 0) & (self.rows[slot] >= 0))
        for step in range(1, self.steps):
            if not len(left):
                break
            slot = self._slot(keys[left], step)
            hit = self.keys[slot] == keys[left]
            out[left[hit]] = self.rows[slot[hit]]
            left = left[~hit & (self.rows[slot] >= 0)]
        return out


def fit(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> tuple:
    """Count context trees on about ``sample_texts`` whole texts of each language, drawn by a hash of the row's id.

    Rows without a language or text teach nothing. The counts come to the driver; their number is bounded by the sample.
    Rows are drawn where they are read: only the number of texts per language is shuffled, never a text.
    """
    drawn = F.pmod(F.xxhash64(F.col(doc_id)), F.lit(1_000_000))
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), drawn.alias("draw")).where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("of")).collect()
    if not sizes:
        return [], np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    of = F.create_map(*[F.lit(value) for row in sizes for value in row])[F.col("lang")]
    sample = rows.where(F.col("draw") * of < 1_000_000 * sample_texts).select("lang", F.col("text").cast("binary"))
    counts = sample.mapInArrow(_gram_counts, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(counts["lang"].to_pylist()))
    place = {name: i for i, name in enumerate(langs)}
    return langs, np.array([place[x] for x in counts["lang"].to_pylist()], np.int64), counts["gram"].to_numpy().view(np.uint64), counts["n"].to_numpy()


def predict(docs: DataFrame, model: tuple, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: ``lang`` and ``score``.

    ``score`` (0 to 1) is the probability of the language given the text when all languages are equally likely
    beforehand. A text that is null or has no letter gets ``und`` and 0, and so does every text when nothing was learned.
    """
    trees = WorkerModel(docs.sparkSession.sparkContext.broadcast(model), ContextTrees)

    @F.arrow_udf("struct<lang:string,score:double>")
    def cheapest(texts: pa.Array) -> pa.Array:
        bits = trees().text_bits([t or b"" for t in texts.to_pylist()])
        best = bits.argmin(1)
        with np.errstate(under="ignore"):
            score = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
        return pa.StructArray.from_arrays([pa.array([trees().langs[b] for b in best], pa.string()), pa.array(score)], ["lang", "score"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not model[0]:
        return docs.withColumn(into, unknown)
    found = docs.withColumn(into, cheapest(F.col(text).cast("binary")))
    return found.withColumn(into, F.when(has_letters(text), F.col(into)).otherwise(unknown))


def has_letters(text: str = "text") -> Column:
    """Whether a text is in any language at all."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; documents in fold 2 of 4 are held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = id_fold("doc_id", 4) == 2
    found = predict(docs.select("doc_id", "text"), fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
