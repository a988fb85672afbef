"""Toxicity scores from a subsequence string kernel.

Two windows of up to three words are similar when they share subsequences of three characters, each
counted less the more it is stretched; an insult with gaps, punctuation or inserted characters
therefore still resembles itself. A support vector machine in the space that Nyström landmarks span
tells insulting windows from others. Which windows insult is learned from labelled texts: those found
in many different surroundings of toxic texts and hardly anywhere else; what looks most like them in
harmless texts serves as counterexample. The kernel is a sum over subsequences, so the trained machine
folds into one table of subsequence weights, and a window is scored by adding up its entries. A text is
as toxic as its worst window.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflux.llm.common import WORD_BYTES, WorkerModel, alphanumeric_words, id_fold, read_table, saved

#: Labelled texts learned from: about so many of each kind.
SAMPLE_TEXTS = {1: 1500, 0: 4500}
#: Words of each kind the machine is trained on at most, and landmarks among them.
SAMPLE_WORDS, LANDMARKS = 3000, 256
#: Words in a window at most.
WINDOW = 3
#: First characters by which words count as forms of one.
STEM = 5
#: Times that harmless words which the machine takes for insults are added to its examples.
ROUNDS = 2
#: Copies of each insult with a character put in, and with a gap, so that the machine learns to see through both.
DISGUISES, GAPS = 4, 4
#: What one more character of stretch leaves of a subsequence's weight, and the longest stretch that counts.
DECAY, SPAN = 0.7, 6
#: Characters fall into 64 kinds: word edges, letters, digits, and the bytes of others by remainder.
KINDS = np.array([b - 96 if 97 <= b <= 122 else 27 if 48 <= b <= 57 else 28 + b % 36 if b >= 128 else 0 for b in range(256)], np.int64)
#: A word spelled with single characters: three or more in a row.
SPELLED = re.compile(rb"(?: +[^ ](?= )){3,}")
REPEATED = re.compile(rb"(.)\1{2,}", re.DOTALL)
#: Words of a text that are scored in one piece, and bytes of all texts scored at once, about.
PIECE, BLOCK = 50_000, 1 << 19


def text_words(text: bytes | None) -> set[bytes]:
    """The words of a text in running order, in pieces that share a window's reach, and those it spells with single characters."""
    words = alphanumeric_words(text)
    if not words:
        return set()
    found = {b" ".join(words[i : i + PIECE + WINDOW - 1]) for i in range(0, len(words), PIECE)}
    found.update(m[0].replace(b" ", b"") for m in SPELLED.finditer(b" " + b" ".join(words) + b" "))
    return found


def total_weight(sizes: np.ndarray) -> np.ndarray:
    """The squared weights of all subsequences in so many characters, edges included; at least 1."""
    return np.maximum(sum(np.maximum(sizes - span + 1, 0) * (span - 2) * DECAY ** (2 * (span - 3)) for span in range(3, SPAN + 1)), 1)


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All three-character subsequences that span at most ``SPAN``: the word each is from, its number, and its weight.

    Word edges count as characters, and three or more equal characters in a row as one. Weights are scaled by what a word of that length has in total, so that long words
    are not similar to everything.
    """
    words = [REPEATED.sub(rb"\1", w) for w in words]
    data = np.frombuffer(b" " + b"  ".join(words) + b" ", np.uint8)
    sizes = np.array([len(w) + 2 for w in words])
    owner, kind = np.repeat(np.arange(len(words)), sizes), KINDS[data]
    owners, numbers, weights = [], [], []
    for span in range(3, SPAN + 1):
        same = owner[: 1 - span] == owner[span - 1 :]
        at = np.flatnonzero(same)
        for middle in range(1, span - 1):
            owners.append(owner[at])
            numbers.append(kind[at] << 12 | kind[at + middle] << 6 | kind[at + span - 1])
            weights.append(np.full(len(at), DECAY ** (span - 3)))
    owners = np.concatenate(owners)
    return owners, np.concatenate(numbers), np.concatenate(weights) / np.sqrt(total_weight(sizes))[owners]


def kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Similarity of each word to each landmark."""
    owner, number, weight = subsequences(landmarks)
    known, row = np.unique(number, return_inverse=True)
    table = np.zeros((len(known) + 1, len(landmarks)))
    np.add.at(table, (row, owner), weight)
    out = np.zeros((len(words), len(landmarks)))
    for start in range(0, len(words), 1000):
        owner, number, weight = subsequences(words[start : start + 1000])
        at = np.searchsorted(known, number)
        hit = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == number)
        np.add.at(out, start + owner[hit], table[at[hit]] * weight[hit, None])
    return out


def support_vector_weights(features: np.ndarray, target: np.ndarray, cost: np.ndarray, steps: int = 30) -> np.ndarray:
    """A linear machine with squared hinge loss: solve for the rows inside the margin until these stay the same."""
    weights, inside = np.zeros(features.shape[1]), np.ones(len(features), bool)
    for _ in range(steps):
        x, c = features[inside], cost[inside]
        weights = np.linalg.solve(x.T @ (x * c[:, None]) + np.eye(x.shape[1]), x.T @ (c * target[inside]))
        now = target * (features @ weights) < 1
        if (now == inside).all():
            break
        inside = now
    return weights


@dataclass
class ToxicityModel:
    """Subsequence weights, the machine's bias, and slope and offset that turn a margin into a probability."""

    table: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def word_margins(self, words: list[bytes]) -> np.ndarray:
        out = np.full(len(words), self.bias)
        for start in range(0, len(words), 20_000):
            part = words[start : start + 20_000]
            owner, number, weight = subsequences(part)
            out[start : start + len(part)] += np.bincount(owner, self.table[number] * weight, len(part)) if part else 0
        return out

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


class TextScorer:
    """The worst window of whole texts."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def worst(self, texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
        """The largest window margin of each text, and that window; those of an empty word where a text has none."""
        margins, windows = np.full(len(texts), self.model.bias), [b""] * len(texts)
        pieces, owners, size = [], [], 0
        for i, text in enumerate(texts):
            found = text_words(text.as_py())
            pieces += found
            owners += [i] * len(found)
            size += sum(map(len, found))
            if pieces and (size > BLOCK or i == len(texts) - 1):
                self._score(pieces, np.array(owners), margins, windows)
                pieces, owners, size = [], [], 0
        if pieces:
            self._score(pieces, np.array(owners), margins, windows)
        return margins, windows

    def _score(self, pieces: list[bytes], owners: np.ndarray, margins: np.ndarray, windows: list[bytes]) -> None:
        """Add up each subsequence at the first word it touches, by how many more it reaches, and windows from these sums."""
        pieces = [REPEATED.sub(rb"\1", p) for p in pieces]
        body = b" " + b"  ".join(pieces) + b" "
        data = np.frombuffer(body, np.uint8)
        kind, blank = KINDS[data], data == 32
        piece = np.repeat(np.arange(len(pieces)), [len(p) + 2 for p in pieces])
        begins, ends = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1, np.flatnonzero(~blank[:-1] & blank[1:]) + 1
        last = np.cumsum(np.concatenate([[False], blank[:-1] & ~blank[1:]])) - 1
        first = last + blank  # an edge belongs to the words on both sides
        sums = np.zeros(len(begins) * WINDOW)
        for span in range(3, SPAN + 1):
            outer = kind[: 1 - span] << 12 | kind[span - 1 :]
            value = sum(self.model.table[outer | kind[m : len(kind) - span + 1 + m] << 6] for m in range(1, span - 1)) * DECAY ** (span - 3)
            reach = last[span - 1 :] - first[: 1 - span]
            kept = (piece[: 1 - span] == piece[span - 1 :]) & (reach < WINDOW)
            sums += np.bincount((first[: 1 - span] * WINDOW + reach)[kept], value[kept], len(sums))
        sums = sums.reshape(-1, WINDOW)
        of, best, length = piece[begins], np.full(len(begins), -np.inf), np.ones(len(begins), np.int64)
        for n in range(1, min(WINDOW, len(begins)) + 1):
            count = len(begins) - n + 1
            total = sum(sums[k : k + count, reach] for reach in range(n) for k in range(n - reach))
            margin = total / np.sqrt(total_weight(ends[n - 1 :] - begins[:count] + 2)) + self.model.bias
            better = np.flatnonzero((of[:count] == of[n - 1 :]) & (margin > best[:count]))
            best[better], length[better] = margin[better], n
        text = owners[of]
        order = np.lexsort([best, text])
        for at in order[np.flatnonzero(np.diff(text[order], append=-1))].tolist():
            margins[text[at]], windows[text[at]] = best[at], body[begins[at] : ends[at + length[at] - 1]]


def _word_surroundings(batches):
    """For each window of a labelled text, a hash of the words before and after it."""
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = [b"", *alphanumeric_words(text.as_py()), b""]
            found = {(b" ".join(words[i : i + n]), crc32(words[i - 1] + b" " + words[i + n])) for n in range(1, WINDOW + 1) for i in range(1, len(words) - n)}
            yield pa.record_batch({"word": pa.array([w for w, _ in found], pa.binary()), "around": pa.array([a for _, a in found], pa.int64()), "toxic": pa.array([label] * len(found), pa.int32())})


def _listed(words: DataFrame) -> list[bytes]:
    return [bytes(r["word"]) for r in words.limit(SAMPLE_WORDS).collect()]


def sorted_words(sample: DataFrame) -> tuple[list[bytes], DataFrame]:
    """Windows that mark toxic texts, and a table of other windows ``word, n``, from ``toxic, text``.

    Of single words and of longer windows without any of these, at most ``SAMPLE_WORDS`` each are given. A window counts once for each different pair of neighbours, so copies of a text add nothing. It marks toxic texts when
    nine in ten of its surroundings are toxic and chance is ruled out for all windows tried, either for itself or, for a
    single word, for all words that begin like it: languages inflect their insults.
    """
    found = sample.select("toxic", "text").mapInArrow(_word_surroundings, "word binary, around bigint, toxic int").distinct()
    words = saved(found.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")), "toxicity")
    toxic, n, tried = words.agg(F.sum("toxic"), F.sum("n"), F.count("*")).first()
    if not toxic or toxic == n:
        return [], words.select("word", "n").limit(0)
    share, usual = F.col("toxic") / F.col("n"), toxic / n
    evidence = F.col("toxic") * F.log(share / usual) + (F.col("n") - F.col("toxic")) * F.coalesce(F.log((1 - share) / (1 - usual)), F.lit(0.0))
    marks = (share > 0.9) & (evidence > math.log(tried) + 5)
    stem = F.substring("word", 1, STEM)
    single = words.where(~F.contains("word", F.lit(b" ")))
    stems = single.where(F.octet_length("word") >= STEM).groupBy(stem.alias("stem")).agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where(marks)
    inflected = single.join(stems.select("stem"), stem == F.col("stem"), "left_semi").where(share > 0.9)
    insults = _listed(single.where(marks).union(inflected).distinct().orderBy(F.desc("toxic"), "word"))
    parts = F.split(F.decode("word", "ISO-8859-1"), " ")
    phrases = words.where(F.contains("word", F.lit(b" ")) & marks)
    if insults:
        phrases = phrases.where(~F.arrays_overlap(parts, F.lit([w.decode("latin-1") for w in insults])))
    return insults + _listed(phrases.orderBy(F.desc("toxic"), "word")), words.where((share < 0.5) & (F.col("n") > 1)).select("word", "n")


def disguised(word: bytes, draw: np.random.Generator) -> bytes:
    """The word with a character that is not its own put somewhere inside."""
    at = draw.integers(1, max(2, len(word)))
    return word[:at] + bytes([draw.choice(np.frombuffer(b"aehnoqtuxz0123", np.uint8))]) + word[at:]


def parted(word: bytes, draw: np.random.Generator) -> bytes:
    """The word with a gap somewhere inside, between two characters or in place of one."""
    at = draw.integers(1, max(2, len(word) - 1))
    return word[:at] + b" " + word[at + draw.integers(2) :]


def train_words(insults: list[bytes], others: list[bytes], seed: int = 1) -> ToxicityModel:
    """Fit the machine on words of both kinds, and insults with inserted characters, and fold it into a table."""
    draw = np.random.default_rng(seed)
    plain = len(insults)
    insults = [*insults, *(disguised(w, draw) for w in insults for _ in range(DISGUISES)), *(parted(w, draw) for w in insults for _ in range(GAPS))]
    marks = [*draw.permutation(np.array(insults, object))[: LANDMARKS // 2], *draw.permutation(np.array(others, object))[: LANDMARKS // 2]]
    values, vectors = np.linalg.eigh(kernel(marks, marks))
    kept = values > 1e-6 * values.max()
    projection = vectors[:, kept] / np.sqrt(values[kept])
    features = np.column_stack([kernel(insults + others, marks) @ projection, np.ones(len(insults) + len(others))])
    target = np.repeat([1.0, -1.0], [len(insults), len(others)])
    share = np.array([10 / plain, 2 / (len(insults) - plain), 10 / len(others)])  # disguised ones count less than seen ones
    cost = np.repeat(share, [plain, len(insults) - plain, len(others)]) * len(target) / 2
    weights = support_vector_weights(features, target, cost)
    owner, number, weight = subsequences(marks)
    table = np.bincount(number, (projection @ weights[:-1])[owner] * weight, 1 << 18)
    return ToxicityModel(table, float(weights[-1]))


def calibrate(model: ToxicityModel, margin: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """Slope and offset of a logistic curve from text margins to the labels, slightly held back."""
    x, w = np.column_stack([margin, np.ones(len(margin))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + 0.1 * np.eye(2), x.T @ (weight * (toxic - p)) - 0.1 * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return replace(model, slope=float(w[0]), offset=float(w[1]))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn from about ``SAMPLE_TEXTS`` labelled documents of each kind, drawn by a hash of the id.

    Labels other than 0 and 1, and labels without a document, teach nothing. Where no word marks toxic texts, every text
    gets the share of toxic labels as its score.
    """
    known = labels.select(F.col(doc_id).alias("labelled"), F.col(toxic).cast("int").alias("toxic")).where("labelled is not null and toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chance = F.when(F.col("toxic") == 1, SAMPLE_TEXTS[1] / sizes.get(1, 1)).otherwise(SAMPLE_TEXTS[0] / sizes.get(0, 1))
    drawn = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < 1_000_000 * chance)
    body = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    sample = saved(body.join(F.broadcast(drawn), F.col("id") == F.col("labelled")).select("toxic", "text"), "toxicity")  # the sample's size is bounded
    insults, rest = sorted_words(sample)
    others = _listed(rest.orderBy(F.desc("n"), "word"))
    if not insults or not others:
        share = (sizes.get(1, 0) + 1e-9) / (sum(sizes.values()) + 1)
        return ToxicityModel(np.zeros(1 << 18), 0.0, 0.0, math.log(share / (1 - share)))
    spark = docs.sparkSession
    for _ in range(ROUNDS):  # again with the harmless words that look most like insults so far
        scorer = WorkerModel(spark.sparkContext.broadcast(train_words(insults, others)), TextScorer)
        worst = F.arrow_udf(lambda texts, scorer=scorer: pa.array(scorer().worst(texts)[1], pa.binary()), "binary")
        harmless = {bytes(r["word"]) for r in sample.where("toxic = 0").select(worst("text").alias("word")).distinct().collect()}
        harmless = {w for w in harmless if not any(b" %b " % i in b" %b " % w for i in insults)}
        others = sorted({*others, *harmless, *_listed(rest.orderBy(F.desc(text_margin(F.col("word"), scorer)), "word"))})
    model = train_words(insults, others)
    scorer = WorkerModel(spark.sparkContext.broadcast(model), TextScorer)
    seen = sample.select("toxic", text_margin(F.col("text"), scorer).alias("margin")).toPandas()
    label = seen["toxic"].to_numpy()
    weight = np.where(label == 1, sizes.get(1, 0) / max(1, (label == 1).sum()), sizes.get(0, 0) / max(1, (label == 0).sum()))
    return calibrate(model, seen["margin"].to_numpy(), label, weight * len(label) / max(1, weight.sum()))


def text_margin(text: Column, scorer: WorkerModel) -> Column:
    return F.arrow_udf(lambda texts: pa.array(scorer().worst(texts)[0]), "double")(text.cast("binary"))


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with ``into``, the probability (0 to 1) that the whole text would be labelled toxic.

    A text without words, null included, is scored like an empty word. A column called ``into`` is replaced.
    """
    scorer = WorkerModel(docs.sparkSession.sparkContext.broadcast(model), TextScorer)
    margin = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), text_margin(F.col(text), scorer) * model.slope + model.offset))
    return docs.withColumn(into, 1 / (1 + F.exp(-margin)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; documents in fold 2 of 4 are held out from learning."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    held_out = id_fold("doc_id", 4) == 2
    scored = score_texts(docs, fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
