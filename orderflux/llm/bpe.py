"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

A text is normalised and cut into pieces as the file says; the symbols of each piece form a
doubly linked list, and a priority queue of merge ranks joins neighbours until no known pair
is left. Queue entries whose symbols have changed meanwhile are skipped. Decoding
concatenates vocabulary strings. Words repeat a lot, so every worker remembers the ones it
has encoded.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflux.llm.common import WorkerModel, read_table

#: Words a worker remembers before those that have not come back since are forgotten, twice this number at most.
REMEMBERED = 400_000

#: Unicode white space, spelled out because regular-expression libraries differ in it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = regex.compile(f"[{SPACE}]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it prints, else the next from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class BpeTokenizer:
    """A BPE tokenizer whose words end in a suffix, from the JSON text of its file.

    Supports what such files hold: NFC, white-space and lower-case normalisation, a split pattern, the byte-level
    alphabet, and special tokens that are found in the raw text first. Any other part of the file is an error, so that
    a file is never half understood.
    """

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        split, level = spec["pre_tokenizer"]["pretokenizers"]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or level["type"] != "ByteLevel" or spec["decoder"]:
            raise ValueError("this tokenizer file has parts that are not supported")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.strings = {i: s for s, i in self.vocabulary.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.piece_pattern = regex.compile(split["pattern"]["Regex"].replace(r"\s", SPACE))
        self.ending = model["end_of_word_suffix"] or ""
        ids, alphabet = self.vocabulary, byte_characters()
        self.inner = [ids[c] for c in alphabet]
        self.final = [ids[c + self.ending] for c in alphabet]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        #: Rank of each pair of ids, and by rank the id that a merge gives.
        self.base = len(self.vocabulary)
        self.ranks = {ids[a] * self.base + ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def piece_ids(self, piece: str) -> list[int]:
        """Merge the symbols of one piece, lowest rank first and leftmost first among equals."""
        data = piece.encode()
        size, base, rank_of = len(data), self.base, self.ranks.get
        ids = [self.inner[b] for b in data]
        ids[-1] = self.final[data[-1]]
        # rank of the pair that each symbol forms with the next one; None: they don't merge, or the symbol is gone
        ranks = [rank_of(a * base + b) for a, b in zip(ids, ids[1:])]
        ranks.append(None)
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        queue = [rank * size + i for i, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, i = entry // size, entry % size
            if ranks[i] != rank:
                continue  # one of the two symbols has been merged since
            gone = after[i]
            ids[i] = new = self.merged[rank]
            ids[gone] = ranks[gone] = ranks[i] = None
            after[i] = following = after[gone]
            if following < size:
                before[following] = i
                ranks[i] = rank = rank_of(new * base + ids[following])
                if rank is not None:
                    heappush(queue, rank * size + i)
            i = before[i]
            if i >= 0:
                ranks[i] = rank = rank_of(ids[i] * base + new)
                if rank is not None:
                    heappush(queue, rank * size + i)
        return [i for i in ids if i is not None]

    def _remembered(self, word: str, ids: bytes) -> bytes:
        if len(self.recent) >= REMEMBERED:
            self.recent, self.older = {}, self.recent
        self.recent[word] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """The ids of a run of pieces without white space; the word and its pieces are remembered while they keep coming back."""
        if (ids := self.older.get(word)) is not None:
            return self._remembered(word, ids)
        pieces = self.piece_pattern.findall(word)
        if len(pieces) == 1:
            return self._remembered(word, array("I", self.piece_ids(word)).tobytes())
        parts = [self.recent.get(p) or self._remembered(p, self.older.get(p) or array("I", self.piece_ids(p)).tobytes()) for p in pieces]
        return self._remembered(word, b"".join(parts))

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian 32-bit numbers."""
        found: list[bytes] = []
        at = 0
        for special in self.special_pattern.finditer(text) if "<" in text else ():
            found += self._plain(text[at : special.start()])
            found.append(array("I", [self.special[special[0]]]).tobytes())
            at = special.end()
        found += self._plain(text[at:] if at else text)
        return b"".join(found)

    def _plain(self, text: str) -> list[bytes]:
        if not text.isascii():
            # character by character, so that a capital sigma does not depend on its place in a word
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # str.split also splits at these four, which the file's pattern takes for symbols
        words = [w for w in SPLIT.split(text) if w] if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        found = [*map(self.recent.get, words)]
        return [self._word(w) if ids is None else ids for w, ids in zip(words, found)] if None in found else found

    def decode(self, ids: bytes) -> str:
        """Vocabulary strings one after another, with a space between them as the file defines no decoder."""
        return " ".join([self.strings[i] for i in memoryview(ids).cast("I")])


_TOKENIZERS: dict[int, BpeTokenizer] = {}


def _tokenizer(source: str) -> BpeTokenizer:
    """One tokenizer per worker process and file, so that remembered pieces outlive a task."""
    key = hash(source)
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = BpeTokenizer(source)
    return _TOKENIZERS[key]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(docs: DataFrame, tokenizer: str | None = None, text: str = "text", into: str = "encoded") -> DataFrame:
    """``docs`` with a struct column ``into``: ``ids`` (little-endian unsigned 32-bit numbers) and ``decoded``.

    ``tokenizer`` is the path of a tokenizer file on the machine that plans the job; its text (a few MB) is broadcast.
    A null text counts as empty; an empty one has no ids and decodes to an empty text. ``into`` replaces a column of
    that name.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        codec = WorkerModel(docs.sparkSession.sparkContext.broadcast(file.read()), _tokenizer)

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = [codec().encode(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(codec().decode, ids), pa.string())], ["ids", "decoded"])

    return docs.withColumn(into, encode(F.col(text)))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the text they decode to."""
    found = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        (F.octet_length("encoded.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("encoded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("encoded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
