"""Encoding into sentence pieces that keeps the alignment with the original text, and decoding.

A text is first normalised: at each place the longest string that the model's compiled
character map knows is replaced, and every byte of the result records the source byte it comes
from. Neighbouring symbols are then merged, best score first, and the pieces are projected back
through that record, so each piece names the bytes of the original text that it stands for.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from struct import Struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflux.llm.common import WorkerModel, read_table, size_blocks

SPACE = "▁"  # stands for a space inside pieces
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # kinds of pieces in model files

#: Chunks of a text that a worker remembers, twice this number at most. Longer ones than this many characters are not words and are not remembered.
REMEMBERED, WORD_LENGTH = 400_000, 60

#: Bytes of text that are encoded before their pieces are handed on.
TEXT_BLOCK = 1 << 20

PAIR = Struct("=ii")


class PieceModel(NamedTuple):
    """What a model file says, as plain values."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    character_map: bytes
    dummy_prefix: bool
    single_spaces: bool


def read_model(path: str) -> PieceModel:
    """Read a BPE model file; parts that this codec does not know are an error, so that no file is half understood."""
    from sentencepiece import sentencepiece_model_pb2

    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    kinds = [p.type for p in model.pieces]
    rules, trainer = model.normalizer_spec, model.trainer_spec
    if (
        trainer.model_type != trainer.BPE
        or trainer.treat_whitespace_as_suffix
        or not (trainer.byte_fallback and rules.escape_whitespaces)
        or model.denormalizer_spec.precompiled_charsmap
        or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}
    ):
        raise ValueError(f"{path} has parts that are not supported")
    return PieceModel(
        [p.piece for p in model.pieces], [p.score for p in model.pieces], kinds,
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces,
    )


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings, followed by their replacements.

    A trie unit holds, from its lowest bit: the label (8 bits), whether a string ends here (1), whether the offset is
    in steps of 256 (1), and the offset to its children (22). The unit of an ended string holds where its replacement
    starts.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]
        self.may_start = self._starts() if self.units else re.compile(rb"(?!)")

    def _child(self, node: int, byte: int) -> int | None:
        unit = self.units[node]
        child = node ^ (unit >> 10 << ((unit & 512) >> 6)) ^ byte
        return child if child < len(self.units) and self.units[child] & 0x800000FF == byte else None

    def _starts(self) -> re.Pattern:
        """Finds where a known string may start, by its first two bytes, so that most of a text is passed over."""
        found = []
        for first in range(1, 256):
            if (node := self._child(0, first)) is not None:
                after = [b for b in range(1, 256) if self._child(node, b) is not None]
                ahead = b"(?=[" + b"".join(b"\\x%02x" % b for b in after) + b"])" if after else b"(?!)"
                found.append(b"\\x%02x" % first + (b"" if self.units[node] & 256 else ahead))
        return re.compile(b"|".join(found) or rb"(?!)")

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """End and replacement of the longest known string that starts at ``at``."""
        found, node = None, 0
        for end in range(at, len(text)):
            node = self._child(node, text[end])
            if node is None:
                break
            unit = self.units[node]
            if unit & 256:
                value = self.units[node ^ (unit >> 10 << ((unit & 512) >> 6))] & 0x7FFFFFFF
                found = end + 1, value
        if found is None:
            return None
        return found[0], self.replacements[found[1] : self.replacements.index(0, found[1])]

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes, the source position that it comes from."""
        parts, sources, at = [], [], 0
        start = self.may_start.search(text)
        while start:
            where = start.start()
            if hit := self.longest(text, where):
                end, new = hit
                parts += text[at:where], new
                sources += np.arange(at, where), np.full(len(new), where)
                at = where = end
            else:
                where += 1
            start = self.may_start.search(text, where)
        if not at:
            return text, np.arange(len(text))
        return b"".join([*parts, text[at:]]), np.concatenate([*sources, np.arange(at, len(text))])


def _one_replacement_per_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one-per-byte", _one_replacement_per_byte)


class PieceCodec:
    """Encodes and decodes texts with one model."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.character_map = CharacterMap(model.character_map)
        normal = [i for i, kind in enumerate(model.kinds) if kind == NORMAL]
        self.known = {model.pieces[i]: PAIR.pack(i, len(model.pieces[i].encode())) for i in normal}
        places = {score: place for place, score in enumerate(sorted({model.scores[i] for i in normal}, reverse=True))}
        self.places = {model.pieces[i]: places[model.scores[i]] for i in normal}
        self.byte_ids = {int(model.pieces[i][3:-1], 16): i for i, kind in enumerate(model.kinds) if kind == BYTE}
        self.control = np.array(model.kinds) == CONTROL
        self.surfaces = [self._surface(i) for i in range(len(model.pieces))]
        self.chunk_pattern = self._chunks()
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _surface(self, i: int) -> bytes:
        piece, kind = self.model.pieces[i], self.model.kinds[i]
        if kind == BYTE:
            return bytes([int(piece[3:-1], 16)])
        return {CONTROL: "", UNKNOWN: " ⁇ "}.get(kind, piece.replace(SPACE, " ")).encode()

    def _chunks(self) -> re.Pattern:
        """Cuts a text where no piece can reach across: before spaces, and between characters that no piece joins."""
        longer = [p for p in self.known if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in longer):
            return re.compile(".+", re.DOTALL)
        groups: dict[str, set[str]] = {}
        for piece in longer:
            together = {*piece} - {SPACE}
            together = together.union(*(groups.get(c, ()) for c in together))
            groups.update(dict.fromkeys(together, together))
        found = sorted({id(g): "".join(sorted(g)) for g in groups.values()}.values(), key=len, reverse=True)
        return re.compile("|".join([f"{SPACE}*[{re.escape(g)}]+" for g in found] + [f"{SPACE}+", "."]), re.DOTALL)

    def _merge_word(self, symbols: list[str]) -> list[str]:
        """Merge neighbouring symbols, best score first and leftmost first among equals, by looking through all pairs."""
        place_of, none = self.places.get, len(self.places)
        places = [place_of(a + b, none) for a, b in zip(symbols, symbols[1:])]
        while places and (place := min(places)) < none:
            i = places.index(place)
            symbols[i] = new = symbols[i] + symbols.pop(i + 1)
            places.pop(i)
            if i < len(places):
                places[i] = place_of(new + symbols[i + 1], none)
            if i:
                places[i - 1] = place_of(symbols[i - 1] + new, none)
        return symbols

    def _merge_long(self, symbols: list[str | None]) -> list[str]:
        """The same merges from a queue, in time that hardly grows faster than the text."""
        size, place_of = len(symbols), self.places.get
        # place of the piece that each symbol forms with the next one; None: there is none, or the symbol is gone
        places = [place_of(a + b) for a, b in zip(symbols, symbols[1:])]
        places.append(None)
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        queue = [place * size + i for i, place in enumerate(places) if place is not None]
        heapify(queue)
        while queue:
            place, i = divmod(heappop(queue), size)
            if places[i] != place:
                continue  # one of the two symbols has been merged since
            gone = after[i]
            symbols[i] = new = symbols[i] + symbols[gone]
            symbols[gone] = places[gone] = places[i] = None
            after[i] = following = after[gone]
            if following < size:
                before[following] = i
            for left, right in ((before[i], i), (i, following)):
                if left >= 0 and right < size:
                    places[left] = place = place_of(symbols[left] + symbols[right])
                    if place is not None:
                        heappush(queue, place * size + left)
        return [symbol for symbol in symbols if symbol is not None]

    def _remembered(self, chunk: str) -> bytes:
        """The pieces of a chunk that was not seen of late; chunks that don't come back are forgotten in time."""
        if len(chunk) > WORD_LENGTH:
            return self._pieces(chunk)
        if len(self.recent) >= REMEMBERED:
            self.recent, self.older = {}, self.recent
        self.recent[chunk] = pieces = self.recent.get(chunk) or self.older.get(chunk) or self._pieces(chunk)
        return pieces

    def _pieces(self, chunk: str) -> bytes:
        """Id and length in bytes of each piece of a chunk, as 32-bit numbers in turn."""
        symbols = (self._merge_word if len(chunk) <= WORD_LENGTH else self._merge_long)([*chunk])
        return b"".join([self.known.get(symbol) or self._spelled(symbol) for symbol in symbols])

    def _spelled(self, character: str) -> bytes:
        """A character without a piece, in bytes; the last of them stands for the character."""
        data = character.encode()
        lengths = [0] * (len(data) - 1) + [len(data)]
        return b"".join(PAIR.pack(self.byte_ids[byte], length) for byte, length in zip(data, lengths))

    def normalize(self, text: bytes) -> tuple[str, np.ndarray]:
        """The text that is cut into pieces, and the source position of each of its bytes and of its end."""
        mapped, source = self.character_map.apply(text)
        end = len(text)
        shown = np.frombuffer(mapped, np.uint8)
        space = shown == 32
        if self.model.single_spaces:
            keep = ~(space & np.concatenate([[True], space[:-1]]))
            if keep.any() and space[-1]:
                last = np.flatnonzero(~space)[-1] + 1
                end, keep[last:] = source[last], False
            shown, space, source = shown[keep], space[keep], source[keep]
        if not len(shown):
            return "", np.zeros(1, np.int64)
        prefix = [source[0]] * 3 * self.model.dummy_prefix
        text = SPACE * self.model.dummy_prefix + shown.tobytes().decode().replace(" ", SPACE)
        return text, np.concatenate([prefix, np.repeat(source, np.where(space, 3, 1)), [end]]).astype(np.int64)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the pieces, and the first byte of the text that each stands for and the one after its last."""
        normalized, source = self.normalize(text.encode())
        chunks = self.chunk_pattern.findall(normalized)
        found = [*map(self.recent.get, chunks)]
        if None in found:
            found = [self._remembered(chunk) if pieces is None else pieces for chunk, pieces in zip(chunks, found)]
        ids, lengths = np.frombuffer(b"".join(found), np.int32).reshape(-1, 2).T
        ends = np.cumsum(lengths)
        return ids, source[ends - lengths], source[ends]

    def decode(self, ids: np.ndarray) -> str:
        """The text of any ids: pieces and bytes one after another, without the space put before the text."""
        runs = np.split(ids, np.flatnonzero(self.control[ids]))  # characters don't reach across control pieces
        text = "".join([b"".join([self.surfaces[i] for i in run.tolist()]).decode(errors="one-per-byte") for run in runs])
        if self.model.dummy_prefix or self.model.single_spaces:
            spoken = ids[~self.control[ids]]
            if len(spoken) and self.model.pieces[spoken[0]].startswith(SPACE):
                text = text[1:]
        return text


_CODECS: dict[int, PieceCodec] = {}


def _codec(model: PieceModel) -> PieceCodec:
    """One codec per worker process and model, so that remembered chunks outlive a task."""
    key = hash((tuple(model.pieces), model.character_map))
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = PieceCodec(model)
    return _CODECS[key]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model: str | None = None, text: str = "text", into: str = "pieces") -> DataFrame:
    """``docs`` with a struct column ``into``: ``ids``, ``starts``, ``ends`` and ``decoded``.

    ``starts`` and ``ends`` give the bytes of the original text that each piece stands for, the end excluded; a
    character that is spelled in several byte pieces belongs to the last of them. ``decoded`` is the text that the ids
    give back. ``model`` is the path of a model file on the machine that plans the job; its content (about 1 MB) is
    broadcast. A null text counts as empty; an empty one has no pieces and decodes to an empty text. ``into`` replaces
    a column of that name. Texts are encoded whole and independently of each other.
    """
    codec = WorkerModel(docs.sparkSession.sparkContext.broadcast(read_model(model or default_model())), _codec)

    def encoded(texts: list[str]) -> pa.Array:
        found = [codec().encode(t) for t in texts]
        bounds = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in found)]), pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(column), pa.int32())) for column in zip(*found)]
        decoded = pa.array([codec().decode(ids) for ids, _, _ in found], pa.string())
        return pa.StructArray.from_arrays([*lists, decoded], ["ids", "starts", "ends", "decoded"])

    @F.arrow_udf("struct<ids:array<int>,starts:array<int>,ends:array<int>,decoded:string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.binary_length(batch).fill_null(0).to_numpy(zero_copy_only=False)
            for block in size_blocks(sizes, TEXT_BLOCK):  # pieces take many times the room of their text
                yield encoded([t or "" for t in batch[block].to_pylist()])

    return docs.withColumn(into, encode(F.col(text)))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of pieces, and digests of their ids and of the text they decode to."""
    found = encode_pieces(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.size("pieces.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("pieces.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
