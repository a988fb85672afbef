import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from orderflux.llm.common import read_table
from orderflux.llm.pieces import PieceCodec, default_model, document_pieces, encode_pieces, read_model
from tests.helpers import data_dir
from tests.llm.data import documents, odd_texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")

ALPHABET = " \n\t▁ab cthe1²é한국ß  İ́ 　ﬁÅ\x00<s>😀"
LONG = ["a" * 5000 + "  b" * 300, " " * 3000 + "thethe" * 2000 + " .", "x" * 61]


def random_texts(n):
    r = random.Random(n)
    return ["".join(r.choices(ALPHABET, k=r.randint(0, 25))) for _ in range(n)]


def assert_equals_library(codec, library, text):
    ids, starts, ends = codec.encode(text)
    want = library.encode(text, return_type="proto").pieces
    assert ids.tolist() == [p.id for p in want]
    assert [text.encode()[a:b].decode() for a, b in zip(starts, ends)] == [p.surface for p in want]
    assert codec.decode(ids) == library.decode(ids.tolist())


def test_pieces_spans_and_texts_equal_the_library():
    codec, library = PieceCodec(read_model(default_model())), SentencePieceProcessor(model_file=default_model())
    for text in random_texts(2000) + LONG:
        assert_equals_library(codec, library, text)


@pytest.mark.parametrize("single_spaces", [False, True])
def test_compiled_character_map(scratch, single_spaces):
    """The same pieces behind the library's own Unicode rules, which replace, join and drop characters."""
    rules = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    with open(default_model(), "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = single_spaces
    path = f"{scratch}/unicode.model"
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    codec, library = PieceCodec(read_model(path)), SentencePieceProcessor(model_file=path)
    for text in random_texts(2000) + LONG:
        assert_equals_library(codec, library, text)


def test_decoding_any_ids():
    codec, library = PieceCodec(read_model(default_model())), SentencePieceProcessor(model_file=default_model())
    r = random.Random(5)
    for _ in range(2000):
        ids = [r.choice([0, 1, 2, r.randint(3, 258), r.randint(259, 31_999), 29_871]) for _ in range(r.randint(0, 6))]
        assert codec.decode(np.array(ids, int)) == library.decode(ids)


def test_odd_rows(spark):
    library, texts = SentencePieceProcessor(model_file=default_model()), odd_texts()
    got = {r["doc_id"]: r["pieces"] for r in encode_pieces(documents(spark, texts, pieces="1", ids="2")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode(text or "")
        assert got[i]["ids"] == want and got[i]["decoded"] == library.decode(want)
        assert b"".join((text or "").encode()[a:b] for a, b in zip(got[i]["starts"], got[i]["ends"])) == (text or "").encode()
    assert encode_pieces(documents(spark, texts).limit(0)).count() == 0


def test_report_on_tables(spark):
    folder = data_dir("sf0.001")
    library = SentencePieceProcessor(model_file=default_model())
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, folder, "documents").collect()}
    rows = document_pieces(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
