import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderflux.llm.bpe import BpeTokenizer, default_tokenizer, document_tokens, encode_texts
from orderflux.llm.common import read_table
from tests.helpers import data_dir
from tests.llm.data import documents, odd_texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")

MORE = ["a<|endoftext|>b <|startoftext|>", "I'm don't WE'LL 123 ½", "a b c\x85d", "한국어 한", "👨‍👩‍👧 ok!!", "​﻿abc", "a" * 500, "K Å ẞ"]


def test_equals_the_library(spark):
    library = Tokenizer.from_file(default_tokenizer())
    texts = odd_texts() + MORE
    got = {r["doc_id"]: r["encoded"] for r in encode_texts(documents(spark, texts, encoded="1", ids="2")).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == want
        assert got[i]["decoded"] == library.decode(want, skip_special_tokens=False)


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr("orderflux.llm.bpe.REMEMBERED", 3)
    with open(default_tokenizer(), encoding="utf-8") as file:
        codec, library = BpeTokenizer(file.read()), Tokenizer.from_file(default_tokenizer())
    for text in ["one two three. four, two one three. nine!", "two one three. four, five"] * 2:
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_report_on_tables(spark):
    folder = data_dir("sf0.001")
    library = Tokenizer.from_file(default_tokenizer())
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, folder, "documents").collect()}
    for r in document_tokens(spark, folder).collect():
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
